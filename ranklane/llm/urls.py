"""URL filtering by host and path rules, and by trust that spreads over links.

Pages that fit a rule follow it. For the others the hosts decide: hosts whose
pages a rule allows pass trust on along their links, hosts whose pages a rule
blocks pass distrust back to whoever links to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.llm.common import ascii_lower, broadcast_if_small, stored

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and their number. Relative links stay on their host and are left out."""
    to = F.explode(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)))
    links = pages.select(host_of(F.col(url)).alias("src"), to.alias("to"))
    links = links.select("src", host_of(F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))).alias("dst"))
    return links.where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank, scaled so that a lone seed keeps its own weight.

    ``seeds``: ``kind``, ``host``, ``weight``; ``edges``: ``kind``, ``src``,
    ``dst``, ``links``. Each step moves ``damping`` of what arrived in the last
    one along the links of its kind; it ends when less than ``tolerance`` of
    the seeds' weight is still moving. Weight on hosts without links stays.
    """
    total = edges.groupBy("kind", "src").agg(F.sum("links").alias("all_links"))
    edges = stored(edges.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("all_links")).alias("share")), "host_edges")
    moving = stored(seeds.select("kind", "host", "weight"), "host_rank")
    start = moving.agg(F.sum("weight")).first()[0] or 0.0
    steps = [moving]
    while True:
        came = moving.withColumnRenamed("host", "src").join(edges, ["kind", "src"])
        moving = stored(came.groupBy("kind", F.col("dst").alias("host")).agg((F.sum(F.col("weight") * F.col("share")) * damping).alias("weight")), "host_rank")
        left = moving.agg(F.sum("weight")).first()[0] or 0.0
        if left:
            steps.append(moving)
        if left <= tolerance * start:
            break
    return reduce(DataFrame.unionByName, steps).groupBy("kind", "host").agg(F.sum("weight").alias("weight"))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host``, the rules of it and of the domains above it (``rules``: ``rule``, ``verdict``)."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = F.instr("rule", "/")
    rules = rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).select(
        F.when(cut > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule")).alias("domain"),
        F.struct(F.length("rule").alias("size"), "rule", F.col("verdict"), F.when(cut > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("").alias("path")).alias("r"),
    )
    return hosts.select("host", F.explode(above).alias("domain")).join(rules, "domain").groupBy("host").agg(F.collect_list("r").alias("rules"))


def judge_pages(
    pages: DataFrame, rules: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html",
    damping: float = 0.85, block_at: float = 0.5, max_broadcast_hosts: int = 100_000,
) -> DataFrame:
    """``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` for every page.

    ``rules`` has ``rule`` (``domain/path``) and ``verdict`` (``allow`` or
    ``block``). A rule fits its domain and all subdomains where the page's path
    starts with the rule's; of equal ones, ``block`` wins. Where none fits, the
    page is blocked if its host's distrust reaches ``block_at`` and exceeds its
    trust. A host's own weight is the share of its pages that rules allow or block.

    Null and malformed URLs have an empty host and path and are allowed; null
    pages have no links; repeated rows are judged alike; an empty table gives an
    empty result. Other columns are ignored.
    """
    split = pages.select(F.col(key).alias("k"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    split = stored(split, "page_hosts")
    known = fitting_rules(split.select("host").distinct(), rules)
    fits = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = split.join(broadcast_if_small(stored(known, "host_rules"), max_broadcast_hosts), "host", "left").select("k", "host", "path", fits.alias("r"))

    share = lambda verdict: F.avg(F.when(F.col("r.verdict") == verdict, 1.0).otherwise(0.0))
    own = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = own.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "weight")).where("weight > 0")
    links = stored(host_links(pages, url, html), "host_links")
    edges = links.withColumn("kind", F.lit("trust")).unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links", F.lit("distrust").alias("kind")))
    rank = spread(seeds, edges, damping)
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("weight"))), F.lit(0.0))
    hosts = stored(rank.groupBy("host").agg(value("trust").alias("trust"), value("distrust").alias("distrust")), "host_trust")

    spam = (F.col("distrust") >= block_at) & (F.col("distrust") > F.col("trust"))
    judged = ruled.join(broadcast_if_small(hosts, max_broadcast_hosts), "host", "left")
    return judged.select(
        F.col("k").alias(key), "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.verdict"), F.when(spam, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
