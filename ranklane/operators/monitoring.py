"""Serving monitors computed from the request, served-slot and stage-timing
logs, plus the live-dashboard aggregates over the event log.

Every measure is an aggregate over whole logs. Rankings over items use the
table of distinct counts (at most ``sqrt(2 * slots)`` rows) instead of a
global sort of the item table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklane.config import CLICK, FUNNEL_TYPES, IMPRESSION
from ranklane.functions.columns import as_instant, is_type, safe_ratio, trailing, truncate_to
from ranklane.operators.events import distinct_events

SLOT_KEY = ["request_id", "rank"]


def distinct_slots(served: DataFrame) -> DataFrame:
    """One row per served slot ``(request_id, rank)``; repeated log rows are one slot."""
    return served.dropDuplicates(SLOT_KEY)


def served_counts(served: DataFrame) -> DataFrame:
    """Slots per served item."""
    return distinct_slots(served.select(*SLOT_KEY, "item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("served"))


def most_served(served: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most-served items, ties by item id; a top-n report."""
    top = served_counts(served).orderBy(F.col("served").desc(), F.col("item_id").asc()).limit(n)
    order = Window.orderBy(F.col("served").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "item_id", "served")


def _top_n_total(counts: DataFrame, n: int) -> DataFrame:
    """Sum of the ``n`` largest ``served`` values as a one-row frame, from the
    distinct-count table so no task sorts the item table."""
    values = counts.groupBy("served").agg(F.count(F.lit(1)).alias("m"))
    before = Window.orderBy(F.col("served").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("above", F.coalesce(F.sum("m").over(before), F.lit(0)))
    taken = F.greatest(F.least(F.col("m"), F.lit(n) - F.col("above")), F.lit(0))
    return ranked.agg(F.coalesce(F.sum(taken * F.col("served")), F.lit(0)).alias("top_slots"))


def top_share(served: DataFrame, n: int = 10) -> DataFrame:
    """Share of all slots taken by the ``n`` most-served items (0 when none)."""
    counts = served_counts(served)
    total = counts.agg(F.coalesce(F.sum("served"), F.lit(0)).alias("slots"))
    top = _top_n_total(counts, n)
    return top.crossJoin(total).select(
        safe_ratio(F.col("top_slots"), F.col("slots"), 0.0).alias("share"), F.col("slots").cast("long")
    )


def catalog_coverage(served: DataFrame, catalog_items: DataFrame | int) -> DataFrame:
    """Distinct served items over catalog size, capped at 1; 0 when nothing
    was served. ``catalog_items`` is the item dimension or its size."""
    served_items = distinct_slots(served.select(*SLOT_KEY, "item_id")).agg(F.count_distinct("item_id").alias("served_items"))
    if isinstance(catalog_items, int):
        size = served_items.sparkSession.range(1).select(F.lit(catalog_items).cast("long").alias("catalog_items"))
    else:
        size = catalog_items.agg(F.count(F.lit(1)).alias("catalog_items"))
    return served_items.crossJoin(size).select(
        "served_items",
        "catalog_items",
        F.when(F.col("served_items") == 0, F.lit(0.0))
        .otherwise(F.least(safe_ratio(F.col("served_items"), F.col("catalog_items"), 1.0), F.lit(1.0)))
        .alias("coverage"),
    )


def gini_of_counts(counts: DataFrame, col: str = "served") -> DataFrame:
    """Gini coefficient ``2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n`` over
    ascending counts; 0 with no items or only zero counts.

    Works on the table of distinct values: a value ``v`` held by ``m``
    items occupying sorted places ``c + 1 .. c + m`` contributes
    ``v * (m * c + m * (m + 1) / 2)``.
    """
    values = counts.groupBy(col).agg(F.count(F.lit(1)).alias("m"))
    below = Window.orderBy(F.col(col).asc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = values.withColumn("c", F.coalesce(F.sum("m").over(below), F.lit(0)))
    weighted = F.col(col).cast("double") * (F.col("m") * F.col("c") + F.col("m") * (F.col("m") + 1) / 2.0)
    agg = placed.agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.col(col) * F.col("m")), F.lit(0)).alias("total"),
        F.coalesce(F.sum(weighted), F.lit(0.0)).alias("iw"),
    )
    n = F.col("n").cast("double")
    gini = F.when((F.col("n") == 0) | (F.col("total") == 0), F.lit(0.0)).otherwise(
        2.0 * F.col("iw") / (n * F.col("total").cast("double")) - (n + 1.0) / n
    )
    return agg.select(F.col("n").cast("long").alias("items"), gini.alias("gini"))


def served_gini(served: DataFrame) -> DataFrame:
    return gini_of_counts(served_counts(served), "served")


def retrieval_source_mix(served: DataFrame) -> DataFrame:
    """Slots per ``retrieved_via`` and their share of all slots."""
    per = distinct_slots(served.select(*SLOT_KEY, "retrieved_via")).groupBy("retrieved_via").agg(F.count(F.lit(1)).alias("slots"))
    total = F.sum("slots").over(Window.partitionBy(F.lit(0)))
    return per.select("retrieved_via", "slots", (F.col("slots") / total).alias("share"))


def scores_long(served: DataFrame) -> DataFrame:
    """Heuristic and model scores of each slot as ``(ranker, value)`` rows."""
    slots = distinct_slots(served.select(*SLOT_KEY, "item_id", "score", "model_score"))
    long = slots.unpivot(SLOT_KEY + ["item_id"], ["score", "model_score"], "ranker", "value")
    return long.where(F.col("value").isNotNull()).select(
        "request_id",
        "rank",
        "item_id",
        F.when(F.col("ranker") == "score", F.lit("heuristic")).otherwise(F.lit("model")).alias("ranker"),
        "value",
    )


def score_diversity(served: DataFrame) -> DataFrame:
    """Distinct scores within each served list (a list holds at most 50
    slots, so per-request sets are small)."""
    slots = distinct_slots(served.select(*SLOT_KEY, "score", "model_score"))
    return slots.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.size(F.collect_set("score")).cast("long").alias("distinct_scores"),
        F.size(F.collect_set("model_score")).cast("long").alias("distinct_model_scores"),
    )


def stage_latency(timings: DataFrame, minutes: int = 5, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 per stage in epoch-aligned windows. Percentiles use the
    mergeable quantile sketch, whose rank error is at most
    ``samples / accuracy``; the sample counts are exact."""
    w = F.window("ts", f"{minutes} minutes")
    per = timings.groupBy(w.alias("w"), "stage").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return per.select(
        F.col("w.start").alias("window_start"),
        "stage",
        "samples",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def served_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("status") == 200)


def request_rate(requests: DataFrame, minutes: int = 5) -> DataFrame:
    """Successful requests per second by logged cold-start flag."""
    per = served_requests(requests).groupBy(F.window("ts", f"{minutes} minutes").alias("w"), "cold_start").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return per.select(
        F.col("w.start").alias("window_start"), "cold_start", "requests", (F.col("requests") / float(minutes * 60)).alias("rate")
    )


def cold_start_share(requests: DataFrame) -> DataFrame:
    """Per UTC hour with traffic: requests, cold requests and their share."""
    per = served_requests(requests).groupBy(truncate_to(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("cold_start")).alias("cold")
    )
    return per.select("hour", "requests", "cold", safe_ratio(F.col("cold"), F.col("requests"), 0.0).alias("share"))


def _request_hits(requests: DataFrame, served: DataFrame) -> DataFrame:
    hits = (
        distinct_slots(served.select(*SLOT_KEY, "retrieved_via"))
        .groupBy("request_id")
        .agg(F.bool_or(F.col("retrieved_via") == "two_tower").alias("hit"))
    )
    eligible = served_requests(requests).where(F.col("tower_eligible")).select("request_id", "retrieval_mode")
    return eligible.join(hits, "request_id", "left").withColumn("hit", F.coalesce(F.col("hit"), F.lit(False)))


def tower_hit_rate(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Per retrieval mode, the share of tower-eligible requests with at least
    one tower-retrieved slot."""
    per = _request_hits(requests, served).groupBy("retrieval_mode").agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if("hit").alias("hits")
    )
    return per.select("retrieval_mode", "eligible", "hits", safe_ratio(F.col("hits"), F.col("eligible")).alias("hit_rate"))


def serving_health_report(requests: DataFrame, served: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: coverage, Gini, top-ten share, cold share, tower hit rate and
    the successful request count."""
    cov = catalog_coverage(served, catalog).select("coverage")
    gini = served_gini(served).select("gini")
    top = top_share(served, 10).select(F.col("share").alias("top_ten_share"))
    req = served_requests(requests).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("cold_start")).alias("cold")
    )
    hit = _request_hits(requests, served).agg(F.count(F.lit(1)).alias("eligible"), F.count_if("hit").alias("hits"))
    return (
        cov.crossJoin(gini)
        .crossJoin(top)
        .crossJoin(req)
        .crossJoin(hit)
        .select(
            "coverage",
            "gini",
            "top_ten_share",
            safe_ratio(F.col("cold"), F.col("requests")).alias("cold_share"),
            safe_ratio(F.col("hits"), F.col("eligible")).alias("tower_hit_rate"),
            "requests",
        )
    )


def feature_freshness(user_state: DataFrame, as_of) -> DataFrame:
    """Seconds from the newest ``last_seen_ts`` to ``as_of``; -1 without users."""
    end = F.unix_micros(F.lit(as_instant(as_of)))
    newest = user_state.agg(F.max(F.unix_micros("last_seen_ts")).alias("m"))
    return newest.select(
        F.when(F.col("m").isNull(), F.lit(-1.0)).otherwise((end - F.col("m")) / 1e6).alias("seconds")
    )


def funnel_counts(events: DataFrame, as_of, seconds: float = 60) -> DataFrame:
    """Always four rows: each funnel type's events in ``(as_of - seconds, as_of]``."""
    ev = distinct_events(events.where(trailing(F.col("ts"), as_of, seconds)).select("event_id", "ts", "event_type"))
    agg = ev.agg(*[F.count_if(is_type(t)).alias(t) for t in FUNNEL_TYPES])
    stacked = ", ".join(f"'{t}', `{t}`" for t in FUNNEL_TYPES)
    return agg.select(F.expr(f"stack({len(FUNNEL_TYPES)}, {stacked}) as (event_type, events)"))


def stream_ctr(events: DataFrame, as_of, seconds: float = 3600) -> DataFrame:
    """Unsmoothed CTR over ``(as_of - 1 h, as_of]``; 0 with no impressions."""
    ev = distinct_events(events.where(trailing(F.col("ts"), as_of, seconds)).select("event_id", "ts", "event_type"))
    agg = ev.agg(F.count_if(is_type(IMPRESSION)).alias("impressions"), F.count_if(is_type(CLICK)).alias("clicks"))
    return agg.select("impressions", "clicks", safe_ratio(F.col("clicks"), F.col("impressions"), 0.0).alias("ctr"))


def events_per_minute(events: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Events per minute and type over ``(as_of - minutes, as_of]``."""
    ev = distinct_events(events.where(trailing(F.col("ts"), as_of, minutes * 60)).select("event_id", "ts", "event_type"))
    return ev.groupBy(truncate_to(F.col("ts"), 60).alias("minute"), "event_type").agg(F.count(F.lit(1)).alias("events"))


# Reference SQL (DuckDB dialect) for the default parameters, used to test the
# operators above against an independent formulation.

_SLOTS_SQL = "SELECT DISTINCT ON (request_id, rank) * FROM served_slots"
_AS_OF_SQL = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"

SERVED_COUNTS_SQL = f"""
WITH s AS ({_SLOTS_SQL})
SELECT item_id, count(*) AS served FROM s GROUP BY item_id
"""

MOST_SERVED_SQL = f"""
WITH s AS ({_SLOTS_SQL}), c AS (SELECT item_id, count(*) AS served FROM s GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY served DESC, item_id) AS INTEGER) AS rank, item_id, served
FROM c ORDER BY served DESC, item_id LIMIT 15
"""

TOP_SHARE_SQL = f"""
WITH s AS ({_SLOTS_SQL}), c AS (SELECT item_id, count(*) AS served FROM s GROUP BY item_id),
r AS (SELECT served, row_number() OVER (ORDER BY served DESC) AS i FROM c)
SELECT coalesce(sum(served) FILTER (WHERE i <= 10) / nullif(sum(served), 0), 0)::DOUBLE AS share,
       CAST(coalesce(sum(served), 0) AS BIGINT) AS slots
FROM r
"""

CATALOG_COVERAGE_SQL = f"""
WITH s AS ({_SLOTS_SQL}),
a AS (SELECT count(DISTINCT item_id) AS served_items FROM s),
b AS (SELECT count(*) AS catalog_items FROM item_catalog)
SELECT served_items, catalog_items,
  CASE WHEN served_items = 0 THEN 0.0 ELSE least(coalesce(served_items / nullif(catalog_items, 0), 1.0), 1.0) END::DOUBLE AS coverage
FROM a, b
"""

SERVED_GINI_SQL = f"""
WITH s AS ({_SLOTS_SQL}), c AS (SELECT item_id, count(*) AS served FROM s GROUP BY item_id),
r AS (SELECT served, row_number() OVER (ORDER BY served) AS i FROM c)
SELECT count(*) AS items,
  CASE WHEN count(*) = 0 OR sum(served) = 0 THEN 0.0
       ELSE 2.0 * sum(i * served) / (count(*) * sum(served)) - (count(*) + 1.0) / count(*) END::DOUBLE AS gini
FROM r
"""

RETRIEVAL_SOURCE_MIX_SQL = f"""
WITH s AS ({_SLOTS_SQL}), c AS (SELECT retrieved_via, count(*) AS slots FROM s GROUP BY retrieved_via)
SELECT retrieved_via, slots, (slots / sum(slots) OVER ())::DOUBLE AS share FROM c
"""

SCORES_LONG_SQL = f"""
WITH s AS ({_SLOTS_SQL})
SELECT request_id, rank, item_id, 'heuristic' AS ranker, score AS value FROM s WHERE score IS NOT NULL
UNION ALL
SELECT request_id, rank, item_id, 'model' AS ranker, model_score AS value FROM s WHERE model_score IS NOT NULL
"""

SCORE_DIVERSITY_SQL = f"""
WITH s AS ({_SLOTS_SQL})
SELECT request_id, count(*) AS slots, count(DISTINCT score) AS distinct_scores,
       count(DISTINCT model_score) AS distinct_model_scores
FROM s GROUP BY request_id
"""

_FIVE_MIN = "to_timestamp(floor(epoch_us(ts) / 300000000) * 300)"

STAGE_LATENCY_SQL = f"""
WITH t AS (SELECT {_FIVE_MIN} AS window_start, stage, seconds FROM stage_timings),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, stage ORDER BY seconds) AS i,
             count(*) OVER (PARTITION BY window_start, stage) AS n FROM t)
SELECT window_start, stage, count(*) AS samples,
  min(seconds) FILTER (WHERE i >= ceil(0.5 * n)) AS p50,
  min(seconds) FILTER (WHERE i >= ceil(0.95 * n)) AS p95,
  min(seconds) FILTER (WHERE i >= ceil(0.99 * n)) AS p99
FROM r GROUP BY window_start, stage
"""

REQUEST_RATE_SQL = f"""
SELECT {_FIVE_MIN} AS window_start, cold_start, count(*) AS requests, (count(*) / 300.0)::DOUBLE AS rate
FROM rec_requests WHERE status = 200 GROUP BY 1, 2
"""

COLD_START_SHARE_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE cold_start) AS cold,
  (count(*) FILTER (WHERE cold_start) / count(*))::DOUBLE AS share
FROM rec_requests WHERE status = 200 GROUP BY 1
"""

_HITS_SQL = f"""
h AS (SELECT request_id, bool_or(retrieved_via = 'two_tower') AS hit FROM ({_SLOTS_SQL}) GROUP BY request_id),
e AS (SELECT q.request_id, q.retrieval_mode, coalesce(h.hit, false) AS hit
      FROM rec_requests q LEFT JOIN h USING (request_id) WHERE q.status = 200 AND q.tower_eligible)
"""

TOWER_HIT_RATE_SQL = f"""
WITH {_HITS_SQL}
SELECT retrieval_mode, count(*) AS eligible, count(*) FILTER (WHERE hit) AS hits,
  (count(*) FILTER (WHERE hit) / nullif(count(*), 0))::DOUBLE AS hit_rate
FROM e GROUP BY retrieval_mode
"""

SERVING_HEALTH_REPORT_SQL = f"""
WITH {_HITS_SQL},
cov AS ({CATALOG_COVERAGE_SQL}),
g AS ({SERVED_GINI_SQL}),
t AS ({TOP_SHARE_SQL}),
q AS (SELECT count(*) AS requests, count(*) FILTER (WHERE cold_start) AS cold FROM rec_requests WHERE status = 200),
x AS (SELECT count(*) AS eligible, count(*) FILTER (WHERE hit) AS hits FROM e)
SELECT cov.coverage, g.gini, t.share AS top_ten_share,
  (q.cold / nullif(q.requests, 0))::DOUBLE AS cold_share,
  (x.hits / nullif(x.eligible, 0))::DOUBLE AS tower_hit_rate,
  q.requests
FROM cov, g, t, q, x
"""

_TRAILING_SQL = "SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE ts > {as_of} - INTERVAL {s} SECOND AND ts <= {as_of}"

FUNNEL_COUNTS_SQL = f"""
WITH ev AS ({_TRAILING_SQL.format(as_of=_AS_OF_SQL, s=60)}),
t(event_type) AS (VALUES ('impression'), ('click'), ('add_to_cart'), ('purchase'))
SELECT t.event_type, count(ev.event_id) AS events FROM t LEFT JOIN ev USING (event_type) GROUP BY t.event_type
"""

STREAM_CTR_SQL = f"""
WITH ev AS ({_TRAILING_SQL.format(as_of=_AS_OF_SQL, s=3600)})
SELECT count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  coalesce(count(*) FILTER (WHERE event_type = 'click') / nullif(count(*) FILTER (WHERE event_type = 'impression'), 0), 0)::DOUBLE AS ctr
FROM ev
"""

EVENTS_PER_MINUTE_SQL = f"""
WITH ev AS ({_TRAILING_SQL.format(as_of=_AS_OF_SQL, s=900)})
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS minute, event_type, count(*) AS events
FROM ev GROUP BY 1, 2
"""


def _freshness_sql() -> str:
    from ranklane.operators.state import USER_STATE_SQL

    return f"""
WITH us AS ({USER_STATE_SQL})
SELECT CASE WHEN count(*) = 0 THEN -1.0
  ELSE (epoch_us({_AS_OF_SQL}) - epoch_us(max(last_seen_ts))) / 1e6 END::DOUBLE AS seconds FROM us"""


FEATURE_FRESHNESS_SQL = _freshness_sql()
