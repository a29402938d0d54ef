"""Reports that follow impressions to their outcomes and compare what models are
trained on with what they meet in serving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklane.config import ADD_TO_CART, CLICK, IMPRESSION, PURCHASE
from ranklane.functions.columns import is_type, utc_date
from ranklane.operators.datasets import RANKER_INPUTS
from ranklane.operators.events import earliest_ingest
from ranklane.operators.evaluation import position_propensity
from ranklane.schema import MONEY_SUM


def followed_impressions(log: DataFrame) -> DataFrame:
    """Every impression with its day, surface and outcomes, and one row without them (``day`` and
    ``surface`` null) for each impression id whose outcomes match no impression.

    An outcome belongs to the earliest impression whose ``event_id`` is its
    ``impression_id``, whenever it came. Outcomes are added up by that id first, so
    the shuffle is even and null ids, which match nothing, stay apart.
    """
    events = earliest_ingest(log)
    purchases = F.when(is_type(PURCHASE), F.col("value")).otherwise(0)
    outcomes = events.where(F.col("event_type").isin(CLICK, ADD_TO_CART, PURCHASE)).groupBy("impression_id").agg(
        F.bool_or(is_type(CLICK)).alias("clicked"), F.bool_or(is_type(ADD_TO_CART)).alias("carted"), F.bool_or(is_type(PURCHASE)).alias("purchased"),
        F.count_if(is_type(PURCHASE)).alias("purchases"), F.sum(purchases).cast(MONEY_SUM).alias("revenue"),
    )
    shown = events.where(is_type(IMPRESSION)).groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct("ts", "surface"))).alias("shown"))
    joined = shown.join(outcomes, F.col("event_id") == F.col("impression_id"), "full")
    one = F.posexplode_outer("shown").alias("place", "own")
    rows = joined.select("clicked", "carted", "purchased", "purchases", "revenue", one)
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    return rows.select(
        utc_date(F.col("own.ts")).alias("day"), F.col("own.surface").alias("surface"),
        *[(first & F.coalesce(c, F.lit(False))).alias(c) for c in ("clicked", "carted", "purchased")],
        *[F.when(first, F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("purchases", "revenue")],
    )


def conversion_funnel(followed: DataFrame) -> DataFrame:
    """Per day and surface of the impressions: how many led to a click, a cart and a purchase, and the revenue."""
    counts = followed.where("day is not null").groupBy("day", "surface").agg(
        F.count(F.lit(1)).alias("impressions"), *[F.count_if(c).alias(c) for c in ("clicked", "carted", "purchased")],
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.count_if(F.col("carted") & F.col("purchased")).alias("_both"),
    )
    rate = lambda part, of: F.try_divide(F.col(part).cast("double"), F.col(of).cast("double"))
    return counts.withColumns({"click_rate": rate("clicked", "impressions"), "cart_conversion": rate("_both", "carted")}).drop("_both")


def unmatched_purchases(followed: DataFrame) -> DataFrame:
    """One row: purchases and revenue that belong to no impression."""
    lost = followed.where("day is null")
    return lost.agg(F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def propensity_validation(train: DataFrame) -> DataFrame:
    """Per position: the clicks of items that were also shown first, the clicks they would have
    drawn there by their own rate in the first slot, and the ratio beside the estimated ``theta``.

    Rows are added up by item and position before items meet their rates, so a hot
    item is a handful of rows.
    """
    per = train.groupBy("item_id", "position").agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("long").alias("clicks"))
    first = per.where("position = 0").select("item_id", (F.col("clicks") / F.col("impressions")).alias("rate"))
    sums = per.join(first, "item_id").groupBy("position").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum(F.col("impressions") * F.col("rate")).alias("expected_clicks")
    )
    adjusted = F.try_divide(F.col("clicks").cast("double"), F.col("expected_clicks"))
    theta = position_propensity(train).select("position", "theta")
    return sums.withColumn("adjusted_theta", adjusted).join(F.broadcast(theta), "position", "left").select("position", "impressions", "clicks", "expected_clicks", "adjusted_theta", "theta")


def _profile(rows: DataFrame, side: str) -> DataFrame:
    """Rows, null share, distinct values and mean of every ranker input, from one pass:
    equal values are counted first, and the rest works on those counts."""
    entry = [F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value")) for c in RANKER_INPUTS]
    values = rows.select(F.explode(F.array(*entry)).alias("e")).groupBy("e.input", "e.value").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    return values.groupBy("input").agg(
        F.sum("n").alias(f"{side}_rows"), (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias(f"{side}_null_share"),
        F.count("value").alias(f"{side}_distinct"), F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum(known).cast("double")).alias(f"{side}_mean"),
    )


def feature_skew(train: DataFrame, serving: DataFrame) -> DataFrame:
    """Each ranker input's profile in training and in serving rows; ``collapsed`` marks inputs
    that vary in training and not in serving."""
    names = train.sparkSession.createDataFrame([(c,) for c in RANKER_INPUTS], "input string")
    both = names.join(_profile(train, "train"), "input", "left").join(_profile(serving, "serving"), "input", "left")
    sides = ("train", "serving")
    both = both.fillna(0, [f"{s}_{c}" for s in sides for c in ("rows", "distinct")])
    both = both.withColumns({f"{s}_mean": F.when(F.col("input") != "category_code", F.col(f"{s}_mean")) for s in sides})
    collapsed = (F.col("train_distinct") > 1) & (F.col("serving_distinct") <= 1)
    return both.select("input", *[f"{s}_{c}" for c in ("rows", "null_share", "distinct", "mean") for s in sides], collapsed.alias("collapsed"))


# Reference SQL (DuckDB dialect) with per-row joins.
CONVERSION_FUNNEL_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id, ts) * FROM event_log ORDER BY event_id, ts, ingested_at, event_type, user_id, item_id),
im AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts) AS place FROM ev WHERE event_type = 'impression'),
f AS (SELECT im.event_id, im.ts, any_value(im.surface) AS surface,
        coalesce(bool_or(o.event_type = 'click'), false) AS c, coalesce(bool_or(o.event_type = 'add_to_cart'), false) AS a,
        coalesce(bool_or(o.event_type = 'purchase'), false) AS p, coalesce(sum(o.value) FILTER (WHERE o.event_type = 'purchase'), 0) AS v
      FROM im LEFT JOIN ev o ON o.impression_id = im.event_id AND im.place = 1 AND o.event_type IN ('click', 'add_to_cart', 'purchase')
      GROUP BY im.event_id, im.ts)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, surface, count(*) AS impressions, count(*) FILTER (WHERE c) AS clicked,
  count(*) FILTER (WHERE a) AS carted, count(*) FILTER (WHERE p) AS purchased, CAST(sum(v) AS DECIMAL(20,2)) AS revenue,
  count(*) FILTER (WHERE c) / count(*) AS click_rate, count(*) FILTER (WHERE a AND p) / nullif(count(*) FILTER (WHERE a), 0) AS cart_conversion
FROM f GROUP BY ALL
"""
