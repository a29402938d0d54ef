"""Data-quality audits of the event log: referential integrity (orphan
clicks and purchases, unknown items) and behavioural checks (position
bias, repeat-exposure fatigue, the daily cycle), gathered into one verdict
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklane.config import (
    AUDIT_DIURNAL_RATIO,
    AUDIT_FATIGUE_DECAY,
    AUDIT_FATIGUE_MIN_IMPRESSIONS,
    AUDIT_FATIGUE_TOLERANCE,
    AUDIT_POSITION_RATIO,
    CLICK,
    IMPRESSION,
    PURCHASE,
)
from ranklane.functions.columns import is_type, safe_ratio, utc_date, utc_hour_of_day
from ranklane.operators.events import distinct_events


def _typed(events: DataFrame, event_type: str, *cols: str) -> DataFrame:
    return distinct_events(events.where(is_type(event_type)).select("event_id", "ts", *cols))


def orphan_clicks(events: DataFrame) -> DataFrame:
    """Clicks with no impression of the same ``impression_id``; a null id is an orphan."""
    clicks = _typed(events, CLICK, "impression_id")
    imps = events.where(is_type(IMPRESSION) & F.col("impression_id").isNotNull()).select("impression_id")
    return clicks.join(imps, "impression_id", "left_anti").select("event_id", "ts", "impression_id")


def orphan_purchases(events: DataFrame) -> DataFrame:
    """Purchases with no click of the same ``impression_id``; null never matches."""
    buys = _typed(events, PURCHASE, "impression_id")
    clicks = events.where(is_type(CLICK) & F.col("impression_id").isNotNull()).select("impression_id")
    return buys.join(clicks, "impression_id", "left_anti").select("event_id", "ts", "impression_id")


def missing_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct event items absent from the item dimension, with their stored row counts."""
    per_item = events.groupBy("item_id").agg(F.count(F.lit(1)).alias("events"))
    return per_item.join(items.select("item_id"), "item_id", "left_anti")


def exposure_index(events: DataFrame) -> DataFrame:
    """1-based place of each impression among the impressions of the same
    (session, item), by ``(ts, event_id)``. Sessions are small, so the
    window partitions are bounded."""
    imps = _typed(events, IMPRESSION, "session_id", "item_id")
    order = Window.partitionBy("session_id", "item_id").orderBy("ts", "event_id")
    return imps.select("event_id", "session_id", "item_id", F.row_number().over(order).cast("int").alias("exposure"))


def clicked_impressions(events: DataFrame) -> DataFrame:
    """Replay-free impressions with ``clicked``: some click carries the same
    non-null ``impression_id`` (several clicks count once)."""
    imps = _typed(events, IMPRESSION, "impression_id", "session_id", "item_id", "position")
    clicked_ids = (
        events.where(is_type(CLICK) & F.col("impression_id").isNotNull())
        .select("impression_id")
        .distinct()
        .withColumn("clicked", F.lit(True))
    )
    return imps.join(clicked_ids, "impression_id", "left").withColumn("clicked", F.coalesce("clicked", F.lit(False)))


def ctr_by_position(events: DataFrame) -> DataFrame:
    per = clicked_impressions(events).groupBy("position").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks")
    )
    return per.select("position", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"))


def fatigue_curve(events: DataFrame, max_exposure: int = 4) -> DataFrame:
    """CTR by repeat exposure 1..4 within a session, relative to the first
    exposure and judged against ``0.55^(n-1)``."""
    imps = clicked_impressions(events)
    order = Window.partitionBy("session_id", "item_id").orderBy("ts", "event_id")
    numbered = imps.withColumn("n", F.row_number().over(order).cast("int")).where(F.col("n") <= max_exposure)
    per = numbered.groupBy("n").agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    per = per.withColumn("ctr", F.col("clicks") / F.col("impressions"))
    first = F.max(F.when(F.col("n") == 1, F.col("ctr"))).over(Window.partitionBy(F.lit(0)))
    relative = F.when(F.coalesce(first, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("ctr") / first)
    expected = F.pow(F.lit(AUDIT_FATIGUE_DECAY), F.col("n") - 1)
    out = per.select("n", "impressions", "clicks", "ctr", relative.alias("relative"), expected.alias("expected"))
    return out.select(
        "*",
        (F.col("impressions") >= AUDIT_FATIGUE_MIN_IMPRESSIONS).alias("judged"),
        (F.abs(F.col("relative") - F.col("expected")) < AUDIT_FATIGUE_TOLERANCE).alias("within"),
    )


def diurnal_profile(events: DataFrame) -> DataFrame:
    imps = _typed(events, IMPRESSION)
    return imps.groupBy(utc_hour_of_day(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("impressions"))


def event_type_summary(events: DataFrame) -> DataFrame:
    ev = distinct_events(events.select("event_id", "ts", "event_type"))
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("latest_ts"))


def log_coverage(events: DataFrame) -> DataFrame:
    ev = distinct_events(events.select("event_id", "ts", "user_id", "item_id", "session_id"))
    return ev.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("session_id").alias("sessions"),
        utc_date(F.min("ts")).alias("first_date"),
        utc_date(F.max("ts")).alias("last_date"),
    )


def validate_log(events: DataFrame, items: DataFrame) -> DataFrame:
    """One row per check ``(check, observed, threshold, passed)`` plus ``all``."""

    def count_check(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
            F.lit(name).alias("check"), "observed", F.lit(0.0).alias("threshold"), (F.col("observed") == 0).alias("passed")
        )

    pos = ctr_by_position(events).agg(
        F.min_by("ctr", "position").alias("first"), F.max_by("ctr", "position").alias("last")
    )
    position_bias = pos.select(
        F.lit("position_bias").alias("check"),
        safe_ratio(F.col("first"), F.col("last")).alias("observed"),
        F.lit(AUDIT_POSITION_RATIO).alias("threshold"),
    ).withColumn("passed", F.coalesce(F.col("observed") > AUDIT_POSITION_RATIO, F.lit(True)))
    fat = fatigue_curve(events).agg(
        F.count(F.lit(1)).alias("levels"), F.count_if(F.col("judged") & ~F.col("within")).alias("bad")
    )
    fatigue = fat.select(
        F.lit("fatigue").alias("check"),
        F.col("bad").cast("double").alias("observed"),
        F.lit(0.0).alias("threshold"),
        ((F.col("levels") >= 2) & (F.col("bad") == 0)).alias("passed"),
    )
    di = diurnal_profile(events).agg(F.max("impressions").alias("hi"), F.min("impressions").alias("lo"))
    diurnal = di.select(
        F.lit("diurnal").alias("check"),
        safe_ratio(F.col("hi"), F.col("lo")).alias("observed"),
        F.lit(AUDIT_DIURNAL_RATIO).alias("threshold"),
    ).withColumn("passed", F.coalesce(F.col("observed") > AUDIT_DIURNAL_RATIO, F.lit(False)))
    checks = (
        count_check("orphan_clicks", orphan_clicks(events))
        .unionByName(count_check("orphan_purchases", orphan_purchases(events)))
        .unionByName(count_check("missing_items", missing_items(events, items)))
        .unionByName(position_bias)
        .unionByName(fatigue)
        .unionByName(diurnal)
    )
    # The few verdicts are gathered into one row, so that adding "all" doesn't run every check again.
    row = F.struct("check", "observed", "threshold", "passed")
    every = checks.agg(F.collect_list(row).alias("rows"), F.bool_and("passed").alias("passed"))
    none = F.lit(None).cast("double")
    overall = F.array(F.struct(F.lit("all").alias("check"), none.alias("observed"), none.alias("threshold"), F.col("passed").alias("passed")))
    return every.select(F.explode(F.concat("rows", overall)).alias("r")).select("r.*")


# Reference SQL (DuckDB dialect), used to test the audits above.

_EV_SQL = "SELECT DISTINCT ON (event_id, ts) * FROM event_log"

ORPHAN_CLICKS_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT event_id, ts, impression_id FROM ev c WHERE event_type = 'click'
  AND NOT EXISTS (SELECT 1 FROM event_log i WHERE i.event_type = 'impression' AND i.impression_id = c.impression_id)
"""

ORPHAN_PURCHASES_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT event_id, ts, impression_id FROM ev p WHERE event_type = 'purchase'
  AND NOT EXISTS (SELECT 1 FROM event_log c WHERE c.event_type = 'click' AND c.impression_id = p.impression_id)
"""

MISSING_ITEMS_SQL = """
SELECT item_id, count(*) AS events FROM event_log e
WHERE NOT EXISTS (SELECT 1 FROM item_catalog c WHERE c.item_id = e.item_id) GROUP BY item_id
"""

EXPOSURE_INDEX_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT event_id, session_id, item_id,
  CAST(row_number() OVER (PARTITION BY session_id, item_id ORDER BY ts, event_id) AS INTEGER) AS exposure
FROM ev WHERE event_type = 'impression'
"""

_CLICKED_SQL = f"""
ev AS ({_EV_SQL}),
ci AS (SELECT DISTINCT impression_id FROM event_log WHERE event_type = 'click' AND impression_id IS NOT NULL),
im AS (SELECT ev.*, ci.impression_id IS NOT NULL AS clicked,
         row_number() OVER (PARTITION BY session_id, item_id ORDER BY ts, event_id) AS n
       FROM ev LEFT JOIN ci USING (impression_id) WHERE event_type = 'impression')
"""

CTR_BY_POSITION_SQL = f"""
WITH {_CLICKED_SQL}
SELECT position, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
  (count(*) FILTER (WHERE clicked) / count(*))::DOUBLE AS ctr
FROM im GROUP BY position
"""

FATIGUE_CURVE_SQL = f"""
WITH {_CLICKED_SQL},
c AS (SELECT CAST(n AS INTEGER) AS n, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
        (count(*) FILTER (WHERE clicked) / count(*))::DOUBLE AS ctr FROM im WHERE n <= 4 GROUP BY n),
f AS (SELECT max(ctr) FILTER (WHERE n = 1) AS first FROM c),
r AS (SELECT c.*, CASE WHEN coalesce(f.first, 0) = 0 THEN 0.0 ELSE c.ctr / f.first END AS relative,
        pow(0.55, c.n - 1) AS expected FROM c, f)
SELECT n, impressions, clicks, ctr, relative, expected, impressions >= 5000 AS judged,
  abs(relative - expected) < 0.12 AS within FROM r
"""

DIURNAL_PROFILE_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT CAST(floor(epoch_us(ts) / 3600000000) % 24 AS INTEGER) AS hour, count(*) AS impressions
FROM ev WHERE event_type = 'impression' GROUP BY 1
"""

EVENT_TYPE_SUMMARY_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT event_type, count(*) AS events, max(ts) AS latest_ts FROM ev GROUP BY event_type
"""

LOG_COVERAGE_SQL = f"""
WITH ev AS ({_EV_SQL})
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(DISTINCT session_id) AS sessions,
  (DATE '1970-01-01' + CAST(floor(epoch(min(ts)) / 86400) AS INTEGER)) AS first_date,
  (DATE '1970-01-01' + CAST(floor(epoch(max(ts)) / 86400) AS INTEGER)) AS last_date
FROM ev
"""

VALIDATE_LOG_SQL = f"""
WITH {_CLICKED_SQL},
pos AS (SELECT position, count(*) FILTER (WHERE clicked) / count(*) AS ctr FROM im GROUP BY position),
fc AS ({FATIGUE_CURVE_SQL}),
checks AS (
  SELECT 'orphan_clicks' AS "check", (SELECT count(*) FROM ({ORPHAN_CLICKS_SQL}))::DOUBLE AS observed, 0.0 AS threshold
  UNION ALL SELECT 'orphan_purchases', (SELECT count(*) FROM ({ORPHAN_PURCHASES_SQL}))::DOUBLE, 0.0
  UNION ALL SELECT 'missing_items', (SELECT count(*) FROM ({MISSING_ITEMS_SQL}))::DOUBLE, 0.0
  UNION ALL SELECT 'position_bias',
    ((SELECT ctr FROM pos ORDER BY position LIMIT 1) / nullif((SELECT ctr FROM pos ORDER BY position DESC LIMIT 1), 0))::DOUBLE, 1.8
  UNION ALL SELECT 'fatigue', (SELECT count(*) FILTER (WHERE judged AND NOT within) FROM fc)::DOUBLE, 0.0
  UNION ALL SELECT 'diurnal', (SELECT (max(impressions) / nullif(min(impressions), 0))::DOUBLE FROM ({DIURNAL_PROFILE_SQL})), 2.0
),
verdicts AS (
  SELECT "check", observed, threshold,
    CASE "check"
      WHEN 'position_bias' THEN coalesce(observed > 1.8, true)
      WHEN 'fatigue' THEN (SELECT count(*) FROM fc) >= 2 AND observed = 0
      WHEN 'diurnal' THEN coalesce(observed > 2.0, false)
      ELSE observed = 0 END AS passed
  FROM checks)
SELECT * FROM verdicts
UNION ALL SELECT 'all', NULL::DOUBLE, NULL::DOUBLE, bool_and(passed) FROM verdicts
"""
