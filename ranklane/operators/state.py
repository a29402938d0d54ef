"""Online serving state, in batch form at a run time.

The online updater keeps per-user counters with a 30-day idle reset,
per-(user, category) clicks, each user's recent clicks, per-(user, item)
exposure runs that end after 6 idle hours, and per-item counters. Here the
same state is computed from the whole log.

Idle resets are found on time buckets no longer than the idle gap: within
a bucket consecutive events are closer than the gap, so a reset can only
happen at the first event of a bucket. Everything is therefore aggregated
per (key, bucket) first (map-side combined, so heavy users and hot items
never land whole in one task) and only the small bucket table is ordered
per key to locate the last reset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane import schema as S
from ranklane.config import (
    ADD_TO_CART,
    CLICK,
    IMPRESSION,
    PAIR_TTL_HOURS,
    PURCHASE,
    RECENT_ITEMS,
    USER_IDLE_DAYS,
)
from ranklane.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, as_instant, is_type
from ranklane.operators.events import distinct_events


def _bucket(ts: Column, micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")


def since_last_reset(buckets: DataFrame, keys: Sequence[str], gap_micros: int, measures: Sequence[str]) -> DataFrame:
    """Per key, sums of ``measures`` over the buckets from the last reset on.

    ``buckets`` has one row per (keys, ``bucket``) with ``first_us`` and
    ``last_us`` (epoch micros of the first and last event). A bucket starts
    a new run when its first event is at least ``gap_micros`` after the
    previous bucket's last event. Returns keys, ``reset_bucket``,
    ``last_us`` and the summed measures.
    """
    order = Window.partitionBy(*keys).orderBy("bucket")
    marked = buckets.withColumn(
        "_starts",
        F.coalesce(F.col("first_us") - F.lag("last_us").over(order) >= F.lit(gap_micros), F.lit(True)),
    )
    reset = F.max(F.when(F.col("_starts"), F.col("bucket"))).over(Window.partitionBy(*keys))
    known = [F.col(k).isNotNull() for k in keys]
    live = marked.where(reduce(and_, known)).withColumn("reset_bucket", reset).where(F.col("bucket") >= F.col("reset_bucket"))
    return live.groupBy(*keys, "reset_bucket").agg(
        F.max("last_us").alias("last_us"), *[F.sum(m).alias(m) for m in measures]
    )


def _user_events(events: DataFrame) -> DataFrame:
    return distinct_events(events.select("event_id", "ts", "event_type", "user_id", "item_id", "category", "value"))


# Partial aggregates. Each state table is a reduction of per-bucket partials
# that merge commutatively, so the batch form (one partial over the whole
# log) and the streaming form (one partial per micro-batch) meet in the same
# reducer.

USER_MEASURES = ["impressions", "clicks", "add_to_cart", "purchase", "revenue"]


def user_day_partials(ev: DataFrame) -> DataFrame:
    """Per (user, day bucket): first and last event time, funnel counts, revenue."""
    return ev.groupBy("user_id", _bucket(F.col("ts"), MICROS_PER_DAY).alias("bucket")).agg(
        F.min(F.unix_micros("ts")).alias("first_us"),
        F.max(F.unix_micros("ts")).alias("last_us"),
        F.count_if(is_type(IMPRESSION)).alias("impressions"),
        F.count_if(is_type(CLICK)).alias("clicks"),
        F.count_if(is_type(ADD_TO_CART)).alias("add_to_cart"),
        F.count_if(is_type(PURCHASE)).alias("purchase"),
        F.sum(F.when(is_type(PURCHASE), F.col("value")).otherwise(F.lit(0).cast(S.MONEY))).cast(S.MONEY_SUM).alias("revenue"),
    )


def merge_user_days(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id", "bucket").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        *[F.sum(m).alias(m) for m in USER_MEASURES],
    )


def category_day_partials(ev: DataFrame) -> DataFrame:
    clicks = ev.where(is_type(CLICK))
    return clicks.groupBy("user_id", _bucket(F.col("ts"), MICROS_PER_DAY).alias("bucket"), "category").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def merge_category_days(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id", "bucket", "category").agg(F.sum("clicks").alias("clicks"))


def recent_day_partials(ev: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    """Per (user, day bucket) the newest ``n`` clicks. The ``row_number <= n``
    filter is planned as a window group limit, so at most ``n`` clicks per
    user-day leave each map task."""
    clicks = ev.where(is_type(CLICK)).withColumn("bucket", _bucket(F.col("ts"), MICROS_PER_DAY))
    newest = Window.partitionBy("user_id", "bucket").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    return (
        clicks.withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") <= n)
        .select("user_id", "bucket", "ts", "event_id", "item_id")
    )


def merge_recent_days(partials: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    return recent_day_partials(partials.withColumn("event_type", F.lit(CLICK)), n)


def pair_partials(ev: DataFrame, ttl_micros: int) -> DataFrame:
    imps = ev.where(is_type(IMPRESSION))
    return imps.groupBy("user_id", "item_id", _bucket(F.col("ts"), min(ttl_micros, MICROS_PER_HOUR)).alias("bucket")).agg(
        F.min(F.unix_micros("ts")).alias("first_us"),
        F.max(F.unix_micros("ts")).alias("last_us"),
        F.count(F.lit(1)).alias("impressions"),
    )


def merge_pairs(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id", "item_id", "bucket").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("impressions").alias("impressions")
    )


def item_partials(ev: DataFrame) -> DataFrame:
    """Per item: impression and click counts and the latest impression's
    ``(ts, event_id, category, price_tier)``."""
    latest = F.max(F.when(is_type(IMPRESSION), F.struct("ts", "event_id", "category", "price_tier")))
    return ev.where(F.col("event_type").isin(IMPRESSION, CLICK)).groupBy("item_id").agg(
        F.count_if(is_type(IMPRESSION)).alias("impressions"),
        F.count_if(is_type(CLICK)).alias("clicks"),
        latest.alias("latest"),
    )


def merge_items(partials: DataFrame) -> DataFrame:
    return partials.groupBy("item_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.max("latest").alias("latest")
    )


def popularity_partials(ev: DataFrame) -> DataFrame:
    return ev.where(is_type(CLICK)).groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))


def merge_popularity(partials: DataFrame) -> DataFrame:
    return partials.groupBy("item_id").agg(F.sum("clicks").alias("clicks"))


# Reducers from merged partials to the state tables.


def _live(as_of, last_us: Column, idle_micros: int) -> Column:
    return F.unix_micros(F.lit(as_instant(as_of))) - last_us < F.lit(idle_micros)


def resets_from_days(days: DataFrame, as_of, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    idle = idle_days * MICROS_PER_DAY
    state = since_last_reset(days, ["user_id"], idle, USER_MEASURES)
    return state.where(_live(as_of, F.col("last_us"), idle))


def user_state_from_days(days: DataFrame, as_of, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    s = resets_from_days(days, as_of, idle_days)
    return s.select(
        "user_id",
        F.col("impressions").cast("long"),
        F.col("clicks").cast("long"),
        F.col("add_to_cart").cast("long"),
        F.col("purchase").cast("long"),
        F.col("revenue").cast(S.MONEY_SUM),
        F.timestamp_micros("last_us").alias("last_seen_ts"),
    )


def category_state_from_days(cat_days: DataFrame, resets: DataFrame) -> DataFrame:
    live = cat_days.join(resets.select("user_id", "reset_bucket"), "user_id").where(F.col("bucket") >= F.col("reset_bucket"))
    return live.groupBy("user_id", "category").agg(F.sum("clicks").cast("long").alias("clicks"))


def recent_from_days(recent_days: DataFrame, resets: DataFrame, n: int = RECENT_ITEMS) -> DataFrame:
    live = recent_days.join(resets.select("user_id", "reset_bucket"), "user_id").where(F.col("bucket") >= F.col("reset_bucket"))
    newest = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    live = live.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    lists = live.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "event_id", "item_id")), asc=False).alias("_clicks")
    )
    return lists.select("user_id", F.transform(F.slice("_clicks", 1, n), lambda c: c["item_id"]).alias("items"))


def fatigue_from_pairs(pairs: DataFrame, as_of, ttl_hours: float = PAIR_TTL_HOURS) -> DataFrame:
    ttl = int(ttl_hours * MICROS_PER_HOUR)
    runs = since_last_reset(pairs, ["user_id", "item_id"], ttl, ["impressions"])
    end = F.unix_micros(F.lit(as_instant(as_of)))
    open_runs = runs.where((F.col("last_us") <= end) & (end - F.col("last_us") < F.lit(ttl)))
    return open_runs.select(
        "user_id",
        "item_id",
        F.col("impressions").cast("long"),
        F.timestamp_micros(F.col("last_us") + F.lit(ttl)).alias("expires_at"),
    )


def item_state_from_partials(items: DataFrame) -> DataFrame:
    return items.select(
        "item_id",
        F.col("impressions").cast("long"),
        F.col("clicks").cast("long"),
        F.col("latest.category").alias("category"),
        F.col("latest.price_tier").alias("price_tier"),
    )


def popularity_from_partials(pop: DataFrame) -> DataFrame:
    return pop.select("item_id", F.col("clicks").cast("long"))


# Batch forms at a run time.


def user_resets(events: DataFrame, as_of, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    """Per live user: the day bucket its current state started, its counters
    since then and the last event time."""
    return resets_from_days(user_day_partials(_user_events(events)), as_of, idle_days)


def user_state(events: DataFrame, as_of, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    """Per live user, counters since the last idle reset and the last event time."""
    return user_state_from_days(user_day_partials(_user_events(events)), as_of, idle_days)


def _clicks(events: DataFrame) -> DataFrame:
    return distinct_events(events.where(is_type(CLICK)).select("event_id", "ts", "event_type", "user_id", "item_id", "category"))


def user_category_state(events: DataFrame, as_of, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    """Per live user and category: clicks since the user's last reset."""
    return category_state_from_days(category_day_partials(_clicks(events)), user_resets(events, as_of, idle_days))


def recent_items(events: DataFrame, as_of, n: int = RECENT_ITEMS, idle_days: int = USER_IDLE_DAYS) -> DataFrame:
    """Per live user with clicks since the reset: the last ``n`` clicked items,
    newest first by ``(ts, event_id)``, repeats kept."""
    return recent_from_days(recent_day_partials(_clicks(events), n), user_resets(events, as_of, idle_days), n)


def fatigue_state(events: DataFrame, as_of, ttl_hours: float = PAIR_TTL_HOURS) -> DataFrame:
    """Per (user, item) exposure run still open at ``as_of``: impressions of
    the run and ``expires_at`` = last impression + ttl. A run ends when the
    next impression of the pair comes ``ttl_hours`` or more later."""
    imps = distinct_events(events.where(is_type(IMPRESSION)).select("event_id", "ts", "event_type", "user_id", "item_id"))
    return fatigue_from_pairs(pair_partials(imps, int(ttl_hours * MICROS_PER_HOUR)), as_of, ttl_hours)


def item_state(events: DataFrame) -> DataFrame:
    """Per item with an impression or click: all-time counts and the
    category and price tier of its latest impression by ``(ts, event_id)``."""
    ev = distinct_events(
        events.where(F.col("event_type").isin(IMPRESSION, CLICK)).select(
            "event_id", "ts", "event_type", "item_id", "category", "price_tier"
        )
    )
    return item_state_from_partials(item_partials(ev))


def item_popularity(events: DataFrame) -> DataFrame:
    """All-time clicks per clicked item."""
    clicks = distinct_events(events.where(is_type(CLICK)).select("event_id", "ts", "event_type", "item_id"))
    return popularity_from_partials(popularity_partials(clicks))


# Reference SQL (DuckDB dialect) at the default run time, written with
# per-key windows over the events, used to test the bucketed operators above.

_AS_OF_US = "epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00')"
_DAY_US = 86_400_000_000

USER_RUNS_SQL = f"""
ev AS (SELECT DISTINCT ON (event_id, ts) *, epoch_us(ts) AS us FROM event_log),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 30 * {_DAY_US} THEN 1 ELSE 0 END AS starts
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS run FROM g),
u AS (SELECT user_id, max(run) AS run, max(us) AS last_us FROM r GROUP BY user_id
      HAVING {_AS_OF_US} - max(us) < 30 * {_DAY_US}),
cur AS (SELECT r.* FROM r JOIN u ON r.user_id = u.user_id AND r.run = u.run)
"""

USER_STATE_SQL = f"""
WITH {USER_RUNS_SQL}
SELECT user_id,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
  CAST(coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue,
  max(ts) AS last_seen_ts
FROM cur GROUP BY user_id
"""

USER_CATEGORY_STATE_SQL = f"""
WITH {USER_RUNS_SQL}
SELECT user_id, category, count(*) AS clicks FROM cur WHERE event_type = 'click' GROUP BY user_id, category
"""

RECENT_ITEMS_SQL = f"""
WITH {USER_RUNS_SQL}
SELECT user_id, list(item_id ORDER BY ts DESC, event_id DESC)[1:50] AS items
FROM cur WHERE event_type = 'click' GROUP BY user_id
"""

FATIGUE_STATE_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id, ts) *, epoch_us(ts) AS us FROM event_log WHERE event_type = 'impression'),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w >= 6 * 3600000000 THEN 1 ELSE 0 END AS starts
      FROM ev WINDOW w AS (PARTITION BY user_id, item_id ORDER BY ts, event_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS run FROM g),
p AS (SELECT user_id, item_id, max(run) AS run, max(us) AS last_us FROM r GROUP BY user_id, item_id)
SELECT r.user_id, r.item_id, count(*) AS impressions, make_timestamp(p.last_us + 6 * 3600000000) AS expires_at
FROM r JOIN p ON r.user_id = p.user_id AND r.item_id = p.item_id AND r.run = p.run
WHERE p.last_us <= {_AS_OF_US} AND {_AS_OF_US} - p.last_us < 6 * 3600000000
GROUP BY r.user_id, r.item_id, p.last_us
"""

ITEM_STATE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE event_type IN ('impression', 'click'))
SELECT item_id,
  count(*) FILTER (WHERE event_type = 'impression') AS impressions,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  first(category ORDER BY ts DESC, event_id DESC) FILTER (WHERE event_type = 'impression') AS category,
  first(price_tier ORDER BY ts DESC, event_id DESC) FILTER (WHERE event_type = 'impression') AS price_tier
FROM ev GROUP BY item_id
"""

ITEM_POPULARITY_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE event_type = 'click')
SELECT item_id, count(*) AS clicks FROM ev GROUP BY item_id
"""
