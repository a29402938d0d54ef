"""Online state maintained from an event stream.

Each micro-batch drops the events whose ``(event_id, ts)`` an earlier batch
has seen, however late they come: keys are stored by event day, and only the
days that a batch touches are read. It then writes partial aggregates of the
wanted state tables into its own ``batch_id`` folder; partials merge
commutatively (sums, minima, maxima, bounded top-n lists), so the merged
state is the same however the stream is cut into batches and in whatever
order events arrive. A replayed batch looks only at keys of batches before it
and overwrites its own folders, so a restart from the checkpoint never
counts a batch twice. The state at a run time is read by the same reducers
as the batch form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ranklane.config import PAIR_TTL_HOURS, RECENT_ITEMS, USER_IDLE_DAYS
from ranklane.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, truncate_to
from ranklane.operators import state as st
from ranklane.operators.events import EVENT_KEY

DEFAULT_LATENESS = "30 days"

Step = Callable[[DataFrame], DataFrame]


def minute_partials(ev: DataFrame) -> DataFrame:
    return ev.groupBy(truncate_to(F.col("ts"), 60).alias("minute"), "event_type").agg(F.count(F.lit(1)).alias("events"))


def merge_minutes(partials: DataFrame) -> DataFrame:
    return partials.groupBy("minute", "event_type").agg(F.sum("events").alias("events"))


def partial_tables(recent: int = RECENT_ITEMS) -> dict[str, tuple[Step, Step]]:
    """How each partial table is built from events, and how its parts merge.
    ``recent`` is the number of clicks kept for a user."""
    return {
        "user_days": (st.user_day_partials, st.merge_user_days),
        "category_days": (st.category_day_partials, st.merge_category_days),
        "recent_days": (lambda ev: st.recent_day_partials(ev, recent), lambda p: st.merge_recent_days(p, recent)),
        "pairs": (lambda ev: st.pair_partials(ev, int(PAIR_TTL_HOURS * MICROS_PER_HOUR)), st.merge_pairs),
        "items": (st.item_partials, st.merge_items),
        "popularity": (st.popularity_partials, st.merge_popularity),
        "minutes": (minute_partials, merge_minutes),
    }


STATE_TABLES = ("user_days", "category_days", "recent_days", "pairs", "items", "popularity")

EVENT_COLUMNS = ["event_id", "ts", "event_type", "user_id", "item_id", "category", "price_tier", "value"]


def deduplicated(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Stream of distinct events; events later than ``lateness`` behind the
    newest event time seen are dropped (so lateness must cover the feed)."""
    return events.select(*EVENT_COLUMNS).withWatermark("ts", lateness).dropDuplicates(EVENT_KEY)


SEEN = "event_id string, ts timestamp, batch_id long, day long"


def unseen(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The distinct events of a batch that no earlier batch holds, with their ``day``."""
    day = F.coalesce(F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).cast("long"), F.lit(0))
    events = batch.select(*EVENT_COLUMNS, day.alias("day")).dropDuplicates(EVENT_KEY)
    days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]
    before = batch.sparkSession.read.schema(SEEN).parquet(seen).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
    same = [events["day"] == before["day"], *[events[k].eqNullSafe(before[k]) for k in EVENT_KEY]]
    return events.join(before, same, "left_anti")


def write_partials(batch: DataFrame, batch_id: int, out: str, tables: Sequence[str], recent: int = RECENT_ITEMS) -> None:
    events = unseen(batch, batch_id, f"{out}/seen").persist()
    try:
        keys = events.select(*EVENT_KEY, "day")
        keys.write.mode("overwrite").partitionBy("day").parquet(f"{out}/seen/batch_id={batch_id}")
        for name in tables:
            build, _ = partial_tables(recent)[name]
            build(events).write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
    finally:
        events.unpersist()


def start_state_stream(
    events: DataFrame,
    out: str,
    checkpoint: str,
    tables: Sequence[str] = STATE_TABLES,
    recent: int = RECENT_ITEMS,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the partial state ``tables`` under ``out``."""
    spark = events.sparkSession
    none = spark.createDataFrame([], "event_id string, ts timestamp, day long")
    none.write.mode("overwrite").partitionBy("day").parquet(f"{out}/seen/batch_id=-1")
    writer = (
        events.select(*EVENT_COLUMNS)
        .writeStream.foreachBatch(lambda df, bid: write_partials(df, bid, out, tables, recent))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@dataclass
class OnlineState:
    user_state: DataFrame
    category_state: DataFrame
    recent_items: DataFrame
    fatigue: DataFrame
    item_state: DataFrame
    popularity: DataFrame


class StoredState:
    """The state tables at ``as_of`` from the partials under ``out``. Each needs
    only its own partial tables; those of users also need ``user_days``."""

    def __init__(self, spark: SparkSession, out: str, as_of, idle_days: int = USER_IDLE_DAYS, recent: int = RECENT_ITEMS):
        self.spark, self.out, self.as_of, self.idle_days, self.recent = spark, out, as_of, idle_days, recent

    def _merged(self, name: str) -> DataFrame:
        _, merge = partial_tables(self.recent)[name]
        return merge(self.spark.read.parquet(f"{self.out}/{name}").drop("batch_id"))

    @cached_property
    def _resets(self) -> DataFrame:
        return st.resets_from_days(self._merged("user_days"), self.as_of, self.idle_days)

    @cached_property
    def user_state(self) -> DataFrame:
        return st.user_state_from_days(self._merged("user_days"), self.as_of, self.idle_days)

    @cached_property
    def category_state(self) -> DataFrame:
        return st.category_state_from_days(self._merged("category_days"), self._resets)

    @cached_property
    def recent_items(self) -> DataFrame:
        return st.recent_from_days(self._merged("recent_days"), self._resets, self.recent)

    @cached_property
    def fatigue(self) -> DataFrame:
        return st.fatigue_from_pairs(self._merged("pairs"), self.as_of)

    @cached_property
    def item_state(self) -> DataFrame:
        return st.item_state_from_partials(self._merged("items"))

    @cached_property
    def events_per_minute(self) -> DataFrame:
        """Events by minute and type over the whole stream, however late they came."""
        return self._merged("minutes")

    @cached_property
    def popularity(self) -> DataFrame:
        return st.popularity_from_partials(self._merged("popularity"))


def read_state(spark: SparkSession, out: str, as_of, idle_days: int = USER_IDLE_DAYS, recent: int = RECENT_ITEMS) -> StoredState:
    return StoredState(spark, out, as_of, idle_days, recent)


def windowed_popularity_stream(
    events: DataFrame, out: str, checkpoint: str, length: str = "1 hour", slide: str = "15 minutes", lateness: str = "4 days"
) -> StreamingQuery:
    """Clicks per item in sliding event-time windows, in update mode; each
    micro-batch's updated counts are written to its own folder and the
    latest count per (window, item) is the result."""
    clicks = deduplicated(events, lateness).where(F.col("event_type") == "click")
    counts = clicks.groupBy(F.window("ts", length, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("clicks"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "clicks")

    def sink(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={bid}")

    return (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def read_windowed_popularity(spark: SparkSession, out: str) -> DataFrame:
    """Latest count per (window, item) across the update batches."""
    log = spark.read.parquet(out)
    latest = log.groupBy("window_start", "window_end", "item_id").agg(F.max_by("clicks", "batch_id").alias("clicks"))
    return latest.select("window_start", "window_end", "item_id", F.col("clicks").cast("long"))


def windowed_popularity_batch(events: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """The batch form of windowed popularity, for comparison with the stream."""
    from ranklane.operators.events import distinct_events

    clicks = distinct_events(events.where(F.col("event_type") == "click").select("event_id", "ts", "item_id"))
    counts = clicks.groupBy(F.window("ts", length, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "clicks")


def batch_state(events: DataFrame, as_of) -> OnlineState:
    """All online state tables at ``as_of`` from one replay-free pass over the
    log: the de-duplicated projection is stored once and every partial
    table is built from it, then the stream's reducers apply."""
    from ranklane.operators.events import distinct_events
    from ranklane.session import stored

    ev = stored(distinct_events(events.select(*EVENT_COLUMNS)), "distinct_events")
    merged = {}
    for name in STATE_TABLES:
        build, _ = partial_tables()[name]
        merged[name] = stored(build(ev), name)
    days = merged["user_days"]
    resets = st.resets_from_days(days, as_of).checkpoint(eager=True)
    return OnlineState(
        user_state=st.user_state_from_days(days, as_of),
        category_state=st.category_state_from_days(merged["category_days"], resets),
        recent_items=st.recent_from_days(merged["recent_days"], resets, RECENT_ITEMS),
        fatigue=st.fatigue_from_pairs(merged["pairs"], as_of),
        item_state=st.item_state_from_partials(merged["items"]),
        popularity=st.popularity_from_partials(merged["popularity"]),
    )


# Reference SQL (DuckDB dialect) for windowed popularity with the default
# one-hour windows sliding by 15 minutes: each click falls in the four
# windows starting at its 15-minute floor and the three slides before it.
ITEM_POPULARITY_WINDOWED_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE event_type = 'click'),
w AS (SELECT item_id, to_timestamp(floor(epoch(ts) / 900) * 900 - k * 900) AS window_start FROM ev, range(0, 4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, item_id, count(*) AS clicks
FROM w GROUP BY window_start, item_id
"""
