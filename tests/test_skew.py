"""Hot keys: one item holds a third of all rows. The bucketed prior counts
must equal a brute-force count, including ties in ts and rows on bucket
boundaries."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ranklane import schema as S
from ranklane.config import DEFAULT_AS_OF
from ranklane.functions.columns import MICROS_PER_HOUR
from ranklane.operators import datasets as ds
from ranklane.operators import state as st

UTC = timezone.utc


def _made_up_events(n=1500, seed=11):
    # Made-up events for the test: item i_hot carries a third of the rows.
    rng = random.Random(seed)
    start = datetime(2025, 3, 20, tzinfo=UTC)
    rows = []
    for k in range(n):
        item = "i_hot" if k % 3 == 0 else f"i_{rng.randrange(40):02d}"
        user = "u_heavy" if k % 4 == 0 else f"u_{rng.randrange(30)}"
        ts = start + timedelta(seconds=rng.choice([0, 1800, 3600]) + 3600 * rng.randrange(30))
        etype = "click" if rng.random() < 0.25 else "impression"
        eid = f"e{k:05d}"
        imp = eid if etype == "impression" else f"e{rng.randrange(n):05d}"
        rows.append((eid, etype, user, item, f"s{k // 5}", "home_feed", "web", k % 10, False,
                     rng.choice(["drama", "news"]), 1 + k % 4, Decimal("0.00"), ts, ts, imp))
    rows += rows[:50]
    return rows


def _brute_force(rows):
    seen = {}
    for r in rows:
        seen[(r[0], r[12])] = r
    hist = sorted(seen.values(), key=lambda r: (r[12], r[1] == "click", r[0]))
    out = {}
    for i, r in enumerate(hist):
        if r[1] != "impression":
            continue
        before = hist[:i]
        out[r[0]] = (
            sum(1 for h in before if h[3] == r[3] and h[1] == "click"),
            sum(1 for h in before if h[3] == r[3] and h[1] == "impression"),
            sum(1 for h in before if h[2] == r[2] and h[9] == r[9] and h[1] == "click"),
            sum(1 for h in before if h[2] == r[2] and h[1] == "click"),
            sum(1 for h in before if h[2] == r[2] and h[3] == r[3] and h[1] == "impression"),
        )
    return out


def test_hot_item_prior_counts(spark):
    rows = _made_up_events()
    events = spark.createDataFrame(rows, S.EVENT_LOG)
    want = _brute_force(rows)
    for bucket in (MICROS_PER_HOUR, 3 * MICROS_PER_HOUR):
        got = ds.ranking_dataset(events, DEFAULT_AS_OF, bucket_micros=bucket).collect()
        assert len(got) == len(want)
        for r in got:
            assert tuple(r[c] for c in ds.RANKING_COUNTS) == want[r["event_id"]], r["event_id"]


def test_hot_user_state(spark):
    rows = _made_up_events()
    events = spark.createDataFrame(rows, S.EVENT_LOG)
    distinct = {(r[0], r[12]): r for r in rows}.values()
    heavy = [r for r in distinct if r[2] == "u_heavy"]
    state = {r["user_id"]: r for r in st.user_state(events, DEFAULT_AS_OF).collect()}
    assert state["u_heavy"]["impressions"] == sum(1 for r in heavy if r[1] == "impression")
    recent = {r["user_id"]: r["items"] for r in st.recent_items(events, DEFAULT_AS_OF).collect()}
    clicks = sorted((r for r in heavy if r[1] == "click"), key=lambda r: (r[12], r[0]), reverse=True)
    assert recent["u_heavy"] == [r[3] for r in clicks[:50]]


def test_later_events_never_change_earlier_rows(spark, sf001):
    from datetime import datetime

    from pyspark.sql import functions as F

    from ranklane.sources import tables

    events = tables.event_log(spark, sf001)
    cut = datetime(2025, 3, 20, 12, 0, tzinfo=UTC)
    cols = ["event_id"] + ds.RANKING_COUNTS
    full = ds.ranking_dataset(events, DEFAULT_AS_OF).where(F.col("ts") < F.lit(cut))
    early = ds.ranking_dataset(events.where(F.col("ts") < F.lit(cut)), DEFAULT_AS_OF)
    a = sorted(tuple(r) for r in full.select(*cols).collect())
    b = sorted(tuple(r) for r in early.select(*cols).collect())
    assert a == b and len(a) > 0
    rf = ds.retrieval_dataset(events, DEFAULT_AS_OF).where(F.col("ts") < F.lit(cut)).drop("label")
    re_ = ds.retrieval_dataset(events.where(F.col("ts") < F.lit(cut)), DEFAULT_AS_OF).drop("label")
    assert sorted(map(tuple, rf.collect())) == sorted(map(tuple, re_.collect()))


def test_training_rows_come_in_ranges_of_time(spark):
    """The hours of the set's partitions don't overlap, so storing it in order takes no further shuffle."""
    events = spark.createDataFrame(_made_up_events(), S.EVENT_LOG)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hour = F.date_trunc("hour", "ts")
        parts = ds.ranking_dataset(events).groupBy(F.spark_partition_id()).agg(F.min(hour).alias("first"), F.max(hour).alias("last")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((p["first"], p["last"]) for p in parts)
    assert len(parts) > 1
    assert all(a[1] < b[0] for a, b in zip(parts, parts[1:]))
