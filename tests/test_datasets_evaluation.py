from datetime import datetime

import pytest

from ranklane.operators import datasets as ds


def test_labels_share_the_shuffle_that_removes_replays(spark):
    kinds = "event_id string, ts timestamp, event_type string, user_id string, item_id string, session_id string, category string, position int, is_new_user boolean, price_tier int, impression_id string"
    at = datetime(2026, 1, 1)
    shown, other = [(e, at, "impression", "u", "i", "s", "c", 0, False, 1, e) for e in ("a", "b")]
    click = ("k", at, "click", "u", "i", "s", "c", 0, False, 1, "a")
    events = spark.createDataFrame([shown, shown, other, click, click], kinds)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        labelled = ds.history(events, materialize=False)
        assert labelled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # events, and clicked ids
        assert sorted((r.event_id, r.label) for r in labelled.collect()) == [("a", 1), ("b", 0), ("k", 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
