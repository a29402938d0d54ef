import json
from datetime import datetime, timedelta, timezone

import pytest
from ranklane.config import DEFAULT_AS_OF
from ranklane.operators import state as st
from ranklane.sources import tables
from ranklane.streaming import state_stream as ss

UTC = timezone.utc


def _event(**over):
    # Made-up event payload for the test.
    e = {
        "event_id": "e1", "event_type": "impression", "user_id": "u_1", "item_id": "i_00001",
        "session_id": "s1", "surface": "home_feed", "device": "web", "position": 3, "is_new_user": False,
        "category": "drama", "price_tier": 2, "ts": "2025-03-29T10:00:00.000+00:00", "impression_id": "e1",
    }
    e.update(over)
    return e


def _drop(d, key):
    d = dict(d)
    d.pop(key)
    return d


CASES = [
    (json.dumps(_event()), None),
    (json.dumps(_event(position="4", price_tier="3")), None),
    (json.dumps(_event(is_new_user="FALSE")), None),
    (json.dumps(_event(ts="2025-03-29T11:00:00+01:00")), None),
    (json.dumps(_event(ts="2025-03-29T10:00:00Z")), None),
    (json.dumps(_event(ts="2025-03-29T10:00:00")), None),
    (json.dumps(_event(value="1.005", event_type="purchase")), None),
    (json.dumps(_event(ctx={"x": "y" * 50})), None),
    (json.dumps(_drop(_event(), "impression_id")), None),
    (json.dumps(_event())[:40], "bad_json"),
    ("[1, 2]", "bad_json"),
    (None, "bad_json"),
    (json.dumps(_drop(_event(), "device")), "missing_field"),
    (json.dumps(_event(price_tier=None)), "bad_value"),
    (json.dumps(_event(position="top")), "bad_value"),
    (json.dumps(_event(position=40000)), "bad_value"),
    (json.dumps(_event(is_new_user="maybe")), "bad_value"),
    (json.dumps(_event(ts="2025-02-30T25:61:00+00:00")), "bad_value"),
]


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_state_stream_keeps_late_events_and_ignores_replays(spark, tmp_path):
    # Made-up clicks; the last batch is 40 days late and repeats the first click.
    now = datetime(2025, 3, 30, 12, tzinfo=UTC)
    click = lambda key, ts: (key, ts, "click", "u_1", f"i_{key}", "drama", 1, None)
    batches = [[click("a", now)], [click("b", now - timedelta(hours=1))], [click("c", now - timedelta(days=40)), click("a", now), click(None, None)]]
    schema = "event_id string, ts timestamp, event_type string, user_id string, item_id string, category string, price_tier int, value decimal(10,2)"
    live, out = str(tmp_path / "live"), str(tmp_path / "state")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(live)
        source = spark.readStream.schema(schema).parquet(live)
        ss.start_state_stream(source, out, str(tmp_path / "checkpoint"), ["popularity", "user_days", "recent_days"], recent=1).awaitTermination()
    expected = [("i_None", "1"), ("i_a", "1"), ("i_b", "1"), ("i_c", "1")]
    assert _rows(ss.read_state(spark, out, DEFAULT_AS_OF).popularity) == expected
    ss.write_partials(spark.createDataFrame(batches[2], schema), 2, out, ["popularity"])
    state = ss.read_state(spark, out, DEFAULT_AS_OF, recent=1)
    assert _rows(state.popularity) == expected
    assert [r["items"] for r in state.recent_items.collect()] == [["i_a"]]


def test_one_pass_state_equals_per_table_state(spark, sf001):
    events = tables.event_log(spark, sf001)
    s = ss.batch_state(events, DEFAULT_AS_OF)
    assert _rows(s.user_state) == _rows(st.user_state(events, DEFAULT_AS_OF))
    assert _rows(s.category_state) == _rows(st.user_category_state(events, DEFAULT_AS_OF))
    assert _rows(s.recent_items) == _rows(st.recent_items(events, DEFAULT_AS_OF))
    assert _rows(s.fatigue) == _rows(st.fatigue_state(events, DEFAULT_AS_OF))
    assert _rows(s.item_state) == _rows(st.item_state(events))
    assert _rows(s.popularity) == _rows(st.item_popularity(events))
