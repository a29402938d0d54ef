"""The hand-worked eight-event example: expected values derived by hand."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ranklane import schema as S
from ranklane.operators import datasets as ds
from ranklane.operators import state as st

UTC = timezone.utc
AS_OF = datetime(2024, 1, 1, 9, 0, tzinfo=UTC)


def _t(h, m, s):
    return datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


@pytest.fixture(scope="module")
def events(spark):
    # Made-up events for the test.
    raw = [
        ("e1", "impression", "u1", "i1", "s1", 0, "drama", 2, "0", _t(0, 0, 0), "e1"),
        ("e2", "click", "u1", "i1", "s1", 0, "drama", 2, "0", _t(0, 0, 2), "e1"),
        ("e3", "impression", "u1", "i2", "s1", 1, "news", 1, "0", _t(0, 0, 3), "e3"),
        ("e4", "purchase", "u1", "i1", "s1", 0, "drama", 2, "19.90", _t(0, 0, 47), "e1"),
        ("e5", "impression", "u1", "i1", "s2", 0, "drama", 2, "0", _t(1, 0, 0), "e5"),
        ("e6", "impression", "u2", "i1", "s3", 0, "drama", 2, "0", _t(2, 0, 0), None),
        ("e7", "impression", "u1", "i1", "s4", 1, "drama", 2, "0", _t(8, 0, 0), "e7"),
        ("e8", "click", "u1", "i1", "s4", 1, "drama", 2, "0", _t(8, 0, 1), "e7"),
    ]
    rows = [
        (e, t, u, i, s, "home_feed", "web", p, False, c, tier, Decimal(v), ts, ts, imp)
        for e, t, u, i, s, p, c, tier, v, ts, imp in raw
    ]
    return spark.createDataFrame(rows, S.EVENT_LOG)


def test_ranking_set(events):
    got = {r["event_id"]: r for r in ds.ranking_dataset(events, AS_OF).collect()}
    assert sorted(got) == ["e1", "e3", "e5", "e7"]
    want = {
        "e1": (0, 0, 0, 0, 0, 1),
        "e3": (0, 0, 0, 1, 0, 0),
        "e5": (1, 1, 1, 1, 1, 0),
        "e7": (1, 3, 1, 1, 2, 1),
    }
    for e, vals in want.items():
        r = got[e]
        assert tuple(r[c] for c in ds.RANKING_COUNTS + ["label"]) == vals, e


def test_online_state(events):
    recent = {r["user_id"]: r["items"] for r in st.recent_items(events, AS_OF).collect()}
    assert recent["u1"] == ["i1", "i1"]
    pairs = [(r["user_id"], r["item_id"], r["impressions"]) for r in st.fatigue_state(events, AS_OF).collect()]
    assert pairs == [("u1", "i1", 1)]
    users = {r["user_id"]: r for r in st.user_state(events, AS_OF).collect()}
    assert users["u1"]["impressions"] == 4
