"""The verdict table runs each audit once."""

from datetime import datetime, timezone
from decimal import Decimal

from ranklane import schema as S
from ranklane.operators import quality as q


def _reads(df):
    return df._jdf.queryExecution().analyzed().toString().count("LogicalRDD")


def test_validate_log_runs_every_check_once(spark):
    ts = datetime(2025, 3, 20, tzinfo=timezone.utc)
    rows = [("e1", "click", "u", "i", "s", "home_feed", "web", 0, False, "drama", 1, Decimal("0.00"), ts, ts, "e0")]  # made up for the test
    events = spark.createDataFrame(rows, S.EVENT_LOG)
    items = spark.createDataFrame([("i",)], "item_id string")
    checks = [q.orphan_clicks(events), q.orphan_purchases(events), q.missing_items(events, items), q.ctr_by_position(events), q.fatigue_curve(events), q.diurnal_profile(events)]
    verdict = q.validate_log(events, items)
    assert _reads(verdict) == sum(map(_reads, checks))
    assert {r["check"]: r["passed"] for r in verdict.collect()}["orphan_clicks"] is False
    assert [r["check"] for r in verdict.collect()][-1] == "all"
