"""Reports on rows worked out by hand (made up for the tests) and against reference SQL."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ranklane import schema as S
from ranklane.operators import reports
from ranklane.plans import reports as jobs
from tests.oracle import assert_matches, duck

NIGHT = datetime(2025, 3, 5, 23, 59, tzinfo=timezone.utc)


def event(kind, event_id, impression, minutes=0, value=0, item="i_1", surface="home", late=0):
    ts = NIGHT + timedelta(minutes=minutes)
    return (event_id, kind, "u_1", item, "s", surface, "web", 0, False, "drama", 1, Decimal(value), ts, ts + timedelta(minutes=late), impression)


def log(spark, rows):
    names = ["event_id", "event_type", "user_id", "item_id", "session_id", "surface", "device", "position", "is_new_user", "category", "price_tier", "value", "ts", "ingested_at", "impression_id"]
    types = {f.name: f.dataType.simpleString() for f in S.EVENT_LOG.fields}
    return spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names)).select(*S.EVENT_LOG.fieldNames())


def test_each_outcome_belongs_to_one_impression(spark):
    rows = [event("impression", "a", "a"), event("impression", "a", "a", 5, surface="search"), event("impression", "b", "b", 10),
            event("click", "c1", "a", 1), event("click", "c2", "a", 2), event("add_to_cart", "k", "a", 2), event("purchase", "p", "a", 3, 7), event("purchase", "p", "a", 3, 7, late=9),
            event("purchase", "q", "b", 20, 5), event("purchase", "lost", "gone", 1, 3), event("purchase", "null", None, 1, 4), event("CLICK", "x", "b", 11)]
    followed = reports.followed_impressions(log(spark, rows))
    got = {(r.day, r.surface): tuple(r)[2:] for r in reports.conversion_funnel(followed).collect()}
    assert got == {
        (date(2025, 3, 5), "home"): (1, 1, 1, 1, Decimal("7.00"), 1.0, 1.0),
        (date(2025, 3, 6), "search"): (1, 0, 0, 0, Decimal("0.00"), 0.0, None),
        (date(2025, 3, 6), "home"): (1, 0, 0, 1, Decimal("5.00"), 0.0, None),
    }
    assert tuple(reports.unmatched_purchases(followed).first()) == (2, Decimal("7.00"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_matches_sql(spark, sf001, odd, folder):
    root = odd if folder == "odd" else sf001
    assert_matches(jobs.conversion_funnel_report(spark, root), duck(root), reports.CONVERSION_FUNNEL_REPORT_SQL)


def test_expected_clicks_come_from_the_first_slot(spark):
    """Item a draws half, item b none of its clicks in the first slot; c is never shown there."""
    rows = [("a", 0, 1), ("a", 0, 0), ("b", 0, 0), ("a", 1, 1), ("a", 1, 0), ("a", 1, 0), ("b", 1, 1), ("c", 1, 1), ("b", 2, 1), ("c", 3, 0)]
    got = {r.position: tuple(r)[1:5] for r in reports.propensity_validation(spark.createDataFrame(rows, "item_id string, position int, label int")).collect()}
    assert got == {0: (3, 1, 1.0, 1.0), 1: (4, 2, 1.5, 2 / 1.5), 2: (1, 1, 0.0, None)}


def test_inputs_that_serving_cannot_supply(spark):
    inputs = reports.RANKER_INPUTS
    train = spark.createDataFrame([tuple(float(i) for _ in inputs) for i in (1, 1, 4)], ", ".join(f"{c} double" for c in inputs))
    serving = train.withColumn("price_tier", F.lit(None).cast("double")).withColumn("item_ctr_before", F.lit(2.0))
    got = {r.input: r for r in reports.feature_skew(train, serving).collect()}
    assert {c for c in inputs if got[c].collapsed} == {"price_tier", "item_ctr_before"} and len(got) == 10
    row = got["price_tier"]
    assert (row.train_mean, row.serving_mean, row.train_null_share, row.serving_null_share, row.train_distinct, row.serving_distinct) == (2.0, None, 0.0, 1.0, 2, 0)
    assert got["category_code"].train_mean is None and got["category_code"].train_distinct == 2
    empty = reports.feature_skew(train, serving.limit(0)).where("input = 'is_new_user'").first()
    assert (empty.serving_rows, empty.serving_null_share, empty.collapsed) == (0, None, True)
