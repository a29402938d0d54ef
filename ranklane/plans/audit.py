"""Audit jobs over the event log, and a command-line audit whose exit status
is non-zero when any check fails.

Usage: ``python -m ranklane.plans.audit <tables-root>``
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from ranklane.operators import quality as q
from ranklane.sources import tables


def orphan_clicks(spark: SparkSession, root: str) -> DataFrame:
    return q.orphan_clicks(tables.event_log(spark, root))


def orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    return q.orphan_purchases(tables.event_log(spark, root))


def missing_items(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_items(tables.event_log(spark, root), tables.item_catalog(spark, root))


def exposure_index(spark: SparkSession, root: str) -> DataFrame:
    return q.exposure_index(tables.event_log(spark, root))


def ctr_by_position(spark: SparkSession, root: str) -> DataFrame:
    return q.ctr_by_position(tables.event_log(spark, root))


def fatigue_curve(spark: SparkSession, root: str) -> DataFrame:
    return q.fatigue_curve(tables.event_log(spark, root))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    return q.diurnal_profile(tables.event_log(spark, root))


def event_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.event_type_summary(tables.event_log(spark, root))


def log_coverage(spark: SparkSession, root: str) -> DataFrame:
    return q.log_coverage(tables.event_log(spark, root))


def validate_log(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_log(tables.event_log(spark, root), tables.item_catalog(spark, root))


def main(argv: list[str]) -> int:
    from ranklane.session import local_session

    if len(argv) != 1:
        print(__doc__)
        return 2
    spark = local_session()
    root = argv[0]
    event_type_summary(spark, root).orderBy("event_type").show(truncate=False)
    log_coverage(spark, root).show(truncate=False)
    verdicts = validate_log(spark, root)
    verdicts.show(truncate=False)
    passed = [r["passed"] for r in verdicts.where("check = 'all'").collect()]
    return 0 if passed and passed[0] else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
