"""Monitoring jobs over the request, served-slot and stage-timing logs and
the live-dashboard aggregates of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranklane.config import DEFAULT_AS_OF
from ranklane.operators import monitoring as mon
from ranklane.operators import state
from ranklane.sources import tables


def served_counts(spark: SparkSession, root: str) -> DataFrame:
    return mon.served_counts(tables.served_slots(spark, root))


def most_served(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return mon.most_served(tables.served_slots(spark, root), n)


def top_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return mon.top_share(tables.served_slots(spark, root), n)


def catalog_coverage(spark: SparkSession, root: str, catalog_size: int | None = None) -> DataFrame:
    """``catalog_size`` defaults to the number of stored items."""
    items = tables.item_catalog(spark, root) if catalog_size is None else catalog_size
    return mon.catalog_coverage(tables.served_slots(spark, root), items)


def served_gini(spark: SparkSession, root: str) -> DataFrame:
    return mon.served_gini(tables.served_slots(spark, root))


def retrieval_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return mon.retrieval_source_mix(tables.served_slots(spark, root))


def scores_long(spark: SparkSession, root: str) -> DataFrame:
    return mon.scores_long(tables.served_slots(spark, root))


def score_diversity(spark: SparkSession, root: str) -> DataFrame:
    return mon.score_diversity(tables.served_slots(spark, root))


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    return mon.stage_latency(tables.stage_timings(spark, root))


def request_rate(spark: SparkSession, root: str) -> DataFrame:
    return mon.request_rate(tables.rec_requests(spark, root))


def cold_start_share(spark: SparkSession, root: str) -> DataFrame:
    return mon.cold_start_share(tables.rec_requests(spark, root))


def tower_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return mon.tower_hit_rate(tables.rec_requests(spark, root), tables.served_slots(spark, root))


def serving_health_report(spark: SparkSession, root: str) -> DataFrame:
    return mon.serving_health_report(
        tables.rec_requests(spark, root), tables.served_slots(spark, root), tables.item_catalog(spark, root)
    )


def feature_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mon.feature_freshness(state.user_state(tables.event_log(spark, root), as_of), as_of)


def funnel_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, seconds: float = 60) -> DataFrame:
    return mon.funnel_counts(tables.event_log(spark, root), as_of, seconds)


def stream_ctr(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mon.stream_ctr(tables.event_log(spark, root), as_of)


def events_per_minute(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, minutes: int = 15) -> DataFrame:
    return mon.events_per_minute(tables.event_log(spark, root), as_of, minutes)
