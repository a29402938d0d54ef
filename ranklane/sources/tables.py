"""Readers for the stored tables, one Parquet dataset per table name under a
root folder. Every reader casts to the canonical schema so that downstream
operators never depend on how a file happened to be written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _conform(df: DataFrame, struct) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored interaction log, as stored (replayed rows included)."""
    return _conform(read_table(spark, root, "event_log"), S.EVENT_LOG)


def wire_messages(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "wire_messages"), S.WIRE_MESSAGES)


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "item_catalog"), S.ITEM_CATALOG)


def rec_requests(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "rec_requests"), S.REC_REQUESTS)


def served_slots(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "served_slots"), S.SERVED_SLOTS)


def stage_timings(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "stage_timings"), S.STAGE_TIMINGS)


def item_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "item_vectors"), S.ITEM_VECTORS)


def tower_weights(spark: SparkSession, root: str) -> DataFrame:
    return _conform(read_table(spark, root, "tower_weights"), S.TOWER_WEIGHTS)
