"""Canonical schemas of the stored tables and of the decoded event."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

# Decoded event columns, in the order the log stores them (without ingested_at).
EVENT_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("surface", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("is_new_user", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("price_tier", T.IntegerType()),
    T.StructField("value", MONEY),
    T.StructField("ts", T.TimestampType()),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]

EVENT_LOG = T.StructType(
    EVENT_FIELDS
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("impression_id", T.StringType()),
    ]
)
EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG.fields]

# The stored, day-partitioned form written by the log writers.
STORED_EVENT_COLUMNS = EVENT_COLUMNS + ["impression_id", "ingested_at", "event_date"]

WIRE_MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

ITEM_CATALOG = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price_tier", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("retrieval_mode", T.StringType()),
        T.StructField("ranking_mode", T.StringType()),
        T.StructField("cold_start", T.BooleanType()),
        T.StructField("tower_eligible", T.BooleanType()),
    ]
)

SERVED_SLOTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("model_score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("retrieved_via", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_tier", T.IntegerType()),
    ]
)

STAGE_TIMINGS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

ITEM_VECTORS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("vec", T.ArrayType(T.FloatType())),
    ]
)

TOWER_WEIGHTS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tower", T.StringType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("vals", T.ArrayType(T.FloatType())),
    ]
)
