"""Subscriptions: equal rows from several formats, start positions and restarts."""
from pyspark.sql import functions as F

from ranklane import schema as S
from ranklane.sources import tables
from ranklane.streaming import messages

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def test_records_of_a_broker(spark):
    """A record as brokers deliver it, made up for the test."""
    record = spark.createDataFrame([("topic", 2, 7, b"u_1", b"{}", 0)], "topic string, partition int, offset long, key binary, value binary, timestampType int").withColumn("timestamp", F.timestamp_seconds(F.lit(5)))
    row = messages.as_messages(record).first()
    assert tuple(row)[:4] == (2, 7, "u_1", "{}") and messages.as_messages(record).schema.fieldNames() == S.WIRE_MESSAGES.fieldNames()
