"""Subscribing to raw event messages from any stream source.

Files of any format that Spark streams, and message brokers, deliver the same five
columns. A subscription starts with everything stored or with what arrives after its
first start. That first start is written down beside the checkpoint, so later ones go
on where the last finished batch ended, whatever start they ask for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ranklane import schema as S

STARTS = ("earliest", "latest")
_FIRST = "start string, after timestamp"


def as_messages(records: DataFrame) -> DataFrame:
    """The five message columns; a broker's records carry them under its own names."""
    if {"partition", "offset", "key", "value", "timestamp"} <= set(records.columns):
        text = lambda c, name: F.col(c).cast("string").alias(name)
        return records.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), text("key", "msg_key"), text("value", "payload"), F.col("timestamp").alias("broker_ts"))
    return records.select(*S.WIRE_MESSAGES.fieldNames())


def _first_start(spark: SparkSession, state: str, start: str, source: Mapping[str, str] | None, format: str) -> tuple[str, object]:
    """How the subscription first started, and when its newest file was written if it skips stored ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/first_start/_SUCCESS")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        after = None
        if start == "latest" and source is not None:
            stored = spark.read.format(format).schema(S.WIRE_MESSAGES).options(**source).load()
            after = stored.agg(F.max("_metadata.file_modification_time")).first()[0]
        spark.createDataFrame([(start, after)], _FIRST).coalesce(1).write.mode("overwrite").parquet(f"{state}/first_start")
    return tuple(spark.read.schema(_FIRST).parquet(f"{state}/first_start").first())


def subscribe(spark: SparkSession, format: str, options: Mapping[str, str], state: str, start: str = "earliest", broker: bool = False) -> DataFrame:
    """A stream of all messages from ``start`` on, unchanged: ``earliest`` (everything stored)
    or ``latest`` (what arrives after the first start). ``options`` are the source's own,
    for files with their folder as ``path``; ``state`` is the subscription's own folder. Set
    ``broker`` for a source that keeps offsets and takes ``startingOffsets``."""
    if start not in STARTS:
        raise ValueError(f"start must be one of {STARTS}, not {start!r}")
    first, after = _first_start(spark, state, start, None if broker else options, format)
    if broker:
        return as_messages(spark.readStream.format(format).options(**{"startingOffsets": first, **options}).load())
    records = spark.readStream.format(format).schema(S.WIRE_MESSAGES).options(**options).load()
    if after is not None:
        records = records.where(F.col("_metadata.file_modification_time") > F.lit(after))
    return as_messages(records)


def deliver(messages: DataFrame, state: str) -> StreamingQuery:
    """Store all messages that there are by now under ``state``, each once: a batch that is
    replayed after a stop overwrites its own folder."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/messages/batch_id={batch_id}")

    messages.sparkSession.createDataFrame([], S.WIRE_MESSAGES).write.mode("overwrite").parquet(f"{state}/messages/batch_id=-1")
    return messages.writeStream.foreachBatch(store).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()


def delivered(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.schema(S.WIRE_MESSAGES).parquet(f"{state}/messages").drop("batch_id")
