"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklane.session import fresh_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; a larger
    one joins by shuffle. ``df`` should be cheap to count."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def distinct_sample(texts: DataFrame, marks: DataFrame, label: str, most: int) -> DataFrame:
    """``label`` and ``text`` of up to ``most`` distinct texts of each label, those
    with the smallest hashes. ``marks`` holds each ``label`` with the ``hash``
    (:func:`text_hash`) of a text in ``texts``. Repeated texts count once, so many
    copies of one cannot fill the sample. Only hashes are compared over all rows;
    those beyond a label's limit, found by counting hashes in narrow ranges, go
    before the rest is put in order."""
    marks = marks.select(label, "hash").distinct().withColumn("range", F.shiftright("hash", 47))
    upto = Window.partitionBy(label).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = marks.groupBy(label, "range").count().withColumn("before", F.coalesce(F.sum("count").over(upto), F.lit(0)))
    limits = counts.where(F.col("before") < most).groupBy(label).agg(F.max("range").alias("last"))
    near = marks.join(F.broadcast(limits), label).where("range <= last")
    pick = Window.partitionBy(label).orderBy("hash")
    picked = near.select(label, "hash", F.row_number().over(pick).alias("n")).where(F.col("n") <= most).drop("n")
    return texts.select("text", text_hash("text").alias("hash")).join(F.broadcast(picked), "hash").select(label, "text").distinct()


def text_hash(text: str) -> Column:
    return F.xxhash64(text)


def give_back_memory() -> None:
    """Return what this process has freed to the system. The GNU C library else keeps
    most of it for good after many small objects."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once. An expression that stands
    inside the function of ``transform`` or ``filter`` is else computed anew for
    every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
