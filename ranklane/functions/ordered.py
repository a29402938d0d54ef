"""Order-dependent computations without single-task windows.

A window partitioned by a hot key (an item drawing a tenth of all
impressions) or not partitioned at all sends that whole group to one task.
The helpers here split such work on time buckets or value buckets: the
per-row work runs in windows over ``(key, bucket)``, and the running totals
of earlier buckets come from a small per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.functions.columns import MICROS_PER_HOUR


@dataclass
class PriorCount:
    """Counts of strictly earlier history rows sharing ``keys``, one output
    column per predicate."""

    keys: Sequence[str]
    counts: Mapping[str, Column] = field(default_factory=dict)


def prior_counts(
    history: DataFrame,
    families: Sequence[Sequence[PriorCount]],
    order: Sequence[str],
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add, for every ``PriorCount``, the number of earlier rows with the same
    key matching each predicate, where "earlier" is the total order
    ``order`` (which must begin with ``ts``).

    Rows are bucketed on ``ts``. Within a ``(key, bucket)`` window the count
    is a running sum; the total of all earlier buckets enters as one offset
    row per ``(key, bucket)`` that sorts before the bucket's real rows. The
    offset rows come from a per-``(key, bucket)`` aggregate with a window per
    key over buckets only, so no task ever holds all rows of a hot key.

    Whole rows are shuffled once, into ranges of buckets. That serves the
    windows of every key, and the result's partitions follow one another in time.
    Specs are applied family by family, coarsest first.
    """
    base = history.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(bucket_micros)).cast("long"))
    values = {f"_v_{name}": pred.cast("long") for family in families for spec in family for name, pred in spec.counts.items()}
    merged = base.withColumn("_tag", F.lit(1)).withColumns(values)
    for i, family in enumerate(families):
        merged = merged.unionByName(_offset_rows(base, family).withColumn("_family", F.lit(i)), allowMissingColumns=True)
    merged = merged.repartitionByRange("_bucket")
    for i, family in enumerate(families):
        for spec in sorted(family, key=lambda s: len(s.keys)):
            w = (
                Window.partitionBy(*spec.keys, "_bucket")
                .orderBy("_tag", *order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            merged = merged.withColumns(
                {name: F.coalesce(F.sum(f"_v_{name}").over(w), F.lit(0)).cast("long") for name in spec.counts}
            )
        merged = merged.where((F.col("_tag") == 1) | (F.col("_family") > i))
    return merged.drop("_tag", "_family", "_bucket", *values)


def _offset_rows(base: DataFrame, family: Sequence[PriorCount]) -> DataFrame:
    """One row per (key, bucket) of every spec in the family, carrying the
    matching-row totals of all earlier buckets of that key; computed from the
    history itself so no family's output is recomputed."""
    outputs = [name for spec in family for name in spec.counts]
    offsets = None
    for spec in family:
        part = list(spec.keys) + ["_bucket"]
        per_bucket = base.groupBy(*part).agg(*[F.count_if(pred).alias(f"_c_{name}") for name, pred in spec.counts.items()])
        earlier = Window.partitionBy(*spec.keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        rows = per_bucket.select(
            *part,
            F.lit(0).alias("_tag"),
            *[
                (F.coalesce(F.sum(f"_c_{name}").over(earlier), F.lit(0)) if name in spec.counts else F.lit(0))
                .cast("long")
                .alias(f"_v_{name}")
                for name in outputs
            ],
        )
        offsets = rows if offsets is None else offsets.unionByName(rows, allowMissingColumns=True)
    return offsets


def row_at(df: DataFrame, n: int, order: Sequence[str], bucket: Column) -> dict | None:
    """The ``n``-th row (1-based) of ``df`` in ``order``, as a dict of the
    order columns, found without a global sort: count rows per ``bucket``
    (which must be monotone in ``order``), locate the bucket holding the
    ``n``-th row, then sort only that bucket."""
    if n <= 0:
        return None
    counts = df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        counts.withColumn("_cum", F.sum("_n").over(upto))
        .where(F.col("_cum") >= n)
        .orderBy("_b")
        .limit(1)
        .collect()
    )
    if not located:
        return None
    b, cum, size = located[0]["_b"], located[0]["_cum"], located[0]["_n"]
    within = n - (cum - size)
    row = (
        df.where(bucket == F.lit(b))
        .select(*order)
        .orderBy(*order)
        .offset(within - 1)
        .limit(1)
        .collect()
    )
    return row[0].asDict() if row else None


def le_row(cols: Sequence[str], boundary: Mapping) -> Column:
    """``struct(cols) <= struct(boundary)`` in lexicographic order."""
    return F.struct(*[F.col(c) for c in cols]) <= F.struct(*[F.lit(boundary[c]).alias(c) for c in cols])


def value_buckets(df: DataFrame, col: str, buckets: int = 64, rel_err: float = 0.001) -> Column:
    """A bucket number monotone in ``col``, from approximate quantiles, so
    that equal values share a bucket and buckets are of similar size."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(q for q in df.approxQuantile(col, probs, rel_err) if q is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(col).cast("double")))


def prefix_sums(
    df: DataFrame,
    order_col: str,
    sums: Mapping[str, str],
    groups: Sequence[str] = (),
    inclusive: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Running sums over ``order_col`` (per ``groups``) of the columns in
    ``sums`` (output name -> input column), strictly before each row unless
    ``inclusive``. Rows must be unique in ``(groups, order_col)``.

    Value buckets from approximate quantiles of ``order_col`` split each
    group's order across tasks; the totals of earlier buckets come from a
    table of ``groups x buckets`` rows, so ``groups`` should be a handful
    of segments, not an entity key.
    """
    frame_end = 0 if inclusive else -1
    tagged = df.withColumn("_vb", value_buckets(df, order_col, buckets))
    totals = tagged.groupBy(*groups, "_vb").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    before = Window.partitionBy(*groups).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_vb", *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums]
    )
    within = Window.partitionBy(*groups, "_vb").orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    joined = tagged.join(F.broadcast(offsets), [*groups, "_vb"])
    return joined.withColumns(
        {out: F.coalesce(F.sum(src).over(within), F.lit(0)) + F.col(f"_o_{out}") for out, src in sums.items()}
    ).drop("_vb", *[f"_o_{out}" for out in sums])
