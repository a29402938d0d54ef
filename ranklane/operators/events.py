"""Event-log basics: replay removal and type selection.

The log may hold an event more than once (a replayed write). An event is
identified by ``(event_id, ts)``; copies agree in every column except
possibly ``ingested_at``. Filters that only read event columns can
therefore run before de-duplication, which keeps the de-duplicating
shuffle as small as the filtered data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ["event_id", "ts"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``(event_id, ts)``.

    The shuffle is hashed on the event key, which is uniformly spread even
    when a few items or users dominate the log. Column pruning reaches
    through the aggregate, so only the columns used downstream are read.
    """
    return events.dropDuplicates(EVENT_KEY)


def earliest_ingest(events: DataFrame) -> DataFrame:
    """One row per ``(event_id, ts)``, keeping the copy stored first.

    Ties on ``ingested_at`` are broken by the remaining columns, so the
    result is deterministic.
    """
    others = [c for c in events.columns if c not in EVENT_KEY and c != "ingested_at"]
    packed = F.min(F.struct(F.col("ingested_at"), *[F.col(c) for c in others])).alias("_row")
    out = events.groupBy(*EVENT_KEY).agg(packed)
    return out.select(*EVENT_KEY, "_row.ingested_at", *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *events.columns
    )


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Rows whose ``event_type`` is one of ``types`` (exact match)."""
    return events.where(F.col("event_type").isin(list(types)))
