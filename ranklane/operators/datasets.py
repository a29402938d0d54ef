"""Leak-free training sets for the ranker and the retriever.

Each impression gets counts of strictly earlier history (impressions and
clicks) by item, user, user-category and user-item, in the total order
``(ts, impressions before clicks, event_id)``, so an impression never
counts its own click and adding later events never changes a row. The
trainable-impression filter runs after the counts, so rows it drops still
count as history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.config import CLICK, GENRES, IMPRESSION, VALID_FRACTION
from ranklane.functions.columns import MICROS_PER_HOUR, MICROS_PER_SECOND, as_instant, is_type, smoothed_rate
from ranklane.functions.ordered import PriorCount, le_row, prior_counts, row_at
from ranklane.operators.events import distinct_events
from ranklane.session import stored

HISTORY_ORDER = ["ts", "_is_click", "event_id"]
SPLIT_ORDER = ["ts", "event_id"]

RANKING_COLUMNS = [
    "event_id", "ts", "user_id", "item_id", "session_id", "category", "position", "is_new_user", "price_tier",
]
RANKING_COUNTS = [
    "item_clicks_before", "item_impressions_before", "user_category_clicks_before",
    "user_clicks_before", "user_item_impressions_before",
]


def history(events: DataFrame, materialize: bool = True) -> DataFrame:
    """Replay-free impressions and clicks (exact types), null ids included,
    with ``label``: 1 where some click points at the event, else 0. One shuffle
    by event id serves both the replays and the labels.

    Of ``impression_id`` only its presence is kept, as ``_traced``.

    With ``materialize`` the de-duplicated history is stored in the shared
    work folder, so the prior-count branches read it instead of each
    re-scanning and re-de-duplicating the log.
    """
    ev = events.where(F.col("event_type").isin(IMPRESSION, CLICK)).select(
        "event_id", "ts", "event_type", "user_id", "item_id", "session_id", "category", "position",
        "is_new_user", "price_tier", F.col("impression_id").isNotNull().alias("_traced"),
    )
    out = _labelled(distinct_events(ev.repartition("event_id")), events).withColumn("_is_click", is_type(CLICK).cast("int"))
    return stored(out, "history") if materialize else out


def click_labels(events: DataFrame) -> DataFrame:
    """Impression ids that some click points at; each appears once."""
    return (
        events.where(is_type(CLICK) & F.col("impression_id").isNotNull())
        .select(F.col("impression_id").alias("event_id"))
        .distinct()
        .withColumn("label", F.lit(1))
    )


def _trainable(df: DataFrame, as_of, days_back: float | None) -> DataFrame:
    keep = is_type(IMPRESSION) & F.col("_traced")
    if days_back is not None:
        keep = keep & (F.col("ts") >= F.lit(as_instant(as_of) - timedelta(days=days_back)))
    return df.where(keep)


def _labelled(rows: DataFrame, events: DataFrame) -> DataFrame:
    joined = rows.join(click_labels(events), "event_id", "left")
    return joined.withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))


def ranking_dataset(
    events: DataFrame, as_of=None, days_back: float | None = None, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """One row per trainable impression with five prior counts and the click label."""
    is_click = F.col("_is_click") == 1
    is_imp = F.col("_is_click") == 0
    families = [
        [
            PriorCount(["user_id"], {"user_clicks_before": is_click}),
            PriorCount(["user_id", "category"], {"user_category_clicks_before": is_click}),
            PriorCount(["user_id", "item_id"], {"user_item_impressions_before": is_imp}),
        ],
        [PriorCount(["item_id"], {"item_clicks_before": is_click, "item_impressions_before": is_imp})],
    ]
    counted = prior_counts(history(events), families, HISTORY_ORDER, bucket_micros)
    return _trainable(counted, as_of, days_back).select(*RANKING_COLUMNS, *RANKING_COUNTS, "label")


def retrieval_dataset(
    events: DataFrame,
    as_of=None,
    genres: Sequence[str] = GENRES,
    days_back: float | None = None,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """One row per trainable impression with prior item counts, the user's
    prior clicks and prior clicks per genre, and the click label."""
    is_click = F.col("_is_click") == 1
    is_imp = F.col("_is_click") == 0
    user_counts = {"user_clicks_before": is_click}
    user_counts.update({f"user_clicks_{g}_before": is_click & (F.col("category") == F.lit(g)) for g in genres})
    families = [
        [PriorCount(["user_id"], user_counts)],
        [PriorCount(["item_id"], {"item_clicks_before": is_click, "item_impressions_before": is_imp})],
    ]
    counted = prior_counts(history(events), families, HISTORY_ORDER, bucket_micros)
    cols = ["event_id", "ts", "user_id", "item_id", "category", "is_new_user", "price_tier",
            "item_clicks_before", "item_impressions_before", "user_clicks_before"]
    cols += [f"user_clicks_{g}_before" for g in genres]
    return _trainable(counted, as_of, days_back).select(*cols, "label")


def label_impressions(events: DataFrame) -> DataFrame:
    """Every impression (null ids too) with ``clicked`` and the number of
    distinct click events pointing at it."""
    imps = distinct_events(events.where(is_type(IMPRESSION)).select("event_id", "ts"))
    clicks = (
        distinct_events(events.where(is_type(CLICK) & F.col("impression_id").isNotNull()).select("event_id", "ts", "impression_id"))
        .groupBy(F.col("impression_id").alias("event_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    out = imps.join(clicks, "event_id", "left").withColumn("clicks", F.coalesce("clicks", F.lit(0)))
    return out.select("event_id", (F.col("clicks") > 0).cast("int").alias("clicked"), F.col("clicks").cast("long"))


def label_balance(dataset: DataFrame) -> DataFrame:
    return dataset.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.avg("label"), F.lit(0.0)).cast("double").alias("positive_rate")
    )


def write_training_set(dataset: DataFrame, path: str, files: int | None = None) -> None:
    """Write the set as Parquet in ``(ts, event_id)`` order, sorted within files
    so file statistics prune time ranges. The training sets above already come in
    ranges of time; with ``files`` the rows are dealt into that many ranges anew."""
    ranged = dataset.repartitionByRange(files, *SPLIT_ORDER) if files else dataset
    ranged.sortWithinPartitions(*SPLIT_ORDER).write.mode("overwrite").parquet(path)


def split_boundary(dataset: DataFrame, valid_fraction: float = VALID_FRACTION, bucket_seconds: int = 60) -> dict | None:
    """The last training row ``(ts, event_id)``: row ``floor(n * (1 - f))`` in
    time order, located from per-minute counts. ``None`` when the training
    part is empty."""
    n = dataset.count()
    cut = int(n * (1.0 - valid_fraction))
    step = bucket_seconds * MICROS_PER_SECOND
    bucket = F.floor(F.unix_micros("ts") / F.lit(step))
    return row_at(dataset, cut, SPLIT_ORDER, bucket)


def with_split(dataset: DataFrame, boundary: dict | None) -> DataFrame:
    """Tag rows ``train`` up to and including ``boundary``, else ``valid``."""
    if boundary is None:
        return dataset.withColumn("split", F.lit("valid"))
    return dataset.withColumn("split", F.when(le_row(SPLIT_ORDER, boundary), "train").otherwise("valid"))


def temporal_split(dataset: DataFrame, valid_fraction: float = VALID_FRACTION) -> DataFrame:
    return with_split(dataset, split_boundary(dataset, valid_fraction)).select("event_id", "ts", "split")


def train_categories(split: DataFrame) -> DataFrame:
    """Categories of the training part in code-point order with their 0-based
    code. The vocabulary of a nominal feature is small by nature."""
    cats = split.where(F.col("split") == "train").select("category").where(F.col("category").isNotNull()).distinct()
    return cats.select("category", (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("category_code"))


RANKER_INPUTS = [
    "is_new_user", "price_tier", "category_code", "item_impressions_before", "item_clicks_before", "item_ctr_before",
    "user_clicks_before", "user_category_clicks_before", "user_category_share_before", "user_item_impressions_before",
]


def ranker_features(split: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The ten ranker inputs of each ranking-set row (``split`` must carry the
    ``split`` column); ``position`` rides along for weighting only."""
    codes = codes if codes is not None else train_categories(split)
    joined = split.join(F.broadcast(codes), "category", "left")
    return joined.select(
        "event_id",
        F.col("is_new_user").cast("int").alias("is_new_user"),
        "price_tier",
        "category_code",
        "item_impressions_before",
        "item_clicks_before",
        smoothed_rate(F.col("item_clicks_before"), F.col("item_impressions_before")).alias("item_ctr_before"),
        "user_clicks_before",
        "user_category_clicks_before",
        smoothed_rate(F.col("user_category_clicks_before"), F.col("user_clicks_before")).alias("user_category_share_before"),
        "user_item_impressions_before",
        "position",
        "label",
        *[c for c in ("split", "ts", "session_id", "user_id", "item_id") if c in split.columns],
    )


def genre_code(category: Column, genres: Sequence[str] = GENRES) -> Column:
    """0-based place of ``category`` in the genre list, null for other text."""
    expr = F.lit(None).cast("int")
    for i, g in reversed(list(enumerate(genres))):
        expr = F.when(category == F.lit(g), F.lit(i)).otherwise(expr)
    return expr


def tower_features(dataset: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Item-tower and user-tower inputs of each retrieval-set row."""
    extra = [c for c in ("split", "ts", "user_id", "item_id", "category") if c in dataset.columns]
    return dataset.select(
        "event_id",
        "price_tier",
        "item_impressions_before",
        "item_clicks_before",
        smoothed_rate(F.col("item_clicks_before"), F.col("item_impressions_before")).alias("item_ctr_before"),
        genre_code(F.col("category"), genres).alias("category_code"),
        "user_clicks_before",
        F.col("is_new_user").cast("int").alias("is_new_user"),
        *[
            smoothed_rate(F.col(f"user_clicks_{g}_before"), F.col("user_clicks_before")).alias(f"user_share_{g}")
            for g in genres
        ],
        "label",
        *extra,
    )


def latest_item_features(dataset: DataFrame, train_only: bool = False) -> DataFrame:
    """Each item's most recent retrieval-set row by ``(ts, event_id)``."""
    rows = dataset.where(F.col("split") == "train") if train_only else dataset
    latest = rows.groupBy("item_id").agg(
        F.max_by(
            F.struct("category", "price_tier", "item_impressions_before", "item_clicks_before"),
            F.struct("ts", "event_id"),
        ).alias("_r")
    )
    return latest.select(
        "item_id",
        "_r.category",
        "_r.price_tier",
        "_r.item_impressions_before",
        "_r.item_clicks_before",
        smoothed_rate(F.col("_r.item_clicks_before"), F.col("_r.item_impressions_before")).alias("item_ctr_before"),
    )


USER_TOWER_INPUTS = ["user_clicks_before", "is_new_user"] + [f"user_share_{g}" for g in GENRES]
ITEM_TOWER_INPUTS = ["price_tier", "item_impressions_before", "item_clicks_before", "item_ctr_before"]


def standardize_stats(features: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Mean and sample deviation of each numeric tower input over the
    training rows; a zero or undefined deviation becomes 1."""
    user_cols = ["user_clicks_before", "is_new_user"] + [f"user_share_{g}" for g in genres]
    train = features.where(F.col("split") == "train")
    aggs = []
    for c in user_cols + ITEM_TOWER_INPUTS:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    entries = [
        F.struct(F.lit(tower).alias("tower"), F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
        for tower, cols in (("user", user_cols), ("item", ITEM_TOWER_INPUTS))
        for c in cols
    ]
    long = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    fixed = F.when(F.col("std").isNull() | F.isnan("std") | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return long.select("tower", "feature", "mean", fixed.alias("std"))


def item_log_q(split: DataFrame) -> DataFrame:
    """Natural log of each item's share of training positives."""
    pos = split.where((F.col("split") == "train") & (F.col("label") == 1))
    per = pos.groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = pos.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(F.broadcast(total)).select("item_id", "clicks", F.log(F.col("clicks") / F.col("_total")).alias("log_q"))


# Reference SQL (DuckDB dialect) at the default parameters, written with
# plain per-key windows, used to test the bucketed operators above.


def _prior(col: str, keys: str) -> str:
    return (
        f"CAST(coalesce(sum({col}) OVER (PARTITION BY {keys} ORDER BY ts, c, event_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)"
    )


_HISTORY_SQL = """
ev AS (SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE event_type IN ('impression', 'click')),
h AS (SELECT *, CASE WHEN event_type = 'click' THEN 1 ELSE 0 END AS c,
             CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END AS i FROM ev),
lab AS (SELECT DISTINCT impression_id FROM event_log WHERE event_type = 'click' AND impression_id IS NOT NULL)
"""

RANKING_BASE_SQL = f"""
{_HISTORY_SQL},
w AS (SELECT *,
  {_prior('c', 'item_id')} AS item_clicks_before,
  {_prior('i', 'item_id')} AS item_impressions_before,
  {_prior('c', 'user_id, category')} AS user_category_clicks_before,
  {_prior('c', 'user_id')} AS user_clicks_before,
  {_prior('i', 'user_id, item_id')} AS user_item_impressions_before
  FROM h),
rk AS (SELECT w.event_id, w.ts, user_id, item_id, session_id, category, position, is_new_user, price_tier,
  item_clicks_before, item_impressions_before, user_category_clicks_before, user_clicks_before,
  user_item_impressions_before, CAST(CASE WHEN lab.impression_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM w LEFT JOIN lab ON lab.impression_id = w.event_id
  WHERE w.event_type = 'impression' AND w.impression_id IS NOT NULL),
sp AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY ts, event_id) <= floor(count(*) OVER () * 0.8)
                      THEN 'train' ELSE 'valid' END AS split FROM rk),
codes AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
          FROM (SELECT DISTINCT category FROM sp WHERE split = 'train')),
rf AS (SELECT sp.event_id, CAST(is_new_user AS INTEGER) AS is_new_user, price_tier, codes.category_code,
  item_impressions_before, item_clicks_before,
  (item_clicks_before + 1.0) / (item_impressions_before + 20.0) AS item_ctr_before,
  user_clicks_before, user_category_clicks_before,
  (user_category_clicks_before + 1.0) / (user_clicks_before + 20.0) AS user_category_share_before,
  user_item_impressions_before, position, label, split, session_id
  FROM sp LEFT JOIN codes USING (category))
"""

RANKING_DATASET_SQL = f"WITH {RANKING_BASE_SQL} SELECT * FROM rk"
TEMPORAL_SPLIT_SQL = f"WITH {RANKING_BASE_SQL} SELECT event_id, ts, split FROM sp"
LABEL_BALANCE_SQL = f"WITH {RANKING_BASE_SQL} SELECT count(*) AS rows, coalesce(avg(label), 0)::DOUBLE AS positive_rate FROM rk"
RANKER_FEATURES_SQL = f"""WITH {RANKING_BASE_SQL}
SELECT event_id, is_new_user, price_tier, category_code, item_impressions_before, item_clicks_before, item_ctr_before,
  user_clicks_before, user_category_clicks_before, user_category_share_before, user_item_impressions_before, position, label
FROM rf"""

_GENRE_PRIORS = ",\n  ".join(
    f"CAST(coalesce(sum(CASE WHEN c = 1 AND category = '{g}' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id "
    f"ORDER BY ts, c, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS user_clicks_{g}_before"
    for g in GENRES
)
_GENRE_COLS = ", ".join(f"user_clicks_{g}_before" for g in GENRES)
_SHARES = ",\n  ".join(f"(user_clicks_{g}_before + 1.0) / (user_clicks_before + 20.0) AS user_share_{g}" for g in GENRES)
_CODE = "CASE category " + " ".join(f"WHEN '{g}' THEN {i}" for i, g in enumerate(GENRES)) + " END"

RETRIEVAL_BASE_SQL = f"""
{_HISTORY_SQL},
w AS (SELECT *,
  {_prior('c', 'item_id')} AS item_clicks_before,
  {_prior('i', 'item_id')} AS item_impressions_before,
  {_prior('c', 'user_id')} AS user_clicks_before,
  {_GENRE_PRIORS}
  FROM h),
rt AS (SELECT w.event_id, w.ts, user_id, item_id, category, is_new_user, price_tier,
  item_clicks_before, item_impressions_before, user_clicks_before, {_GENRE_COLS},
  CAST(CASE WHEN lab.impression_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM w LEFT JOIN lab ON lab.impression_id = w.event_id
  WHERE w.event_type = 'impression' AND w.impression_id IS NOT NULL),
sp AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY ts, event_id) <= floor(count(*) OVER () * 0.8)
                      THEN 'train' ELSE 'valid' END AS split FROM rt),
tf AS (SELECT event_id, price_tier, item_impressions_before, item_clicks_before,
  (item_clicks_before + 1.0) / (item_impressions_before + 20.0) AS item_ctr_before,
  CAST({_CODE} AS INTEGER) AS category_code, user_clicks_before, CAST(is_new_user AS INTEGER) AS is_new_user,
  {_SHARES},
  label, split, item_id, ts
  FROM sp)
"""

RETRIEVAL_DATASET_SQL = f"WITH {RETRIEVAL_BASE_SQL} SELECT * FROM rt"
TOWER_FEATURES_SQL = f"""WITH {RETRIEVAL_BASE_SQL}
SELECT event_id, price_tier, item_impressions_before, item_clicks_before, item_ctr_before, category_code,
  user_clicks_before, is_new_user, {", ".join(f"user_share_{g}" for g in GENRES)}, label FROM tf"""
LATEST_ITEM_FEATURES_SQL = f"""WITH {RETRIEVAL_BASE_SQL},
l AS (SELECT DISTINCT ON (item_id) * FROM rt ORDER BY item_id, ts DESC, event_id DESC)
SELECT item_id, category, price_tier, item_impressions_before, item_clicks_before,
  (item_clicks_before + 1.0) / (item_impressions_before + 20.0) AS item_ctr_before FROM l"""
ITEM_LOG_Q_SQL = f"""WITH {RETRIEVAL_BASE_SQL},
p AS (SELECT item_id, count(*) AS clicks FROM sp WHERE split = 'train' AND label = 1 GROUP BY item_id)
SELECT item_id, clicks, ln(clicks / sum(clicks) OVER ()) AS log_q FROM p"""

_STAT_FEATURES = [("user", c) for c in ["user_clicks_before", "is_new_user"] + [f"user_share_{g}" for g in GENRES]] + [
    ("item", c) for c in ["price_tier", "item_impressions_before", "item_clicks_before", "item_ctr_before"]
]
STANDARDIZE_STATS_SQL = f"WITH {RETRIEVAL_BASE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tower, '{c}' AS feature, avg({c})::DOUBLE AS mean, "
    f"CASE WHEN stddev_samp({c}) IS NULL OR isnan(stddev_samp({c})) OR stddev_samp({c}) = 0 THEN 1.0 ELSE stddev_samp({c}) END::DOUBLE AS std "
    f"FROM tf WHERE split = 'train'"
    for t, c in _STAT_FEATURES
)

LABEL_IMPRESSIONS_SQL = """
WITH im AS (SELECT DISTINCT ON (event_id, ts) event_id FROM event_log WHERE event_type = 'impression'),
cl AS (SELECT impression_id, count(*) AS clicks
       FROM (SELECT DISTINCT ON (event_id, ts) * FROM event_log WHERE event_type = 'click' AND impression_id IS NOT NULL)
       GROUP BY impression_id)
SELECT im.event_id, CAST(CASE WHEN coalesce(cl.clicks, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS clicked,
  CAST(coalesce(cl.clicks, 0) AS BIGINT) AS clicks
FROM im LEFT JOIN cl ON cl.impression_id = im.event_id
"""
