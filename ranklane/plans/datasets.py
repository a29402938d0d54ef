"""Training-set jobs. Each training set is built once, written as a
time-ordered Parquet set under the shared work folder, and read back, so the
split boundary, the features and the evaluations never recompute the prior
counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranklane.config import DEFAULT_AS_OF, GENRES, VALID_FRACTION
from ranklane.operators import datasets as ds
from ranklane.session import fresh_dir
from ranklane.sources import tables


def stored_ranking_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days_back=None) -> DataFrame:
    """Build and store the ranking set, with its row count and positive rate
    written beside it as a one-row report."""
    path = fresh_dir(spark, "ranking_dataset")
    ds.write_training_set(ds.ranking_dataset(tables.event_log(spark, root), as_of, days_back), path)
    stored = spark.read.parquet(path)
    ds.label_balance(stored).write.mode("overwrite").json(path + "_report")
    return stored


def stored_retrieval_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days_back=None, genres=GENRES) -> DataFrame:
    path = fresh_dir(spark, "retrieval_dataset")
    ds.write_training_set(ds.retrieval_dataset(tables.event_log(spark, root), as_of, genres, days_back), path)
    return spark.read.parquet(path)


def split_ranking_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, valid_fraction=VALID_FRACTION) -> DataFrame:
    """The stored ranking set with its ``split`` column."""
    stored = stored_ranking_set(spark, root, as_of)
    return ds.with_split(stored, ds.split_boundary(stored, valid_fraction))


def split_retrieval_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, valid_fraction=VALID_FRACTION) -> DataFrame:
    stored = stored_retrieval_set(spark, root, as_of)
    return ds.with_split(stored, ds.split_boundary(stored, valid_fraction))


def ranker_feature_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ranker inputs of every ranking-set row, with ``split``, ``session_id`` and ``ts``."""
    return ds.ranker_features(split_ranking_set(spark, root, as_of))


def tower_feature_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ds.tower_features(split_retrieval_set(spark, root, as_of), GENRES)


def ranking_dataset(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days_back=None) -> DataFrame:
    return stored_ranking_set(spark, root, as_of, days_back)


def retrieval_dataset(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days_back=None, genres=GENRES) -> DataFrame:
    return stored_retrieval_set(spark, root, as_of, days_back, genres)


def label_impressions(spark: SparkSession, root: str) -> DataFrame:
    return ds.label_impressions(tables.event_log(spark, root))


def temporal_split(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, valid_fraction=VALID_FRACTION) -> DataFrame:
    return split_ranking_set(spark, root, as_of, valid_fraction).select("event_id", "ts", "split")


def label_balance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ds.label_balance(stored_ranking_set(spark, root, as_of))


def ranker_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ranker_feature_rows(spark, root, as_of).select(
        "event_id", *ds.RANKER_INPUTS, "position", "label"
    ).select(
        "event_id", "is_new_user", "price_tier", "category_code", "item_impressions_before", "item_clicks_before",
        "item_ctr_before", "user_clicks_before", "user_category_clicks_before", "user_category_share_before",
        "user_item_impressions_before", "position", "label",
    )


def tower_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = tower_feature_rows(spark, root, as_of)
    return rows.select(
        "event_id", "price_tier", "item_impressions_before", "item_clicks_before", "item_ctr_before", "category_code",
        "user_clicks_before", "is_new_user", *[f"user_share_{g}" for g in GENRES], "label",
    )


def latest_item_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, train_only: bool = False) -> DataFrame:
    rows = split_retrieval_set(spark, root, as_of) if train_only else stored_retrieval_set(spark, root, as_of)
    return ds.latest_item_features(rows, train_only)


def standardize_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ds.standardize_stats(tower_feature_rows(spark, root, as_of), GENRES)


def item_log_q(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ds.item_log_q(split_retrieval_set(spark, root, as_of))
