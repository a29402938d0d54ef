"""Conversion, propensity and feature-skew reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.config import DEFAULT_AS_OF
from ranklane.operators import datasets as ds
from ranklane.operators import reports
from ranklane.operators import serving as sv
from ranklane.plans import serving
from ranklane.plans.datasets import split_ranking_set
from ranklane.session import fresh_dir
from ranklane.sources import tables


def conversion_funnel_report(spark: SparkSession, root: str, unmatched: str | None = None) -> DataFrame:
    """The conversion funnel by day and surface; purchases that match no impression are written to ``unmatched``."""
    path = fresh_dir(spark, "followed_impressions")
    reports.followed_impressions(tables.event_log(spark, root)).write.parquet(path)
    followed = spark.read.parquet(path)
    reports.unmatched_purchases(followed).write.mode("overwrite").json(unmatched or path + "_unmatched")
    return reports.conversion_funnel(followed)


def propensity_validation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.propensity_validation(split_ranking_set(spark, root, as_of).where(F.col("split") == "train"))


def feature_skew_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    split = split_ranking_set(spark, root, as_of)
    codes = ds.train_categories(split)
    train = ds.ranker_features(split, codes).where(F.col("split") == "train")
    candidates = serving.scored_candidates(serving.retrieval_for_requests(spark, root, as_of))
    return reports.feature_skew(train, sv.serving_ranker_inputs(candidates, codes))
