"""Bulk recommendation and retrieval jobs.

The online state (user, category, item, pair and popularity tables) is
computed once per run time and checkpointed to the shared checkpoint
folder, so the log is de-duplicated and aggregated once per job no matter
how many plan branches read the state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.config import BLEND_SUPPLEMENT, CANDIDATE_POOL, DEFAULT_AS_OF, GENRES
from ranklane.functions import towers as tw
from ranklane.operators import retrieval as rt
from ranklane.operators import serving as sv
from ranklane.operators import state as st
from ranklane.session import fresh_dir, stored, work_root
from ranklane.sources import tables


@dataclass
class ServingState:
    user_state: DataFrame
    category_state: DataFrame
    item_state: DataFrame
    fatigue: DataFrame
    popularity: DataFrame
    user_tower: tw.Tower
    item_tower: tw.Tower
    version: str
    item_vectors: DataFrame


def serving_state(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> ServingState:
    from ranklane.streaming.state_stream import batch_state

    work_root(spark)
    version, user_tower, item_tower = tw.load_towers(tables.tower_weights(spark, root))
    online = batch_state(tables.event_log(spark, root), as_of)
    return ServingState(
        user_state=online.user_state.checkpoint(),
        category_state=online.category_state.checkpoint(),
        item_state=online.item_state.checkpoint(),
        fatigue=online.fatigue.checkpoint(),
        popularity=online.popularity.checkpoint(),
        user_tower=user_tower,
        item_tower=item_tower,
        version=version,
        item_vectors=tables.item_vectors(spark, root).select("item_id", F.col("vec").cast("array<double>").alias("vec")),
    )


def _user_vecs(s: ServingState, users: DataFrame | None = None) -> DataFrame:
    state = s.user_state if users is None else s.user_state.join(users, "user_id", "left_semi")
    return rt.embed_users(rt.user_inputs(state, s.category_state, GENRES), s.user_tower)


def cold_start_flags(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    requests = tables.rec_requests(spark, root)
    users = st.user_state(tables.event_log(spark, root), as_of)
    return sv.cold_start_flags(requests, users).drop("k_eff")


def popular_candidates(spark: SparkSession, root: str, n: int = CANDIDATE_POOL) -> DataFrame:
    return sv.popular_candidates(st.item_popularity(tables.event_log(spark, root)), n)


def embed_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _user_vecs(serving_state(spark, root, as_of))


def embed_items(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from ranklane.operators.datasets import latest_item_features
    from ranklane.plans.datasets import stored_retrieval_set

    _, _, item_tower = tw.load_towers(tables.tower_weights(spark, root))
    latest = latest_item_features(stored_retrieval_set(spark, root, as_of))
    return rt.embed_items(latest, item_tower, GENRES)


def embedding_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = CANDIDATE_POOL) -> DataFrame:
    s = serving_state(spark, root, as_of)
    return rt.embedding_candidates(_user_vecs(s).checkpoint(), s.item_vectors, k)


def blend_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = serving_state(spark, root, as_of)
    vecs = _user_vecs(s).checkpoint()
    popular = sv.popular_candidates(s.popularity, CANDIDATE_POOL)
    top = rt.embedding_candidates(vecs, s.item_vectors, BLEND_SUPPLEMENT)
    return rt.blend_candidates(vecs, popular, top)


@dataclass
class Retrieval:
    state: ServingState
    flags: DataFrame
    candidates: DataFrame


def retrieval_for_requests(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, mode: str = "two_tower_only", s: ServingState | None = None, popular: DataFrame | None = None
) -> Retrieval:
    """Candidates of every valid request; ``popular`` takes the place of the all-time popularity pool."""
    s = s or serving_state(spark, root, as_of)
    requests = tables.rec_requests(spark, root)
    flags = sv.cold_start_flags(requests, s.user_state).checkpoint()
    warm_users = flags.where(~F.col("cold_start")).select("user_id").distinct()
    vecs = _user_vecs(s, warm_users).checkpoint()
    popular = popular if popular is not None else sv.popular_candidates(s.popularity, CANDIDATE_POOL)
    pool = blend = None
    if mode == "two_tower_only":
        pool = rt.embedding_candidates(vecs, s.item_vectors, CANDIDATE_POOL)
    elif mode == "blended":
        blend = rt.blend_candidates(vecs, popular, rt.embedding_candidates(vecs, s.item_vectors, BLEND_SUPPLEMENT))
    cands = sv.retrieve(flags, popular, pool, blend, vecs, mode)
    return Retrieval(s, flags, cands)


def retrieve(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, mode: str = "two_tower_only") -> DataFrame:
    return retrieval_for_requests(spark, root, as_of, mode).candidates.drop("user_id")


def _hydrated(r: Retrieval) -> DataFrame:
    s = r.state
    return sv.hydrate_candidates(r.candidates, r.flags, s.item_state, s.fatigue, s.category_state)


def hydrate_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    h = _hydrated(retrieval_for_requests(spark, root, as_of))
    return h.select(
        "request_id", "item_id", "impressions", "clicks", "category", "price_tier", "seen", "category_clicks", "total_clicks"
    )


def scored_candidates(r: Retrieval) -> DataFrame:
    h = _hydrated(r).join(r.flags.select("request_id", "cold_start", "k_eff"), "request_id")
    return h.withColumn("score", sv.heuristic(F.col("cold_start")))


def heuristic_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scored_candidates(retrieval_for_requests(spark, root, as_of)).select("request_id", "item_id", "score")


def recommend_with_heuristic(r: Retrieval) -> DataFrame:
    scored = scored_candidates(r).withColumn("model_score", F.lit(None).cast("double"))
    slots = sv.top_k_slots(scored, F.lit(False))
    return sv.recommendation_columns(slots, F.lit(False))


def record_served(recs: DataFrame, path: str) -> DataFrame:
    """Append the emitted slots to the served log at ``path`` and return the
    per-item served counts over the whole log."""
    recs.select("request_id", "rank", "item_id", "retrieved_via").write.mode("append").parquet(path)
    log = recs.sparkSession.read.parquet(path)
    return log.dropDuplicates(["request_id", "rank"]).groupBy("item_id").agg(F.count(F.lit(1)).alias("served"))


def recommend_heuristic(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, mode: str = "two_tower_only", served_log: str | None = None
) -> DataFrame:
    recs = recommend_with_heuristic(retrieval_for_requests(spark, root, as_of, mode))
    recs = stored(recs, "recommendations")
    record_served(recs, served_log or fresh_dir(spark, "served_log"))
    return recs


def _model_scored(r: Retrieval, run) -> DataFrame:
    from ranklane.operators import ranker as rk

    inputs = sv.serving_ranker_inputs(scored_candidates(r), run.codes)
    return rk.score(run.model, inputs, run.n_codes)


def score_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ranker click probability for every retrieved candidate of every valid
    request, beside the heuristic score it shadows."""
    from ranklane.plans.evaluation import fit_ranker

    run = fit_ranker(spark, root, as_of)
    scored = _model_scored(retrieval_for_requests(spark, root, as_of), run)
    return scored.select("request_id", "item_id", "cold_start", "score", "model_score")


def recommend_bulk(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    mode: str = "two_tower_only",
    ranking_mode: str = "model",
    ranker_path: str | None = None,
    served_log: str | None = None,
) -> DataFrame:
    """Recommend for every valid request with tower retrieval; warm users are
    ordered by the ranker's score (``ranking_mode='model'``), cold users by
    the heuristic with the popularity boost. The model score is kept on
    every slot as a shadow score."""
    from ranklane.operators import ranker as rk
    from ranklane.plans.evaluation import RankerRun, fit_ranker

    if ranker_path:
        model, codes, _ = rk.load_ranker(spark, ranker_path)
        codes = codes.cache()
        run = RankerRun(model, codes.count(), codes, None, {}, ranker_path)
    else:
        run = fit_ranker(spark, root, as_of)
    scored = _model_scored(retrieval_for_requests(spark, root, as_of, mode), run)
    use_model = (~F.col("cold_start")) & F.lit(ranking_mode == "model")
    recs = stored(sv.recommendation_columns(sv.top_k_slots(scored, use_model), use_model), "recommendations")
    record_served(recs, served_log or fresh_dir(spark, "served_log"))
    return recs


def recommendation_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, mode: str = "two_tower_only") -> DataFrame:
    """Serving-health measures of the lists the heuristic bulk recommender
    emits for the request log: catalog coverage, Gini of served counts, the
    top-ten share, the share of cold requests and the mean distinct scores
    per list, so a retrieval or scoring change can be judged before it ships."""
    from ranklane.operators import monitoring as mon

    recs = stored(recommend_with_heuristic(retrieval_for_requests(spark, root, as_of, mode)), "recommendations")
    catalog = tables.item_catalog(spark, root)
    cov = mon.catalog_coverage(recs, catalog).select("coverage")
    gini = mon.served_gini(recs).select("gini")
    top = mon.top_share(recs, 10).select(F.col("share").alias("top_ten_share"), "slots")
    lists = recs.groupBy("request_id").agg(
        F.first("cold_start").alias("cold"), F.size(F.collect_set("score")).alias("distinct_scores")
    )
    per = lists.agg(
        F.count(F.lit(1)).alias("lists"),
        F.avg(F.col("cold").cast("double")).alias("cold_share"),
        F.avg("distinct_scores").alias("mean_distinct_scores"),
    )
    return cov.crossJoin(gini).crossJoin(top).crossJoin(per)
