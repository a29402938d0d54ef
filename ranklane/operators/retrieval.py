"""Two-tower retrieval: user and item vectors, exact top-k by inner product
for all users at once, the blended pool and recall evaluation.

The search itself is in :mod:`ranklane.operators.inner_product`; the users x
items score matrix is never materialised or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.config import CANDIDATE_POOL, GENRES, RECALL_KS
from ranklane.functions import towers as tw
from ranklane.functions.columns import smoothed_rate
from ranklane.operators.datasets import genre_code
from ranklane.operators.inner_product import BLOCK_ITEMS, ranks_of, top_products
from ranklane.session import ship_package

VEC = T.ArrayType(T.DoubleType())


def user_inputs(user_state: DataFrame, category_state: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Serving-time user tower inputs from online state: total clicks over all
    categories, new flag 0, and one smoothed share per genre."""
    per_user = category_state.groupBy("user_id").agg(
        F.sum("clicks").alias("_total"),
        *[F.sum(F.when(F.col("category") == F.lit(g), F.col("clicks")).otherwise(0)).alias(f"_g_{g}") for g in genres],
    )
    users = user_state.select("user_id").join(per_user, "user_id", "left").fillna(0)
    x = [F.col("_total").cast("double"), F.lit(0.0)] + [
        smoothed_rate(F.col(f"_g_{g}"), F.col("_total")) for g in genres
    ]
    return users.select("user_id", F.array(*x).alias("x"))


def _vector_batches(spark, tower: tw.Tower, kind: str):
    ship_package(spark)
    bc = spark.sparkContext.broadcast(tower)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = bc.value
        for b in batches:
            if b.empty:
                continue
            if kind == "user":
                vec = tw.user_vectors(t, np.stack(b["x"].to_numpy()).astype(np.float64))
            else:
                codes = b["category_code"].fillna(-1).astype(np.int64).to_numpy()
                num = np.stack(b["x"].to_numpy()).astype(np.float64)
                vec = tw.item_vectors(t, codes, num)
            out = [None if np.isnan(v).any() else v.tolist() for v in vec]
            yield pd.DataFrame({"id": b["id"], "vec": out})

    return run


def embed_users(inputs: DataFrame, tower: tw.Tower) -> DataFrame:
    """``(user_id, x)`` inputs to ``(user_id, vec)`` through the user tower."""
    run = _vector_batches(inputs.sparkSession, tower, "user")
    out = inputs.select(F.col("user_id").alias("id"), "x").mapInPandas(run, "id string, vec array<double>")
    return out.withColumnRenamed("id", "user_id")


def embed_items(latest: DataFrame, tower: tw.Tower, genres: Sequence[str] = GENRES) -> DataFrame:
    """Item vectors from latest item features; items outside the genres get null."""
    rows = latest.select(
        F.col("item_id").alias("id"),
        genre_code(F.col("category"), genres).alias("category_code"),
        F.array(
            F.col("price_tier").cast("double"),
            F.col("item_impressions_before").cast("double"),
            F.col("item_clicks_before").cast("double"),
            F.col("item_ctr_before").cast("double"),
        ).alias("x"),
    )
    run = _vector_batches(latest.sparkSession, tower, "item")
    return rows.mapInPandas(run, "id string, vec array<double>").withColumnRenamed("id", "item_id")


def embedding_candidates(user_vecs: DataFrame, items: DataFrame, k: int = CANDIDATE_POOL, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per user, the top ``min(k, items)`` items by raw inner product, ties by
    item id; one row per ``(user_id, rank)``."""
    return top_products(user_vecs, items, k, block_items)


def pool_row(popular: DataFrame) -> DataFrame:
    """The popularity pool (at most a few hundred rows) folded into one row
    holding an ordered array, for attaching to every requester."""
    return popular.agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", F.col("clicks").cast("double").alias("score")))).alias("pool")
    )


def blend_candidates(user_vecs: DataFrame, popular: DataFrame, tower_top: DataFrame) -> DataFrame:
    """Per user: the popularity pool in order, then the user's tower items
    (``tower_top``, already cut to the supplement size) that the pool lacks."""
    pool = pool_row(popular)
    users = user_vecs.select("user_id")
    pooled = (
        users.crossJoin(F.broadcast(pool))
        .select("user_id", F.posexplode("pool").alias("_i", "p"))
        .select(
            "user_id",
            "p.item_id",
            (F.col("_i") + 1).cast("int").alias("pool_order"),
            F.lit("popularity").alias("retrieved_via"),
            F.col("p.score").alias("score"),
        )
    )
    size = popular.agg(F.count(F.lit(1)).alias("_n"))
    extra = tower_top.join(F.broadcast(popular.select("item_id")), "item_id", "left_anti")
    order = Window.partitionBy("user_id").orderBy("rank")
    added = extra.crossJoin(F.broadcast(size)).select(
        "user_id",
        "item_id",
        (F.col("_n") + F.row_number().over(order)).cast("int").alias("pool_order"),
        F.lit("two_tower").alias("retrieved_via"),
        "score",
    )
    return pooled.unionByName(added)


def click_user_inputs(clicks: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Point-in-time user tower inputs of held-out tower-feature rows."""
    x = [F.col("user_clicks_before").cast("double"), F.col("is_new_user").cast("double")] + [
        F.col(f"user_share_{g}").cast("double") for g in genres
    ]
    return clicks.select("event_id", "item_id", F.array(*x).alias("x"))


def true_item_ranks(clicks: DataFrame, tower: tw.Tower, items: DataFrame, block_items: int = BLOCK_ITEMS) -> tuple[DataFrame, int]:
    """For each held-out click, the true rank of its item among all item
    vectors (number scoring higher, or equal with a smaller id); null when
    the item has no vector. Also the number of item vectors."""
    rows = click_user_inputs(clicks).withColumn("user_id", F.monotonically_increasing_id().cast("string")).checkpoint()
    moments = embed_users(rows.select("user_id", "x"), tower).join(rows.select("user_id", "item_id"), "user_id")
    ranks, count = ranks_of(moments, items, block_items)
    return rows.select("user_id", "event_id").join(ranks, "user_id").select("event_id", "true_rank"), count


def recall_at_k(ranks: DataFrame, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Per K: all held-out clicks and the share whose item ranks below K."""
    aggs = [F.count(F.lit(1)).alias("clicks")] + [F.count_if(F.col("true_rank") < k).alias(f"h{k}") for k in ks]
    wide = ranks.agg(*aggs)
    rows = [F.struct(F.lit(k).alias("k"), F.col("clicks"), F.try_divide(F.col(f"h{k}").cast("double"), F.col("clicks").cast("double")).alias("recall")) for k in ks]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.k", "r.clicks", "r.recall")


def true_item_percentile(ranks: DataFrame, n_items: int) -> DataFrame:
    known = ranks.where(F.col("true_rank").isNotNull()).withColumn("_p", F.col("true_rank") / F.lit(float(max(n_items, 1))))
    return known.agg(
        F.count(F.lit(1)).alias("clicks"),
        F.avg("_p").alias("mean_percentile"),
        F.median("_p").cast("double").alias("median_percentile"),
    )


def recall_baselines(clicks: DataFrame, items: DataFrame, latest: DataFrame, ks: Sequence[int] = RECALL_KS) -> DataFrame:
    """Recall at K of the most-impressed list over vector items, and chance.
    Only the list's first ``max(ks)`` items are put in order."""
    known = items.select("item_id").join(latest.select("item_id", "item_impressions_before"), "item_id", "left").fillna(0)
    best = [F.col("item_impressions_before").desc(), F.col("item_id").asc()]
    ranked = known.orderBy(*best).limit(max(ks)).select("item_id", F.row_number().over(Window.orderBy(*best)).alias("_pos"))
    n = known.agg(F.count(F.lit(1)).alias("_n"))
    hit = clicks.select("item_id").join(F.broadcast(ranked), "item_id", "left")
    aggs = [F.count(F.lit(1)).alias("_clicks")] + [F.count_if(F.col("_pos") <= k).alias(f"h{k}") for k in ks]
    wide = hit.agg(*aggs).crossJoin(n)
    rows = [
        F.struct(
            F.lit(k).alias("k"),
            F.try_divide(F.col(f"h{k}").cast("double"), F.col("_clicks").cast("double")).alias("popularity_recall"),
            F.least(F.try_divide(F.lit(float(k)), F.col("_n").cast("double")), F.lit(1.0)).alias("chance_recall"),
        )
        for k in ks
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Reference SQL (DuckDB dialect): the towers written relationally (inputs,
# weights and biases unnested to one row per element, joined on the input
# index, summed and rectified), for testing the Arrow-batch arithmetic.


def _tower_sql() -> dict[str, str]:
    from ranklane.operators.datasets import LATEST_ITEM_FEATURES_SQL
    from ranklane.operators.state import USER_RUNS_SQL

    genre_sums = ",\n  ".join(
        f"coalesce(sum(cc.clicks) FILTER (WHERE cc.category = '{g}'), 0) AS g_{g}" for g in GENRES
    )
    shares = ", ".join(f"(g_{g} + 1.0) / (total + 20.0)" for g in GENRES)
    weights = """
tw AS (SELECT tower, tensor, row_idx, CAST(vals AS DOUBLE[]) AS vals FROM tower_weights
       WHERE model_version = (SELECT max(model_version) FROM tower_weights)),
el AS (SELECT tower, tensor, row_idx, unnest(vals) AS w, generate_subscripts(vals, 1) AS col FROM tw)"""

    user_inputs = f"""
WITH {USER_RUNS_SQL},
us AS (SELECT DISTINCT user_id FROM cur),
cc AS (SELECT user_id, category, count(*) AS clicks FROM cur WHERE event_type = 'click' GROUP BY user_id, category),
tot AS (SELECT us.user_id, coalesce(sum(cc.clicks), 0) AS total,
  {genre_sums}
  FROM us LEFT JOIN cc USING (user_id) GROUP BY us.user_id),
xl AS (SELECT user_id, [total::DOUBLE, 0.0, {shares}] AS x FROM tot),
xr AS (SELECT user_id, unnest(x) AS x, generate_subscripts(x, 1) AS col FROM xl),
{weights.strip()},
z AS (SELECT xr.user_id AS id, xr.col, (xr.x - mn.w) / sc.w AS z
      FROM xr JOIN el mn ON mn.tower = 'user' AND mn.tensor = 'mean' AND mn.col = xr.col
      JOIN el sc ON sc.tower = 'user' AND sc.tensor = 'scale' AND sc.col = xr.col)"""

    layers = """
hid AS (SELECT z.id, w1.row_idx AS j, greatest(sum(w1.w * z.z) + any_value(b1.w), 0) AS h
      FROM z JOIN el w1 ON w1.tower = '{t}' AND w1.tensor = 'w1' AND w1.col = z.col
      JOIN el b1 ON b1.tower = '{t}' AND b1.tensor = 'b1' AND b1.col = w1.row_idx + 1
      GROUP BY z.id, w1.row_idx),
vout AS (SELECT hid.id, w2.row_idx AS k, sum(w2.w * hid.h) + any_value(b2.w) AS v
      FROM hid JOIN el w2 ON w2.tower = '{t}' AND w2.tensor = 'w2' AND w2.col = hid.j + 1
      JOIN el b2 ON b2.tower = '{t}' AND b2.tensor = 'b2' AND b2.col = w2.row_idx + 1
      GROUP BY hid.id, w2.row_idx)"""

    embed_users = f"{user_inputs},{layers.format(t='user')}\nSELECT id AS user_id, list(v ORDER BY k) AS vec FROM vout GROUP BY id"

    code = "CASE category " + " ".join(f"WHEN '{g}' THEN {i}" for i, g in enumerate(GENRES)) + " END"
    item_inputs = LATEST_ITEM_FEATURES_SQL
    assert item_inputs.strip().startswith("WITH")
    item_cte = item_inputs.strip()[len("WITH"):]
    last_select = item_cte.rindex("SELECT item_id, category")
    item_ctes, item_select = item_cte[:last_select].rstrip().rstrip(","), item_cte[last_select:]
    embed_items = f"""
WITH {item_ctes},
lf AS ({item_select}),
{weights.strip()},
num AS (SELECT item_id, [price_tier::DOUBLE, item_impressions_before::DOUBLE, item_clicks_before::DOUBLE, item_ctr_before] AS x,
               {code} AS code FROM lf),
nr AS (SELECT item_id, code, unnest(x) AS x, generate_subscripts(x, 1) AS col FROM num WHERE code IS NOT NULL),
zn AS (SELECT nr.item_id AS id, nr.col + 8 AS col, (nr.x - mn.w) / sc.w AS z
       FROM nr JOIN el mn ON mn.tower = 'item' AND mn.tensor = 'mean' AND mn.col = nr.col
       JOIN el sc ON sc.tower = 'item' AND sc.tensor = 'scale' AND sc.col = nr.col),
ze AS (SELECT DISTINCT nr.item_id AS id, e.col, e.w AS z FROM nr JOIN el e ON e.tower = 'item' AND e.tensor = 'cat_embed' AND e.row_idx = nr.code),
z AS (SELECT * FROM zn UNION ALL SELECT * FROM ze),{layers.format(t='item')},
vecs AS (SELECT id AS item_id, list(v ORDER BY k) AS vec FROM vout GROUP BY id)
SELECT num.item_id, vecs.vec FROM num LEFT JOIN vecs USING (item_id)"""

    candidates = f"""{user_inputs},{layers.format(t='user')},
iv AS (SELECT item_id, unnest(CAST(vec AS DOUBLE[])) AS w, generate_subscripts(vec, 1) - 1 AS k FROM item_vectors),
s AS (SELECT vout.id AS user_id, iv.item_id, sum(vout.v * iv.w) AS score FROM vout JOIN iv ON iv.k = vout.k GROUP BY vout.id, iv.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 200"""
    from ranklane.operators.datasets import RETRIEVAL_BASE_SQL

    click_x = ", ".join(["user_clicks_before::DOUBLE", "is_new_user::DOUBLE"] + [f"user_share_{g}" for g in GENRES])
    ranks = f"""
WITH {RETRIEVAL_BASE_SQL.strip()},
cl AS (SELECT event_id || '|' || CAST(ts AS VARCHAR) AS event_id, item_id, [{click_x}] AS x
       FROM tf WHERE split = 'valid' AND label = 1),
xr AS (SELECT event_id AS user_id, unnest(x) AS x, generate_subscripts(x, 1) AS col FROM cl),
{weights.strip()},
z AS (SELECT xr.user_id AS id, xr.col, (xr.x - mn.w) / sc.w AS z
      FROM xr JOIN el mn ON mn.tower = 'user' AND mn.tensor = 'mean' AND mn.col = xr.col
      JOIN el sc ON sc.tower = 'user' AND sc.tensor = 'scale' AND sc.col = xr.col),{layers.format(t='user')},
iv AS (SELECT item_id, unnest(CAST(vec AS DOUBLE[])) AS w, generate_subscripts(vec, 1) - 1 AS k FROM item_vectors),
sc2 AS (SELECT vout.id AS event_id, iv.item_id, sum(vout.v * iv.w) AS score FROM vout JOIN iv ON iv.k = vout.k GROUP BY vout.id, iv.item_id),
tru AS (SELECT cl.event_id, cl.item_id, sc2.score AS own FROM cl JOIN sc2 ON sc2.event_id = cl.event_id AND sc2.item_id = cl.item_id),
rk AS (SELECT tru.event_id, count(*) FILTER (WHERE sc2.score > tru.own OR (sc2.score = tru.own AND sc2.item_id < tru.item_id)) AS true_rank
       FROM tru JOIN sc2 ON sc2.event_id = tru.event_id GROUP BY tru.event_id),
nitems AS (SELECT count(*) AS n FROM item_vectors)"""
    recall = ranks + """
SELECT CAST(ks.k AS INTEGER) AS k, count(*) AS clicks,
  (count(*) FILTER (WHERE rk.true_rank < ks.k))::DOUBLE / nullif(count(*), 0) AS recall
FROM cl LEFT JOIN rk USING (event_id), (VALUES (50), (100), (200)) ks(k) GROUP BY ks.k"""
    percentile = ranks + """
SELECT count(*) AS clicks, avg(true_rank / n)::DOUBLE AS mean_percentile, median(true_rank / n)::DOUBLE AS median_percentile
FROM rk, nitems"""
    baselines = f"""
WITH {RETRIEVAL_BASE_SQL.strip()},
cl AS (SELECT event_id, item_id FROM tf WHERE split = 'valid' AND label = 1),
lt AS (SELECT DISTINCT ON (item_id) item_id, item_impressions_before FROM rt ORDER BY item_id, ts DESC, event_id DESC),
pos AS (SELECT iv.item_id, row_number() OVER (ORDER BY coalesce(lt.item_impressions_before, 0) DESC, iv.item_id) AS p
        FROM item_vectors iv LEFT JOIN lt USING (item_id)),
nitems AS (SELECT count(*) AS n FROM item_vectors)
SELECT CAST(ks.k AS INTEGER) AS k,
  (count(*) FILTER (WHERE pos.p <= ks.k))::DOUBLE / nullif(count(*), 0) AS popularity_recall,
  least(ks.k / any_value(nitems.n), 1.0)::DOUBLE AS chance_recall
FROM cl LEFT JOIN pos USING (item_id), nitems, (VALUES (50), (100), (200)) ks(k) GROUP BY ks.k"""
    return {
        "embed_users": embed_users,
        "embed_items": embed_items,
        "embedding_candidates": candidates,
        "recall_at_k": recall,
        "true_item_percentile": percentile,
        "recall_baselines": baselines,
    }


TOWER_SQL = _tower_sql()
EMBED_USERS_SQL = TOWER_SQL["embed_users"]
EMBED_ITEMS_SQL = TOWER_SQL["embed_items"]
EMBEDDING_CANDIDATES_SQL = TOWER_SQL["embedding_candidates"]
RECALL_AT_K_SQL = TOWER_SQL["recall_at_k"]
TRUE_ITEM_PERCENTILE_SQL = TOWER_SQL["true_item_percentile"]
RECALL_BASELINES_SQL = TOWER_SQL["recall_baselines"]
