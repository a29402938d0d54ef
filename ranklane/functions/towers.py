"""Two-tower network arithmetic on NumPy arrays.

Only the parameters (a few thousand floats) live on the driver; Spark ships
them to executors by broadcast, and every function here runs inside an
Arrow batch of a ``mapInPandas`` / ``pandas_udf`` task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Tower:
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    cat_embed: np.ndarray | None = None

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1.T + self.b1, 0.0)

    def forward(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.w2.T + self.b2

    def standardize(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale


def load_towers(weights: DataFrame, version: str | None = None) -> tuple[str, Tower, Tower]:
    """Read the user and item towers of one model version (the latest by
    default) from a ``(model_version, tower, tensor, row_idx, vals)`` table.
    The table has a fixed, small number of rows (one per tensor row)."""
    if version is None:
        version = weights.agg(F.max("model_version")).first()[0]
    rows = weights.where(F.col("model_version") == version).dropDuplicates(["tower", "tensor", "row_idx"]).collect()
    tensors: dict[tuple[str, str], dict[int, list[float]]] = {}
    for r in rows:
        tensors.setdefault((r["tower"], r["tensor"]), {})[r["row_idx"]] = r["vals"]

    def mat(tower: str, name: str) -> np.ndarray:
        t = tensors[(tower, name)]
        return np.array([t[i] for i in sorted(t)], dtype=np.float64)

    def build(tower: str) -> Tower:
        cat = mat(tower, "cat_embed") if (tower, "cat_embed") in tensors else None
        return Tower(
            mean=mat(tower, "mean")[0],
            scale=mat(tower, "scale")[0],
            w1=mat(tower, "w1"),
            b1=mat(tower, "b1")[0],
            w2=mat(tower, "w2"),
            b2=mat(tower, "b2")[0],
            cat_embed=cat,
        )

    return version, build("user"), build("item")


def user_vectors(tower: Tower, x: np.ndarray) -> np.ndarray:
    """``x`` holds raw user inputs (prior clicks, new flag, one share per genre)."""
    return tower.forward(tower.standardize(x))


def item_vectors(tower: Tower, codes: np.ndarray, numeric: np.ndarray) -> np.ndarray:
    """Category embedding row then standardized numeric inputs; rows with a
    negative code (not a genre) come back as NaN and are nulled by callers."""
    valid = codes >= 0
    emb = tower.cat_embed[np.where(valid, codes, 0)]
    x = np.concatenate([emb, tower.standardize(numeric)], axis=1)
    out = tower.forward(x)
    out[~valid] = np.nan
    return out


def top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the column indices of the ``k`` best scores, by score
    descending then column index ascending, and those scores. Columns must be
    laid out in ascending id order so the index tie-break is the id one."""
    n = scores.shape[1]
    k = min(k, n)
    if k == 0:
        return np.zeros((scores.shape[0], 0), dtype=np.int64), np.zeros((scores.shape[0], 0))
    cols = np.broadcast_to(np.arange(n), scores.shape)
    if k == n:
        idx = np.lexsort((cols, -scores), axis=1)
        return idx, np.take_along_axis(scores, idx, axis=1)
    part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    kth = np.take_along_axis(scores, part, axis=1).min(axis=1, keepdims=True)
    ties = (scores >= kth).sum(axis=1) != k
    for r in np.nonzero(ties)[0]:
        part[r] = np.lexsort((np.arange(n), -scores[r]))[:k]
    sel = np.take_along_axis(scores, part, axis=1)
    order = np.lexsort((part, -sel), axis=1)
    idx = np.take_along_axis(part, order, axis=1)
    return idx, np.take_along_axis(scores, idx, axis=1)


def true_ranks(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per row, the number of columns scoring higher than column
    ``target[row]``, or equal with a smaller column index."""
    rows = np.arange(scores.shape[0])
    s = scores[rows, target][:, None]
    higher = (scores > s).sum(axis=1)
    cols = np.arange(scores.shape[1])[None, :]
    tied_before = ((scores == s) & (cols < target[:, None])).sum(axis=1)
    return higher + tied_before
