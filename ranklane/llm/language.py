"""Language identification by character models.

Every language has an interpolated Kneser-Ney model of its words' characters. A
text gets the language with the lowest cross-entropy per character; texts that
even the best one predicts far worse than it predicts known texts are rejected.
Characters are scored once for each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.llm.blocks import encode, texts_of
from ranklane.llm.common import distinct_sample, give_back_memory, stored, text_hash
from ranklane.session import ship_package

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 1000  # characters that share what is left for unseen ones
UNKNOWN = "und"
GAP = "\n" * (ORDER - 1)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x32000)])


class Grams:
    """The characters of some words and their hashed n-grams, which don't reach beyond a word."""

    def __init__(self, words: list[bytes]):
        text = (GAP + b"\n".join(words).decode("utf-8", "replace").lower().replace("\n", GAP) + GAP).encode("utf-32-le", "surrogatepass")
        signs = np.frombuffer(text, "<u4")
        gap = signs == 10
        letter = _letters()[np.minimum(signs, 0x31FFF)] & (signs < 0x32000)
        word = np.cumsum(gap) // (ORDER - 1) - 1
        keep = gap | letter
        signs, word, gap = signs[keep], word[keep], gap[keep]
        inside = ~gap
        self.at = np.flatnonzero(inside | (gap & np.concatenate(([False], inside[:-1]))))
        self.word = word[self.at]
        self.letters = np.bincount(word[inside], minlength=len(words))
        value = signs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.keys = [np.zeros(len(signs), np.uint64)]
        for n in range(ORDER):
            back = np.concatenate((np.zeros(n, np.uint64), value[: len(value) - n]))
            self.keys.append((self.keys[-1] ^ (back + np.uint64(n))) * np.uint64(0xD6E8FEB86659FD93) if n else back)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModel:
    """Sorted hash arrays of n-grams and their contexts, by order."""

    def __init__(self, grams: Grams, counts: np.ndarray):
        self.tables = {}
        at, weight = grams.at, counts[grams.word].astype(float)
        for n in range(ORDER, 0, -1):
            keys, first, group = np.unique(grams.keys[n][at], return_index=True, return_inverse=True)
            seen = np.bincount(group, weight)
            at = at[first]
            contexts, which = np.unique(grams.keys[n - 1][at - 1], return_inverse=True)
            self.tables[n] = keys, seen, contexts, np.bincount(which, seen), np.bincount(which).astype(float)
            weight = np.ones(len(at))  # lower orders count in how many longer ones they end

    def chances(self, grams: Grams, at: np.ndarray) -> np.ndarray:
        chance = np.full(len(at), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            keys, seen, contexts, total, distinct = self.tables[n]
            i, known = _find(keys, grams.keys[n][at])
            j, followed = _find(contexts, grams.keys[n - 1][at - 1])
            new = (np.where(known, seen[i] - DISCOUNT, 0) + DISCOUNT * distinct[j] * chance) / total[j]
            chance = np.where(followed, new, chance)
        return chance


class LanguageModels:
    """One model for each language, and the log-probabilities of all n-grams seen in any."""

    def __init__(self, words: dict[str, tuple[list[bytes], np.ndarray]]):
        self.names = sorted(words)
        grams = {name: Grams(words[name][0]) for name in self.names}
        self.models = [CharacterModel(grams[name], words[name][1]) for name in self.names]
        keys, chances = [], []
        for g in grams.values():
            known, first = np.unique(g.keys[ORDER][g.at], return_index=True)
            keys.append(known)
            chances.append(self._direct(g, g.at[first]))
        self.known, first = np.unique(np.concatenate(keys), return_index=True)
        self.chances = np.concatenate(chances)[first]
        self.usual = np.zeros(len(self.names))
        self.slack = (np.inf, np.inf)

    def _direct(self, grams: Grams, at: np.ndarray) -> np.ndarray:
        return np.log2(np.stack([m.chances(grams, at) for m in self.models], axis=1)).astype(np.float32)

    def entropies(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and the texts' numbers of letters."""
        codes, sizes, words = encode(texts)
        grams = Grams(words)
        i, known = _find(self.known, grams.keys[ORDER][grams.at])
        chance = self.chances[i]
        chance[~known] = self._direct(grams, grams.at[~known])
        doc = np.repeat(np.arange(len(texts)), sizes)
        count = lambda values: np.bincount(doc, values[codes], len(texts)) if len(codes) else np.zeros(len(texts))
        signs = count(np.bincount(grams.word, minlength=len(words)))
        bits = [count(np.bincount(grams.word, -chance[:, k], len(words))) for k in range(len(self.names))]
        return np.stack(bits, axis=1) / np.maximum(signs, 1)[:, None], count(grams.letters)

    def excess(self, entropy: np.ndarray) -> np.ndarray:
        best = entropy.argmin(axis=1)
        return entropy[np.arange(len(best)), best] - self.usual[best]

    def calibrate(self, entropy: np.ndarray, letters: np.ndarray, share: float, margin: float) -> None:
        """Set the limit of what is accepted: ``margin`` times what ``share`` of known texts stay under, apart for long and short texts."""
        entropy, letters = entropy[letters > 0], letters[letters > 0]
        best = entropy.argmin(axis=1)
        self.usual = np.array([np.median(entropy[best == k, k]) if (best == k).any() else 0.0 for k in range(len(self.names))])
        more = self.excess(entropy)
        top = lambda x: margin * max(0.1, float(np.quantile(x, share))) if len(x) else 1.0
        self.slack = top(more[letters >= 500]), top((more * np.sqrt(letters))[letters < 500])

    def judge(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        names = [self.names[k] if n else UNKNOWN for k, n in zip(best, letters)]
        lead = np.exp2((entropy.min(axis=1)[:, None] - entropy) * np.minimum(letters, 100)[:, None])
        known = (letters > 0) & (self.excess(entropy) <= self.slack[0] + self.slack[1] / np.sqrt(np.maximum(letters, 1)))
        return names, np.where(letters > 0, 1 / lead.sum(axis=1), 0.0), entropy.min(axis=1), known


def _chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text).cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // max_bytes, prepend=0)) if len(size) else []
        for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
            if to > at:
                yield batch.slice(at, to - at)


def learn_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang", texts_per_language: int = 1000, share: float = 0.999, margin: float = 2.0) -> LanguageModels | None:
    """Models of all languages in ``labelled``, from up to ``texts_per_language``
    distinct whole texts of each, picked by a hash of the text. None if there are no letters to learn from."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    sample = stored(distinct_sample(rows, rows.select("lang", text_hash("text").alias("hash")), "lang", texts_per_language), "language_sample")
    words = sample.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).groupBy("lang", "word").count().toArrow()
    by_language = {}
    for name in sorted(set(words["lang"].to_pylist())):
        own = words.filter(pc.equal(words["lang"], name))
        by_language[name] = own["word"].cast(pa.binary()).to_pylist(), own["count"].to_numpy()
    by_language = {k: v for k, v in by_language.items() if Grams(v[0]).letters.sum()}
    if not by_language:
        return None
    models = LanguageModels(by_language)
    ship_package(labelled.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, "text"):
            entropy, letters = models.entropies(texts_of(batch))
            yield pa.RecordBatch.from_arrays([pa.array(list(entropy), pa.list_(pa.float64())), pa.array(letters.astype(float))], ["entropy", "letters"])

    known = sample.select("text").mapInArrow(measure, "entropy array<double>, letters double").toArrow()
    models.calibrate(np.array(known["entropy"].to_pylist()), known["letters"].to_numpy(), share, margin)
    del words, by_language, own, known
    give_back_memory()
    return models


_OUT = [("lang_pred", T.StringType()), ("score", T.DoubleType()), ("entropy", T.DoubleType()), ("accepted", T.BooleanType())]


def identify(documents: DataFrame, models: LanguageModels | None, *, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, its ``score`` (0 to 1: how far it leads
    over the other languages, for texts of up to 100 letters), ``entropy`` in bits
    per character, and whether the text is ``accepted``.

    Null texts and texts without letters are ``und`` with score 0 and are not
    accepted, nor is any text if there are no models. Equal languages go by name.
    Repeated rows are judged alike. Other columns are kept; those named like the
    results are replaced.
    """
    documents = documents.drop(*[n for n, _ in _OUT]).withColumn(text, F.col(text).cast("string"))
    if models is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "entropy": F.lit(0.0), "accepted": F.lit(False)})
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, text):
            columns = [pa.array(c) for c in shared.value.judge(texts_of(batch, text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *[n for n, _ in _OUT]])

    return documents.mapInArrow(judged, T.StructType([*documents.schema.fields, *[T.StructField(*f) for f in _OUT]]))
