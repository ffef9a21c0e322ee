"""Language identification by nearest centroids of character n-gram vectors.

A text's vector holds its hashed byte trigrams, weighted by inverse document
frequency and normalised.  Each language has several centroids, found by
clustering its training vectors.  A text gets the language of the centroid
with the highest cosine, and is rejected if even that one is far away.

Document frequencies come from all training texts.  The centroids are fitted
on a sample of at most about ``SAMPLE`` texts for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surfrank.llm.columns import annotate, put_back, set_apart, texts_of

DIMENSIONS = 1 << 12
SAMPLE = 600
CENTROIDS = 4
NEAREST = 0.15  # least cosine with the best centroid for a long text to be accepted
FEW = 200  # trigrams at which a text still needs 0.7 of that
UNKNOWN = "und"

_STRETCH = 1 << 22
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def ngram_counts(text: bytes) -> np.ndarray:
    """Hashed trigrams of the words of ``text`` in small letters, with a blank around each."""
    total = np.zeros(DIMENSIONS, np.float32)
    text = b" ".join([b"", *text.translate(_LETTERS).split(), b""])
    for begin in range(0, len(text) - 2, _STRETCH):
        raw = np.frombuffer(text[begin : begin + _STRETCH + 2], np.uint8).astype(np.uint32)
        gram = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1)
        total += np.bincount(gram >> np.uint32(20), minlength=DIMENSIONS)
    return total


def has_letter(text: bytes) -> bool:
    """Whether ``text`` holds a letter of any alphabet."""
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def _vectors(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weight
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Term weights, and unit centroids with the language of each."""

    weight: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language of each text, its cosine, and whether that is near enough.

        Short texts share few trigrams with any centroid, so they need less.
        """
        names, scores, near = [], [], []
        for begin in range(0, len(texts), 256):
            counts = np.stack([ngram_counts(t) for t in texts[begin : begin + 256]])
            closeness = np.clip(_vectors(counts, self.weight) @ self.centroids.T, 0, 1)
            best = closeness.argmax(axis=1)
            names += [self.languages[b] for b in best]
            scores.append(closeness[np.arange(len(best)), best])
            size = counts.sum(axis=1)
            near.append(scores[-1] >= NEAREST * np.sqrt(size / (size + FEW)))
        return names, np.concatenate([np.zeros(0), *scores]), np.concatenate([np.zeros(0, bool), *near])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a language; other columns are not read."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for t in texts_of(batch.column(0)):
                seen += ngram_counts(t) > 0
                texts += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at]), pa.array([texts, *seen[at]])], names=["term", "n"])

    found = rows.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    seen = dict(map(tuple, found))
    total = seen.pop(-1, 0)
    weight = np.full(DIMENSIONS, np.log(1 + total), np.float32)
    weight[list(seen)] = np.log((1 + total) / (1 + np.array(list(seen.values()))))
    weight += 0.05  # terms that every text has still count a little

    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = rows.groupBy("lang").count().withColumn("most", F.lit(SAMPLE * 2.0**30) / F.col("count"))
    sample = rows.join(F.broadcast(sizes), "lang").where(drawn <= F.col("most"))

    def cluster(part: pd.DataFrame) -> pd.DataFrame:
        centers = _cluster(_vectors(np.stack(part["counts"].tolist()), weight))
        return pd.DataFrame({"lang": part["lang"].iloc[0], "center": list(centers.astype(np.float64))})

    def start():
        return lambda texts: [[ngram_counts(t).astype(np.float64) for t in texts]]

    counted = annotate(sample, "text", ["lang"], [T.StructField("counts", T.ArrayType(T.DoubleType()))], start)
    centers = counted.groupBy("lang").applyInPandas(cluster, "lang string, center array<double>").orderBy("lang").collect()
    matrix = np.array([r.center for r in centers], np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(weight, matrix, [r.lang for r in centers])


def _cluster(x: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` unit centroids of unit vectors, by spherical k-means."""
    x = x[np.lexsort(x[:, :8].T)]  # the same whatever order rows arrive in
    centers = x[:1]
    while len(centers) < min(CENTROIDS, len(x)):
        centers = np.concatenate([centers, x[[(x @ centers.T).max(axis=1).argmin()]]])
    for _ in range(12):
        nearest = (x @ centers.T).argmax(axis=1)
        sums = np.stack([x[nearest == k].sum(axis=0) for k in range(len(centers)) if (nearest == k).any()])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and not
    accepted; so is every text if the model knows no language.  Other texts
    get the nearest language, and are accepted if its cosine is high enough.
    Kept columns with one of the new names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]

    def start():
        model = sent.value

        def compute(texts):
            names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            rows = [i for i, t in enumerate(texts) if t and model.languages and has_letter(t)]
            found, scores[rows], accepted[rows] = model.predict([texts[i] for i in rows])
            for i, name in zip(rows, found):
                names[i] = name
            return [names, scores, accepted]

        return compute

    return annotate(docs, text, keep, fields, start)


def in_known_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the texts that are rejected; the model is learned from ``docs`` itself."""
    held = set_apart(docs)
    found = identify_languages(held, fit_languages(docs, text, lang), held.columns, f"doc_{text}")
    return put_back(found.where("accepted"), docs.columns)


def held_out(doc_id: str, parts: int, part: int = 2) -> Column:
    """Whether a row is held out: the CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
