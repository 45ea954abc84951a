"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter trigrams, hashed to ``DIMENSIONS`` places, damped
logarithmically, weighted by inverse document frequency and normalised. Each language is
clustered into a few centroids, so that its different registers need not share one, and a text
takes the language of the centroid with the highest cosine. A text further from every centroid
than nearly all training texts from theirs is marked as rejected; short texts get more leeway.

The classifier is fitted on at most about ``SAMPLE_PER_LANGUAGE`` texts of each language,
chosen by a hash of their ids; every text is classified, from all its characters.

Defined cases: a text that is null, empty or has no letter is ``und`` with score 0 and
rejected, as is every text when nothing could be learned. Equal texts get equal answers, and
equal cosines go to the language first in the alphabet. Rows without a language teach nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import limit_batches, read_table

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"
# Characters handled at a time; longer texts are counted in slices.
SLICE = 500_000
# A text is rejected below this part of the cosine that 1 in 1000 training texts stays under. Texts
# of other languages stay below it, odd ones of the learned languages above.
REJECT_BELOW = 0.7
# Short texts are far from every centroid whatever their language: below so many letters, the
# limit shrinks with them.
ENOUGH_LETTERS = 100


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where([chr(i).isalpha() for i in range(len(points))], points, 32).astype(np.uint32)


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts, gathered or cut to about SLICE characters."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, max(len(text), 1), SLICE):
            # One character more on either side, as a trigram belongs to its middle one.
            part = text[max(start - 1, 0) : start + SLICE + 1]
            rows.append(row)
            parts.append((" " if start == 0 else "") + part + (" " if start + SLICE + 1 > len(text) else ""))
            size += len(part)
            if size >= SLICE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed trigram counts, one row per text. The middle character is always a letter."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for rows, parts in _slices(texts):
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        points = _letters()[points]
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths) - lengths
        middle = points != 32
        middle[starts] = False
        middle[starts + lengths - 1] = False
        at = np.flatnonzero(middle)
        hashed = points[at - 1] * np.uint32(0x9E3779B1) ^ points[at] * np.uint32(0x85EBCA77)
        hashed = (hashed ^ hashed >> np.uint32(13)) * np.uint32(0xC2B2AE3D) ^ points[at + 1] * np.uint32(0x27D4EB2F)
        hashed = (hashed ^ hashed >> np.uint32(15)) & np.uint32(DIMENSIONS - 1)
        first = rows[0]
        place = (np.repeat(np.array(rows) - first, lengths)[at] * DIMENSIONS) + hashed
        counted = np.bincount(place, minlength=(rows[-1] - first + 1) * DIMENSIONS)
        out[first : rows[-1] + 1] += counted.reshape(-1, DIMENSIONS)
    return out


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, turns: int = 15) -> np.ndarray:
    """Centroids of spherical k-means, started from vectors far from each other."""
    centroids = _normalised(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(turns):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = _normalised(centroids)
    return centroids


def _leeway(counts: np.ndarray) -> np.ndarray:
    """The part of the limit that holds for each text, by its number of letters."""
    return np.minimum(counts.sum(axis=1) / ENOUGH_LETTERS, 1)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    reject_below: float

    @classmethod
    def fit(cls, counts: np.ndarray, languages: np.ndarray) -> LanguageModel:
        if not len(counts):
            return cls([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), 0.0)
        idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 1
        vectors = _normalised(np.log1p(counts) * idf)
        names, centroids = [], []
        for name in sorted(set(languages)):
            found = _cluster(vectors[languages == name], CENTROIDS)
            names += [name] * len(found)
            centroids.append(found)
        centroids = np.vstack(centroids)
        nearest = (vectors @ centroids.T).max(axis=1)
        # Short texts count with their leeway, or they would set the limit for all.
        limit = REJECT_BELOW * float(np.quantile(nearest / _leeway(counts), 0.001))
        return cls(names, centroids.astype(np.float32), idf.astype(np.float32), limit)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it was rejected, for each text."""
        names, scores, limits = [], [], []
        for i in range(0, len(texts), 256):
            counts = trigram_counts(texts[i : i + 256])
            known = counts.any(axis=1) & bool(self.languages)
            cosines = _normalised(np.log1p(counts) * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1) if self.languages else np.zeros(len(counts), int)
            names += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            limits.append(self.reject_below * _leeway(counts))
            scores.append(np.where(known, np.clip(cosines.max(axis=1, initial=0), 0, 1), 0.0))
        scores = np.concatenate([np.zeros(0), *scores])
        rejected = (scores < np.concatenate([np.zeros(0), *limits])) | (np.array(names) == UNDETERMINED)
        return names, scores.astype(np.float64), rejected


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About `size` rows of each `label`, all if there are fewer, chosen by a hash of `key`."""
    counts = rows.groupBy(label).count().collect()
    parts = 1_000_000
    share = F.lit(None)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[label]), F.lit(min(parts, parts * size // r["count"] + 1))).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(parts)) < share)


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``, about `sample` of each language."""
    chosen = sample_per_class(labelled.filter("lang is not null and text is not null"), "lang", "doc_id", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i in range(0, len(texts), 256):
                counts = trigram_counts(texts[i : i + 256])
                vectors = [c.astype("<f4").tobytes() if c.any() else None for c in counts]
                yield pa.RecordBatch.from_arrays([batch.column("lang")[i : i + 256], pa.array(vectors, pa.binary())], ["lang", "counts"])

    rows = chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary").filter("counts is not null")
    rows = rows.toPandas().sort_values(["lang", "counts"])  # the fit doesn't depend on the order of tasks
    counts = np.frombuffer(b"".join(rows["counts"]), "<f4").reshape(-1, DIMENSIONS)
    return LanguageModel.fit(counts, rows["lang"].to_numpy(dtype=object))


def predict_languages(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct column of ``lang_pred``, ``score`` and ``rejected`` for the texts of `docs`."""
    held = docs.sparkSession.sparkContext.broadcast(model)  # one vector per centroid
    limit_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores, rejected = held.value.predict([t if isinstance(t, str) else None for t in batch])
            yield pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})
        pa.default_memory_pool().release_unused()  # the worker waits for other jobs' tasks

    return predict(text)


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo `divisor`: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def keep_identified(docs: DataFrame) -> DataFrame:
    """`docs` without those whose language can't be told, all columns unchanged."""
    model = fit_languages(docs.filter(id_remainder(3) != 1))
    rows = docs.select(F.struct("*").alias("row"), predict_languages(docs, model).alias("found"))
    return rows.filter("not found.rejected").select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_languages(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
