"""Toxicity scores from a linear-chain conditional random field over words.

Labels say which documents are toxic, not which words. Learning goes from one to the other:

1. words, and the beginnings of words, that nearly only toxic documents hold form a lexicon.
   Copies of one document count once, so that its other words don't follow it in;
2. a word with such evidence in a toxic document is labelled toxic, every other word clean;
3. a conditional random field learns from these labels how far evidence counts and how toxic
   words follow each other;
4. a logistic curve maps what the field finds in a document to the document's label.

Forward-backward gives each word its probability of being toxic. Words without evidence all
look the same to the field, so a stretch of them is one power of the transition matrix, and
long documents cost little more than short ones. The offending words' offsets come with the
score.

The model is fitted on at most about ``SAMPLE_PER_LABEL`` documents of each label, chosen by a
hash of their ids; every document is scored, over its whole text.

Defined cases: a null or empty text has no offending word and gets the score of a text without
any; equal texts get equal scores; without labels of both kinds every score is 0. Repeated
label rows count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, read_table
from tabulo.llm.language_id import id_remainder, sample_per_class

SAMPLE_PER_LABEL = 2000
TOXIC_FROM = 0.3
WORD = re.compile(r"[^\W\d_]+")
# Lengths of word beginnings looked at beside the whole word; many languages inflect the end.
STEMS = (4, 5, 6, 7, 8)
# A feature needs so much higher odds in toxic documents, and so much support: the log likelihood
# ratio against chance, which about one in a million features reaches by luck.
MIN_LOG_ODDS = 3.0
MIN_SUPPORT = 14.0
MAX_LEXICON = 50_000
# Evidence is read in steps of log odds.
STEPS = 4
# Words a Python worker remembers.
MEMORY = 500_000
# Words in the sequences the field learns from, and how many different sequences.
WINDOW = 64
MAX_WINDOWS = 4000


def _features(word: Column) -> Column:
    stems = [F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEMS]
    return F.array_compact(F.array(word, *stems))


def lexicon(docs: DataFrame) -> dict[str, int]:
    """Evidence of words and word beginnings, from `docs` with ``doc_id``, ``text``, ``toxic``."""
    word = F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word")
    words = docs.select("doc_id", "toxic", word)
    # Copies of a document mostly share their words' smallest hashes; other documents rarely share all.
    smallest = [F.min(F.xxhash64("word", F.lit(i))) for i in range(4)]
    families = words.groupBy("doc_id", "toxic").agg(F.xxhash64(*smallest).alias("family"))
    features = words.select("doc_id", F.explode(_features(F.col("word"))).alias("feature")).distinct()
    counted = features.join(families, "doc_id").groupBy("feature", "toxic").agg(F.countDistinct("family").alias("n"))
    counts = counted.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("n"))), F.lit(0)).alias(name) for t, name in ((1, "toxic"), (0, "clean"))]
    )
    totals = {r["toxic"]: r["n"] for r in families.groupBy("toxic").agg(F.countDistinct("family").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    base = totals[1] / (totals[0] + totals[1])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    support = F.col("toxic") * F.log(share / base)
    support += F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    found = counts.filter("toxic > 0").filter(support >= MIN_SUPPORT).select("feature", odds.alias("odds"))
    found = found.filter(F.col("odds") >= MIN_LOG_ODDS).orderBy(F.desc("odds"), "feature").limit(MAX_LEXICON).collect()
    return {r["feature"]: min(STEPS, 1 + int(r["odds"] - MIN_LOG_ODDS)) for r in found}


@dataclass
class WordField:
    """A two-state conditional random field (clean 0, toxic 1) over words with evidence 0 to STEPS.

    ``emission[e]`` is the log weight of toxic against clean for evidence e, and ``transition``
    the log weights between neighbours. Before the first word both states are alike."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(cls, evidence: np.ndarray, toxic: np.ndarray, times: np.ndarray, turns: int = 100) -> WordField:
        """Maximum likelihood, slightly damped, on rows of WINDOW words with their states, each row
        found so many `times`."""
        weights = np.zeros(STEPS + 5)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        times = times / times.sum()
        states = np.stack([1 - toxic, toxic], axis=2)
        pairs = np.einsum("r,rti,rtj->ij", times, states[:, :-1], states[:, 1:]) + 0.5 * times @ states[:, 0]
        seen = _statistics(evidence, states, pairs, times)
        for turn in range(1, turns + 1):
            found = cls(weights[: STEPS + 1], weights[STEPS + 1 :].reshape(2, 2))
            slope = seen - _statistics(evidence, *found._expected(evidence, times), times) - 1e-4 * weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights = weights + 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        return cls(weights[: STEPS + 1], weights[STEPS + 1 :].reshape(2, 2))

    def _expected(self, evidence: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities of every word, and summed probabilities of neighbouring states."""
        rows, length = evidence.shape
        step = np.exp(self.transition)
        own = np.stack([np.ones_like(evidence, float), np.exp(self.emission)[evidence]], axis=2)
        forward, back = np.ones((length + 1, rows, 2)), np.ones((length + 1, rows, 2))
        for t in range(length):
            at = forward[t] @ step * own[:, t]
            forward[t + 1] = at / at.sum(axis=1, keepdims=True)
        for t in range(length - 1, -1, -1):
            at = (own[:, t] * back[t + 1]) @ step.T
            back[t] = at / at.sum(axis=1, keepdims=True)
        states = forward[1:] * back[1:]
        states /= states.sum(axis=2, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(length):
            both = forward[t][:, :, None] * step * (own[:, t] * back[t + 1])[:, None, :]
            pairs += np.tensordot(times, both / both.sum(axis=(1, 2), keepdims=True), 1)
        return states.transpose(1, 0, 2), pairs

    def marginals(self, evidence: np.ndarray, places: np.ndarray, total: int) -> np.ndarray:
        """Toxic probabilities of the words at `places` among `total`, the others having none of
        the evidence."""
        step = np.exp(self.transition)
        values, left = np.linalg.eig(step * [1.0, np.exp(self.emission[0])])
        right, values = np.linalg.inv(left), values / values.max()
        gaps = np.diff(np.concatenate([[-1], places, [total]])) - 1
        across = [(left * values**gap) @ right for gap in gaps.tolist()]
        own = np.stack([np.ones(len(places)), np.exp(self.emission)[evidence]], axis=1)
        out, at = np.empty((len(places), 2)), np.ones(2)
        for i in range(len(places)):
            at = at @ across[i] @ step * own[i]
            out[i] = at = at / at.sum()
        at = across[-1] @ np.ones(2)
        for i in range(len(places) - 1, -1, -1):
            out[i] *= at
            at = across[i] @ (step @ (own[i] * at))
            at = at / at.sum()
        return out[:, 1] / out.sum(axis=1)


def _statistics(evidence: np.ndarray, states: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What the field's weights multiply: toxic words by evidence, and neighbouring states. The
    states before the first words count half each."""
    toxic = (states[:, :, 1] * times[:, None]).ravel()
    return np.concatenate([np.bincount(evidence.ravel(), toxic, STEPS + 1), pairs.ravel()])


@dataclass
class ToxicityModel:
    lexicon: dict[str, int]
    words: WordField | None = None
    curve: np.ndarray = field(default_factory=lambda: np.array([-np.inf, 0.0, 0.0]))
    known: dict[str, int] = field(default_factory=dict)

    def evidence(self, words: list[str]) -> np.ndarray:
        """Evidence of each word: the most that it or one of its beginnings has."""
        if len(self.known) > MEMORY:
            self.known.clear()
        for word in set(words).difference(self.known):
            keys = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
            self.known[word] = max(self.lexicon.get(k, 0) for k in keys)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def tag(self, text: str | None) -> tuple[np.ndarray, list[list[int]]]:
        """Toxic probabilities of the words with evidence, and where they start and end."""
        text = (text or "").lower()
        words = WORD.findall(text)
        evidence = self.evidence(words)
        places = np.flatnonzero(evidence)
        if not len(places):
            return np.zeros(0), []
        spans = [m.span() for m in WORD.finditer(text)]
        return self.words.marginals(evidence[places], places, len(words)), [[*spans[i]] for i in places]

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.curve @ _summary(marginals)))))


def _summary(marginals: np.ndarray) -> np.ndarray:
    """What a document's label depends on: the likeliest toxic word, and how many there are."""
    return np.array([1.0, marginals.max(initial=0), np.log1p(marginals.sum())])


def _fit_curve(summaries: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Damped logistic regression by Newton's method."""
    curve, damping = np.zeros(3), np.diag([1e-6, 1e-2, 1e-2]) * weight.sum() / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(summaries @ curve, -30, 30)))
        slope = summaries.T @ (weight * (toxic - p)) - damping @ curve
        bend = (summaries * (weight * p * (1 - p))[:, None]).T @ summaries + damping + 1e-9 * np.eye(3)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from `docs` (``doc_id``, ``text``) and their `labels` (``doc_id``, ``toxic`` 0 or 1),
    about `sample` documents of each label."""
    labels = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = sample_per_class(labels, "toxic", "doc_id", sample)
    # At most about `sample` ids of each label are sent to the executors.
    learned = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    model = ToxicityModel(lexicon(learned))
    if not model.lexicon:
        return model

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = model.evidence(WORD.findall((text or "").lower())).astype(np.uint8)
                whole = found[: len(found) // WINDOW * WINDOW].reshape(-1, WINDOW)
                rows += [(w.tobytes(), toxic) for w in whole]
            yield pd.DataFrame(rows, columns=["evidence", "toxic"])

    cut = learned.select("text", "toxic").mapInPandas(windows, "evidence binary, toxic int")
    # Windows without evidence are all alike, so they are counted instead of listed.
    cut = cut.groupBy("evidence", "toxic").count().orderBy(F.xxhash64("evidence"), "toxic").limit(MAX_WINDOWS).toPandas()
    if len(cut):
        evidence = np.frombuffer(b"".join(cut["evidence"]), np.uint8).reshape(-1, WINDOW).astype(np.int64)
        toxic = (evidence > 0) & (cut["toxic"].to_numpy()[:, None] == 1)
        model.words = WordField.fit(evidence, toxic.astype(float), cut["count"].to_numpy(dtype=float))
    else:
        model.words = WordField(np.arange(STEPS + 1) - 0.5, np.zeros((2, 2)))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([_summary(model.tag(text)[0]) for text in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"toxic": batch["toxic"], "most": found[:, 1], "many": found[:, 2]})

    found = learned.select("text", "toxic").mapInPandas(summaries, "toxic int, most double, many double").toPandas()
    toxic = found["toxic"].to_numpy()
    weight = np.where(toxic == 1, totals[1] / max(1, (toxic == 1).sum()), totals[0] / max(1, (toxic == 0).sum()))
    summed = np.column_stack([np.ones(len(found)), found["most"], found["many"]])
    model.curve = _fit_curve(summed, toxic, weight / weight.sum() * len(weight))
    model.known = {}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: ``doc_id``, ``score``, ``predicted`` (1 from TOXIC_FROM) and ``offending``, the
    start and end of each word that is likelier toxic than not."""
    held = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_LEXICON short entries

    @F.pandas_udf("score double, offending array<array<int>>")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = held.value
        for batch in texts:
            tagged = [model.tag(t if isinstance(t, str) else None) for t in batch]
            offending = [[s for s, p in zip(spans, found) if p > 0.5] for found, spans in tagged]
            yield pd.DataFrame({"score": [model.score(found) for found, _ in tagged], "offending": offending})

    rows = docs.select("doc_id", scored("text").alias("found"))
    predicted = (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted")
    return rows.select("doc_id", "found.score", predicted, "found.offending")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(id_remainder(4) != 2)
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "offending")
