"""Toxic passages and a toxicity score, from the words of labelled documents.

Each word gets the log-odds of standing in a toxic rather than a harmless document, under a Dirichlet
prior that follows the word's share in both together. A word counts once for each document. Words without clear evidence share a small
negative score. A scan in linear time finds every maximal segment of words with a positive sum. How
high such sums get by chance in harmless text follows an extreme-value law; a document's evidence is
what its segments exceed it by. A logistic curve turns the evidence into a probability.

NULL and empty texts have no words, so they get the score of a text without evidence. Repeated keys
stay repeated. Without labels of both kinds, every document gets the share of toxic labels (0 if there
are no labels).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.row_columns import with_computed
from dqimpact.llm.worker_memory import releasing

MAX_TRAINING_DOCS = 100_000
MAX_TERMS = 50_000
MIN_Z = 3.0
MIN_ODDS = 1.0
PRIOR_WORDS = 1_000.0
LEAST_PRIOR = 0.5
WORDS_AT_ONCE = 100_000  # distinct words that a task counts before it hands them on
PASSAGE_SHARE = 0.1  # share of marked words expected in a toxic passage

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Word scores (at most ``MAX_TERMS``) and the calibration of segment sums."""

    scores: dict[str, float] = field(default_factory=dict)
    neutral: float = math.log(1 - PASSAGE_SHARE)
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = -50.0
    slope: float = 0.0

    def evidence(self, n_words: int, sums: list[float]) -> float:
        """Natural log by which the segments exceed chance, summed over the significant ones."""
        chance = math.log(max(self.rate * n_words, 1e-9))
        return sum(max(0.0, self.decay * s - chance) for s in sums)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.intercept + self.slope * evidence))))


def maximal_segments(hits: list[tuple[int, float]], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a word sequence as (first word, last word, sum).

    ``hits`` are the words with a positive score, in order; every other word scores ``neutral``. Each
    hit either starts a segment or joins earlier ones when that raises the sum, so each is looked
    at a bounded number of times on average.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for at, score in hits:
        total += neutral * (at - last - 1)
        first, before, after = at, total, total + score
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k -= 1
            elif found[k][3] >= after:
                break
            else:
                first, before = found[k][0], found[k][2]
                del found[k:]
                k -= 1
        found.append((first, at, before, after))
        total, last = after, at
    return [(a, b, after - before) for a, b, before, after in found]


def _hits(text: str, scores: dict[str, float]) -> tuple[int, list[tuple[int, float]]]:
    found = [*map(scores.get, _WORD.findall(text.lower()))]
    if found.count(None) == len(found):
        return len(found), []
    return len(found), [(n, s) for n, s in enumerate(found) if s]


def _word_counts(training: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}

        def taken() -> pd.DataFrame:
            words = [*(counts[0].keys() | counts[1].keys())]
            out = pd.DataFrame({"word": words, **{f"n{k}": [c[w] for w in words] for k, c in counts.items()}})
            for c in counts.values():
                c.clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch["_text"], batch["toxic"]):
                counts[toxic].update(set(_WORD.findall(text.lower())))
                if len(counts[0]) + len(counts[1]) >= WORDS_AT_ONCE:
                    yield taken()
        if counts[0] or counts[1]:  # there are none in empty texts
            yield taken()

    parts = training.mapInPandas(releasing(run), "word string, n0 bigint, n1 bigint")
    return parts.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _word_scores(training: DataFrame, max_terms: int) -> tuple[dict[str, float], np.ndarray]:
    """Scores of the words that mark toxic text, and each one's share among harmless words."""
    counts = _word_counts(training).persist()
    try:
        n0, n1 = counts.agg(F.sum("n0"), F.sum("n1")).first()
        if not n0 or not n1:
            return {}, np.zeros(0)
        prior = LEAST_PRIOR + PRIOR_WORDS * (F.col("n0") + F.col("n1")) / (n0 + n1)
        a, b = F.col("n1") + prior, F.col("n0") + prior
        odds = F.log(a / (n1 + PRIOR_WORDS)) - F.log(b / (n0 + PRIOR_WORDS))
        rows = (
            counts.select("word", "n0", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
            .where((F.col("z") >= MIN_Z) & (F.col("odds") >= MIN_ODDS))
            .orderBy(F.desc("z"), "word")
            .limit(max_terms)
            .collect()
        )
    finally:
        counts.unpersist()
    return {r["word"]: r["odds"] for r in rows}, np.array([r["n0"] for r in rows]) / n0


def _chance_law(scores: np.ndarray, shares: np.ndarray) -> tuple[float, float]:
    """The neutral score and the decay of segment sums in harmless text.

    The neutral score keeps the mean over harmless words below 0. The decay is the positive x at which
    E[exp(x * score)] over these words is 1, found by bisection.
    """
    neutral = min(math.log(1 - PASSAGE_SHARE), -2 * float(scores @ shares))
    shares = np.maximum(shares, 1e-9 / len(shares))
    rest = max(1 - shares.sum(), 0.0)

    def excess(x: float) -> float:
        return float(shares @ np.exp(np.minimum(x * scores, 700))) + rest * math.exp(x * neutral) - 1

    low, high = 0.0, 1.0
    while excess(high) < 0:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return neutral, high


def _fit_curve(groups: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Logistic curve through (evidence, toxic documents, documents), with weak priors."""
    x, k, n = (np.array(v, float) for v in zip(*groups))
    base, slope = math.log((k.sum() + 0.5) / (n.sum() - k.sum() + 0.5)), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(base + slope * x, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([(k - n * p).sum(), ((k - n * p) * x).sum() - 0.01 * slope])
        second = np.array([[w.sum() + 1e-6, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.clip(np.linalg.solve(second, gradient), -2, 2)
        base, slope = base + step[0], max(0.0, slope + step[1])
        if abs(step).max() < 1e-6:
            break
    return base, slope


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn from ``labels`` (``key`` and ``toxic``, 0 or 1).

    At most about ``max_docs`` labelled documents are used, chosen by a hash of the key, and
    equal texts with equal labels count once. So what the driver and the
    tasks hold of the labels and the model is bounded.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    n_labels = usable.count()
    if n_labels > max_docs:
        usable = usable.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1e6 * max_docs / n_labels))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
    one_of_each = (
        rows.join(F.broadcast(usable), key)
        .groupBy(F.xxhash64("_text"), "toxic")
        .agg(F.min(key).alias(key))
        .select(key, "toxic")
    )
    training = rows.join(F.broadcast(one_of_each), key)
    scores, shares = _word_scores(training, max_terms)
    model = ToxicityModel()
    if not scores:
        n, toxic = usable.agg(F.count("*"), F.sum("toxic")).first()
        model.intercept = math.log((toxic + 1e-9) / (n - toxic + 1e-9)) if n else -50.0
        return model
    model.scores = scores
    model.neutral, model.decay = _chance_law(np.array([*scores.values()]), shares)
    floor = min(scores.values())

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value, toxic in zip(batch["_text"], batch["toxic"]):
                n_words, hits = _hits(value, model.scores)
                sums = [s for *_, s in maximal_segments(hits, model.neutral)]
                rows.append((toxic, n_words, sums))
            yield pd.DataFrame(rows, columns=["toxic", "n_words", "sums"])

    scanned = training.mapInPandas(releasing(segments), "toxic int, n_words bigint, sums array<double>").persist()
    try:
        # segments above the smallest word score come as a Poisson process along harmless text
        n_words, n_segments = scanned.where("toxic = 0").agg(F.sum("n_words"), F.sum(F.size("sums"))).first()
        model.rate = max(n_segments or 0, 0.5) / max(n_words or 0, 1) * math.exp(min(50.0, model.decay * floor))
        chance = F.log(F.greatest(F.lit(model.rate) * F.col("n_words"), F.lit(1e-9)))
        above = F.transform("sums", lambda s: F.greatest(F.lit(0.0), model.decay * s - chance))
        evidence = F.aggregate(above, F.lit(0.0), lambda a, v: a + v)
        groups = (
            scanned.groupBy(F.round(F.least(evidence, F.lit(100.0)), 1).alias("evidence"))
            .agg(F.sum("toxic"), F.count("*"))
            .collect()
        )
    finally:
        scanned.unpersist()
    model.intercept, model.slope = _fit_curve([tuple(g) for g in groups])
    return model


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``passages``: first and last word and sum of each segment."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, passages = [], []
            for value in batch["_text"]:
                n_words, hits = _hits(value, model.scores)
                found = maximal_segments(hits, model.neutral)
                least = math.log(max(model.rate * n_words, 1e-9)) / model.decay
                scores.append(model.probability(min(100.0, model.evidence(n_words, [s for *_, s in found]))))
                passages.append([dict(first_word=a, last_word=b, sum=s) for a, b, s in found if s > least])
            yield pd.DataFrame({key: batch[key], "score": scores, "passages": passages})

    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(
        run,
        f"`{key}` {kind}, score double, "
        "passages array<struct<first_word: bigint, last_word: bigint, sum: double>>",
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""

    def compute(texts: list) -> list[list]:
        scores = []
        for value in texts:
            n_words, hits = _hits(value or "", model.scores)
            sums = [s for *_, s in maximal_segments(hits, model.neutral)]
            scores.append(model.probability(min(100.0, model.evidence(n_words, sums))))
        return [scores]

    scored = with_computed(docs, [text], compute, {"_toxicity": "double"})
    return scored.where(F.col("_toxicity") < limit).drop("_toxicity")
