"""Quality classifier: logistic regression on hashed word n-grams, trained online.

A text becomes a sparse vector over 2**18 slots: the share of its words, and of its pairs of
adjacent words, that hash to each slot. The weights are learned with follow-the-regularised-
leader (FTRL-proximal) updates, which keep rare n-grams at exactly zero; a score is the
logistic of one sparse dot product.

Training is spread over a fixed number of learners. Each passes over its own share of the
labelled texts, and the weights of all learners are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 18
#: What the values of a text's vector add up to.
SCALE = 20.0
#: Words with their case, and runs of other printable characters.
WORD = re.compile(r"\w+|[^\w\s]+")
#: Words whose hash a task remembers; bounds its memory.
REMEMBERED = 500_000


@dataclass(frozen=True)
class Training:
    """``max_rows``: labelled texts used at most, chosen by a hash of their id. ``learners``:
    tasks that train side by side. The rest are the rates and penalties of the updates."""

    max_rows: int = 8_000
    learners: int = 4
    passes: int = 4
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.02


class Features:
    """Turns a text into the hash slots of its words, its pairs of adjacent words and a marker for
    each word that repeats the one before."""

    def __init__(self) -> None:
        self._hash: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words, known = WORD.findall(text or ""), self._hash
        if not words:
            return np.zeros(1, np.int64)  # slot 0 stands for "no words"
        if len(known) > REMEMBERED:
            known.clear()
        try:
            one = np.array([known[w] for w in words], np.uint64)
        except KeyError:
            for w in set(words).difference(known):
                known[w] = xxhash.xxh64_intdigest(w)
            one = np.array([known[w] for w in words], np.uint64)
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) >> np.uint64(13)
        again = one[1:][one[1:] == one[:-1]] * np.uint64(0) + np.uint64(1)
        return (np.concatenate([one, two, again]) & np.uint64(SLOTS - 1)).astype(np.int64)


@lru_cache(maxsize=1)
def _features() -> Features:
    """One per Python worker, so that later tasks profit from the words already hashed."""
    return Features()


def vector(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots with their values: ``SCALE`` times their share of the text's n-grams."""
    at, n = np.unique(slots, return_counts=True)
    return at, n * (SCALE / len(slots))


def ftrl(examples: list[tuple[np.ndarray, np.ndarray, float]], p: Training) -> np.ndarray:
    """Weights after ``p.passes`` passes of FTRL-proximal updates over (slots, values, label)."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= p.l1, 0.0,
                        (np.sign(z[at]) * p.l1 - z[at]) / ((p.beta + np.sqrt(n[at])) / p.alpha + p.l2))

    order = np.random.default_rng(0)
    for _ in range(p.passes):
        for k in order.permutation(len(examples)):
            at, x, label = examples[k]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / p.alpha * w
            n[at] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, params: Training = Training()) -> np.ndarray:
    """Weights learned from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``,
    ``label``: 0 or 1) marks; null labels are left out. Without any labelled text all weights are
    zero, so every score is 0.5."""
    rank = F.xxhash64(F.col("doc_id").cast("string"), F.lit("train"))
    chosen = (labels.where("label is not null").select("doc_id", "label", rank.alias("rank"))
              .orderBy("rank", "doc_id", "label").limit(params.max_rows))
    # Bounded by max_rows, so only the chosen texts ever move.
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        features, rows = _features(), rows.sort_values(["rank", "doc_id", "label"])
        w = ftrl([(*vector(features(t)), float(y)) for t, y in zip(rows["text"], rows["label"])], params)
        used = np.flatnonzero(w)
        return pd.DataFrame({"rows": [len(rows)], "slots": [used], "weights": [w[used]]})

    total, rows = np.zeros(SLOTS), 0
    learned = (chosen.withColumn("learner", F.pmod("rank", F.lit(params.learners)))
               .groupBy("learner").applyInPandas(learn, "rows long, slots array<long>, weights array<double>"))
    for r in learned.collect():  # one sparse vector per learner
        total[r["slots"]] += np.asarray(r["weights"]) * r["rows"]
        rows += r["rows"]
    return total / max(rows, 1)


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from a text to its score (0 to 1); a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))  # SLOTS numbers

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, w = _features(), shared.value
        for texts in batches:
            # The mean weight of the n-grams is, up to SCALE, the dot product with the text's vector.
            sums = SCALE * np.array([w[at].mean() for at in map(features, texts)], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for measuring: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
