"""Text quality learned from preferences between documents (Bradley-Terry).

A document's score is a weighted sum of its features; the chance that one
document is preferred to another is the logistic function of the difference
of their scores.  The weights are fitted to pairs of a good and a bad
document, and a quantile of the training scores becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import pieces

LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
UPPER, DIGITS, SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\r\v\f"
STOPS = b".,;:?'\"()-"
# Score at and above which a document counts as good.
GOOD = 0.7


def measures(text: str | None) -> list[float]:
    """What a text looks like: its words, their repetition, signs, case and lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    signs = len(data.translate(None, LETTERS + DIGITS + SPACE + STOPS)) / size
    lines = data.split(b"\n")
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    return [np.log1p(len(words)), len(set(words)) / n, len(set(words)) / n ** 0.9, again, signs, share(UPPER),
            share(DIGITS), share(STOPS), share(b"|"), size / n, len(set(lines)) / len(lines), len(lines) / n]


N_MEASURES = len(measures(None))


@dataclass
class Judge:
    """A fitted model: bin edges per measure, a weight per bin, the threshold and the spread of scores."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    spread: float = 1.0

    def raw(self, seen: np.ndarray) -> np.ndarray:
        return self.weights[self.bins(seen)].sum(1)

    def bins(self, seen: np.ndarray) -> np.ndarray:
        """Index of each measure's bin among the weights."""
        k = self.edges.shape[1] + 1
        found = [np.searchsorted(edges, column, "right") + i * k for i, (edges, column) in enumerate(zip(self.edges, seen.T))]
        return np.stack(found, 1)

    def score(self, seen: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``GOOD`` at the threshold."""
        away = (self.raw(seen) - self.threshold) / self.spread + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(away, -30, 30)))


def fit(seen: np.ndarray, good: np.ndarray, bins: int = 16, rounds: int = 400, pairs: int = 4096, seed: int = 3) -> Judge:
    """Fit the weights to random (good, bad) pairs, then set the threshold at the best quantile of scores."""
    edges = np.quantile(seen, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if len(seen) else np.zeros((N_MEASURES, bins - 1))
    judge = Judge(edges, np.zeros(len(edges) * bins))
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        judge.threshold = -1.0 if len(better) or not len(seen) else 1.0
        return judge
    at, draw = judge.bins(seen), np.random.default_rng(seed)
    squares = np.full(judge.weights.shape, 1e-6)
    for _ in range(rounds):
        one, two = at[draw.choice(better, pairs)], at[draw.choice(worse, pairs)]
        surprise = 1 / (1 + np.exp(judge.weights[one].sum(1) - judge.weights[two].sum(1))) / pairs
        slope = (np.bincount(one.ravel(), np.repeat(surprise, one.shape[1]), len(squares))
                 - np.bincount(two.ravel(), np.repeat(surprise, two.shape[1]), len(squares)) - 1e-4 * judge.weights)
        squares += slope ** 2
        judge.weights += 0.3 * slope / np.sqrt(squares)
    raw = judge.raw(seen)
    order = np.argsort(raw)
    # right answers if all from place i on are called good
    right = np.cumsum(np.concatenate([[0], ~good[order]])) + np.cumsum(np.concatenate([[0], good[order][::-1]]))[::-1]
    cut = int(np.flatnonzero(right == right.max()).mean())
    judge.threshold = float(np.quantile(raw, min(1.0, max(0.0, (cut - 0.5) / max(1, len(raw) - 1)))))
    judge.spread = float(max(1e-6, raw.std() / 2))
    return judge


def measured(docs: DataFrame, *carry: str) -> DataFrame:
    """``doc_id``, the ``carry`` columns and ``measures`` of every whole text."""
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = pa.array([measures(text) for text in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], found], ["doc_id", *carry, "measures"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{schema}, measures array<double>")


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Judge:
    """Fit a judge to at most about ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); NULL labels don't count.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = most / max(most, known.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) / F.lit(2.0 ** 30)
    chosen = known.where(place < share).limit(2 * most)
    rows = measured(docs.join(F.broadcast(chosen), "doc_id"), "quality").select("quality", "measures").collect()
    return fit(np.array([row.measures for row in rows], float).reshape(len(rows), N_MEASURES), np.array([row.quality == 1 for row in rows], bool))


def judge_texts(docs: DataFrame, judge: Judge) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every whole text; NULL is judged as the empty text, repeated rows each."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            seen = np.array([measures(text) for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(seen))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))
