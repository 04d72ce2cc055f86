"""Periodic runs of words: passages that say the same few words four times or more in a row.

A run of period ``q`` equals itself moved on by ``q`` words over at least
three periods.  For lags from ``2**j`` to ``2**(j + 1)`` that overlap holds a
whole gram of ``3 * 2**j`` words, so the next occurrence of the gram at a run's
first word lies exactly one period on (a nearer one would make the period
shorter).  Pairs of next occurrences are therefore enough: at most one per word
and level, never all pairs of a frequent gram.  Each pair is extended along its
diagonal, unless an earlier extension at that lag has already covered it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import pieces
from starmart.llm.shingles import mixed, word_hashes

LEAST_WORDS, LEAST_PERIODS = 6, 4
_TEXT, _HALF = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start on."""
    most, at, step = min(len(a), len(b)), 0, 32
    while at < most:
        differs = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return most


def _pairs(grams: np.ndarray, alive: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next occurrences ``low`` to ``2 * low - 1`` words on, as positions and lags, and all positions whose gram repeats."""
    order = alive[np.argsort(grams[alive], kind="stable")]
    equal = grams[order[1:]] == grams[order[:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= equal
    repeated[:-1] |= equal
    lag = order[1:] - order[:-1]
    near = np.flatnonzero(equal & (lag >= low) & (lag < 2 * low))
    at, lag = order[near], lag[near]
    by_lag = np.lexsort((at, lag))
    at, lag = at[by_lag], lag[by_lag]
    # of neighbouring pairs on one diagonal the first is enough
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(lag) != 0) | (np.diff(at) != 1)
    return at[first], lag[first], np.sort(order[repeated])


def periodic_runs(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``text, start, length, period`` of all maximal runs in texts of ``sizes`` words, by text, start and period.

    A run has at least 6 words and 4 times its smallest period.
    """
    firsts = np.cumsum(sizes) - sizes
    # words of different texts never count as equal
    words = mixed(hashes + np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes) * _TEXT)
    longest, found = int(sizes.max(initial=0)), []
    grams = np.zeros(len(words), np.uint64)
    if len(words) > 2:
        grams[:-2] = mixed(mixed(words[:-2] * _HALF + words[1:-1]) * _HALF + words[2:])
    alive, low = np.arange(max(0, len(words) - 2)), 1
    while len(alive) > 1 and LEAST_PERIODS * low <= longest:
        at, lags, alive = _pairs(grams, alive, low)
        covered: dict[int, int] = {}
        for i, lag in zip(at.tolist(), lags.tolist()):
            if i >= covered.get(lag, 0):
                start = i - _same(words[:i][::-1], words[:i + lag][::-1])
                end = i + _same(words[i:], words[i + lag:])
                covered[lag] = end
                if end - start + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    found.append((start, end - start + lag, lag))
        # twice as long grams from two halves, where both still repeat
        half = 3 * low
        longer = np.zeros(len(words), np.uint64)
        repeats = np.zeros(len(words) + half, bool)
        repeats[alive] = True
        alive = alive[repeats[alive + half]]
        longer[alive] = mixed(grams[alive] * _HALF + grams[alive + half])
        grams, low = longer, 2 * low
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    return np.column_stack([text, runs[:, 0] - firsts[text], runs[:, 1:]])


def _without(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run (``start, length, period``) holds after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: each text's periodic runs, and the text with one period of each.

    ``runs`` holds ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start and period.  ``collapsed`` has one space between words.
    Words are runs of anything but ``[\\x20\\x09-\\x0D]``; case counts.  NULL and
    empty texts have no runs and an empty collapsed text.  There is one row for
    each row of ``docs``, repeated and NULL ids included; other columns are ignored.
    """
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=1_000_000):
            runs = periodic_runs(*word_hashes(batch.column(1), fold=False))
            cuts = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
            texts = []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                texts.append(b" ".join(_without(words, runs[cuts[i]:cuts[i + 1], 1:]) if cuts[i] < cuts[i + 1] else words))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUNS.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), fields), pa.array(texts, pa.binary())],
                ["doc_id", "runs", "collapsed"])

    found = kept.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
