"""Language of texts by a linear-chain conditional random field over their words.

Each word's affixes, character trigrams and (for known words) the word itself
vote for languages; learned transitions say how likely a text switches between
two words.  Forward-backward gives every word its language probabilities, and
a text gets the language with the largest mean over its words with letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import pieces

UNDETERMINED = "und"
FEATURE_BITS = 17
FEATURES = 2 ** FEATURE_BITS
# Words whose scores a worker remembers before it starts afresh; words in a chain.
REMEMBERED = 200_000
CHAIN = 128


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words, one word after the other, and how many each has.

    A word has its trigrams with ``<`` and ``>`` around it (its short affixes
    among them), a longer prefix and suffix, and itself as a lexicon entry.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.int64)
    near = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
    word = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(word[:-2] == word[2:])
    first = ends - sizes
    prefix = near[first] << 8 | text[np.minimum(first + 3, ends - 1)] | 1 << 32
    suffix = near[ends - 3] << 8 | text[np.maximum(ends - 4, first)] | 2 << 32
    lexicon = np.fromiter(map(crc32, words), np.int64, len(words)) | 3 << 32
    every = np.arange(len(words))
    owner = np.concatenate([word[inside], every, every, every])
    codes = np.concatenate([near[inside], prefix, suffix, lexicon]).astype(np.uint64)
    codes = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
    return codes.astype(np.int64)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


SIGNS = b".,;:!?\"()[]{}|$%&*#"


@dataclass
class Field:
    """A trained model: languages, feature weights and log transition weights."""

    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8, without signs."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, SIGNS).split()


def has_letter(word: bytes) -> bool:
    return word.isalpha() or any(map(str.isalpha, word.decode("utf-8", "surrogatepass")))


def votes(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """What each word's features say for each language, evened out for its length; (words, languages)."""
    flat, sizes = features(words)
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(weights[flat], starts, axis=0) / np.sqrt(sizes)[:, None]


def marginals(scores: np.ndarray, lengths: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of words, the longest chain first.

    ``scores`` is (steps, chains, languages).  Returns every word's
    probabilities (rubbish beyond a chain's end) and the expected transitions
    summed over all chains.
    """
    steps, _, k = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(switch).astype(local.dtype)
    alive = np.searchsorted(-lengths, -np.arange(steps))  # chains longer than t
    found = local / local.sum(2, keepdims=True)  # forward first, then times backward
    for t in range(1, steps):
        n = alive[t]
        now = (found[t - 1, :n] @ move) * local[t, :n]
        found[t, :n] = now / now.sum(1, keepdims=True)
    back, moves = np.ones(scores.shape[1:], local.dtype), np.zeros((k, k), local.dtype)
    for t in range(steps - 2, -1, -1):
        n = alive[t + 1]
        onward = back[:n] * local[t + 1, :n]
        behind = onward @ move.T
        norm = (found[t, :n] * behind).sum(1, keepdims=True)
        moves += move * ((found[t, :n] / norm).T @ onward)
        found[t, :n] *= behind / norm
        back[:n] = behind / behind.sum(1, keepdims=True)
    return found, moves


def train(samples: list[tuple[str, str]], steps: int = 150, length: int = 48, chains: int = 192, seed: int = 5) -> Field:
    """Fit the field on ``(text, language)`` samples by stochastic gradient ascent.

    Each training chain strings passages of several languages together, so
    that transitions are learned from switching text.
    """
    languages = sorted({language for _, language in samples})
    k, draw = len(languages), np.random.default_rng(seed)
    known: dict[bytes, int] = {}
    by_language: list[list[int]] = [[] for _ in languages]
    for text, language in samples:
        by_language[languages.index(language)] += [known.setdefault(w, len(known)) for w in words_of(text) if has_letter(w)]
    streams = [np.array(one or [0]) for one in by_language]
    weights, switch = np.zeros((FEATURES, k), np.float32), np.zeros((k, k), np.float32)
    if not known or k < 2:
        return Field(languages, weights, switch)
    flat, sizes = features(list(known))
    starts = np.cumsum(sizes) - sizes
    weight_sum, switch_sum = np.full_like(weights, 1e-6), np.full_like(switch, 1e-6)
    for _ in range(steps):
        labels = np.empty((length, chains), np.int64)
        words = np.empty((length, chains), np.int64)
        for c in range(chains):
            t = 0
            while t < length:
                language, run = draw.integers(k), min(length - t, int(draw.integers(5, 40)))
                stream = streams[language]
                at = draw.integers(max(1, len(stream) - run))
                run = min(run, len(stream))
                words[t:t + run, c], labels[t:t + run, c] = stream[at:at + run], language
                t += run
        these = words.ravel()
        n = sizes[these]
        picked = np.repeat(starts[these] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        picked = flat[picked]
        scale = 1 / np.sqrt(n)
        scores = np.add.reduceat(weights[picked], np.cumsum(n) - n, axis=0) * scale[:, None]
        got, moves = marginals(scores.reshape(length, chains, k).astype(np.float32), np.full(chains, length), switch)
        error = (np.eye(k, dtype=np.float32)[labels] - got).reshape(-1, k) * scale[:, None].astype(np.float32)
        spread = np.repeat(error, n, axis=0)
        slope = np.stack([np.bincount(picked, spread[:, j], FEATURES) for j in range(k)], 1)
        weight_sum += slope ** 2
        weights += (0.5 * slope / np.sqrt(weight_sum)).astype(np.float32)
        true = np.zeros((k, k))
        np.add.at(true, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        switch_sum += (true - moves) ** 2
        switch += (0.3 * (true - moves) / np.sqrt(switch_sum)).astype(np.float32)
    return Field(languages, weights, switch)


class Reader:
    """Predicts texts with a trained field; remembers the words it has met."""

    def __init__(self, field: Field):
        self.field, self.place = field, {}
        self.scores = np.zeros((0, len(field.languages)), np.float32)
        self.letters = np.zeros(0, bool)

    def _places(self, words: list[bytes]) -> np.ndarray:
        if new := [w for w in dict.fromkeys(words) if w not in self.place]:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            # room grows by halves, so that adding words stays cheap
            if len(self.place) > len(self.scores):
                more = len(self.place) + len(self.place) // 2 - len(self.scores)
                self.scores = np.concatenate([self.scores, np.zeros((more, self.scores.shape[1]), np.float32)])
                self.letters = np.concatenate([self.letters, np.zeros(more, bool)])
            letters = np.fromiter(map(has_letter, new), bool, len(new))
            scores = votes(new, self.field.weights)
            scores[~letters] = 0  # numbers and signs say nothing
            at = slice(len(self.place) - len(new), len(self.place))
            self.scores[at], self.letters[at] = scores, letters
        return np.fromiter(map(self.place.__getitem__, words), np.int32, len(words))

    def read(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if len(self.place) > REMEMBERED:
            self.__init__(self.field)
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.field.languages:
            return out
        words = [words_of(text) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = self._places(list(chain.from_iterable(words)))
        counted = self.letters[flat]
        if not counted.any():
            return out
        # texts are cut into chains of up to CHAIN words, ordered by length
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chains = -(-sizes // CHAIN)
        link = np.repeat(np.cumsum(chains) - chains, sizes) + place // CHAIN
        lengths = np.bincount(link)
        order = np.argsort(-lengths, kind="stable")
        column = np.argsort(order)[link]
        scores = np.zeros((int(lengths.max()), len(lengths), len(self.field.languages)), np.float32)
        scores[place % CHAIN, column] = self.scores[flat]
        got, _ = marginals(scores, lengths[order], self.field.switch)
        got = got[place % CHAIN, column] * counted[:, None]
        text = np.repeat(np.arange(len(texts)), sizes)
        total = np.stack([np.bincount(text, one, len(texts)) for one in got.T], 1)
        for i in np.flatnonzero(np.bincount(text, counted, len(texts))):
            best = int(total[i].argmax())
            out[i] = (self.field.languages[best], float(min(1.0, total[i, best] / total[i].sum())))
        return out


def labelled_sample(docs: DataFrame, language: Column, most: int) -> list[tuple[str, str]]:
    """About ``most`` whole texts with a known language, as many of each, picked by a hash of the text.

    Copies of a text count once, so that they do not crowd out others.
    """
    known = (docs.select("text", language.alias("language")).where("language is not null and text is not null")
             .withColumn("hash", F.xxhash64("text")))
    counts = {row["language"]: row["count"] for row in known.groupBy("language").agg(F.count_distinct("hash").alias("count")).collect()}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("language") == name, F.lit(most / len(counts) / count)).otherwise(share)
    place = F.pmod("hash", F.lit(2 ** 30)) / F.lit(2.0 ** 30)
    picked = known.where(place < share).groupBy("language", "hash").agg(F.first("text").alias("text"))
    return [(row.text, row.language) for row in picked.limit(2 * most).collect()]


def identify(docs: DataFrame, field: Field, *carry: str) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text, and the ``carry`` columns as they were.

    NULL texts and texts without a letter get ``und`` and score 0.  Repeated
    rows are read each; other columns are ignored; ties go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("_read"), *carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in pieces(batches, most=1_000_000):
            found = reader.read(batch.column(1).to_pylist())
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *new, *batch.columns[2:]], ["doc_id", "lang_pred", "score", *carry])

    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[2:])
    return kept.mapInArrow(run, f"doc_id long, lang_pred string, score double{types}")
