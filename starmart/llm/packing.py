"""Packing token pieces into as few training sequences as can be.

Pieces of one length are alike, so the plan is made from the number of pieces
of each length: a table as long as a sequence at most, whatever the corpus.
Long pieces are sorted and cut into groups of equal number, and each length is
rounded up to its group's largest.  For these few sizes a linear programme
finds the best mix of configurations.  Real pieces then take their groups'
places, and all others fill the room that is left, each where it fits best.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starmart.functions.joins import broadcast_if_small
from starmart.llm.batches import pieces as cut_batches
from starmart.session import checkpoint_root

# Pieces above this share of a sequence are long; groups that they are cut into.
LONG_SHARE, GROUPS = 1 / 8, 96
# Pieces of one length are numbered in slots of about this many.
SLOT_ROWS = 10_000
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 500_000
# How the vocabulary marks the last token of a word.
WORD_END = "</w>"


class Encoder:
    """Token ids of many texts by a tokenizer that ignores case and never joins what white space parts.

    Each distinct word is encoded once.  As a broadcast value it keeps its
    words from task to task of a worker.
    """

    def __init__(self, model: str):
        self.model, self.tokenizer = model, None
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(self.model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _told(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words.  Letters alone end in one last token, so that many such words can be encoded as one text."""
        texts = [word.decode("utf-8", "replace") for word in words]
        plain = [i for i, text in enumerate(texts) if text.isalpha()]
        parts: list[np.ndarray | None] = [None] * len(texts)
        lines = [plain[at:at + 200] for at in range(0, len(plain), 200)]
        for line, ids in zip(lines, self._told([" ".join(texts[i] for i in line) for line in lines])):
            cuts = np.flatnonzero(self.last[ids]) + 1
            if len(cuts) == len(line):
                for i, start, end in zip(line, [0, *cuts[:-1].tolist()], cuts.tolist()):
                    parts[i] = ids[start:end]
        rest = [i for i, part in enumerate(parts) if part is None]
        for i, ids in zip(rest, self._told([texts[i] for i in rest])):
            parts[i] = ids
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = np.concatenate([self.ids, *parts])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(part) for part in parts])])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.tokenizer:
            self._start()
        if len(self.place) > REMEMBERED:
            self.forget()
        # a sign between a letter and white space is a word of its own for the tokenizer, too
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(
            pc.ascii_lower(texts), pattern=r"([a-z0-9])([.,;:!?])([ \t\n\v\f\r])", replacement=r"\1 \2\3"))
        flat = split.flatten().dictionary_encode()
        words = flat.dictionary.cast(pa.binary()).to_pylist()
        if new := [word for word in words if word not in self.place]:
            self._learn(new)
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))[flat.indices.to_numpy()]
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
        return np.split(ids, upto[np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())][:-1])


def read_model(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON."""
    return spark.read.text(path, wholetext=True).first().value


def token_pieces(docs: DataFrame, model: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text's token ids and ``end``, cut only where more than ``capacity``.

    ``model`` is a tokenizer's JSON.  ``ids`` holds little-endian unsigned
    32-bit numbers.  NULL and empty texts are one piece with ``end`` alone.
    Repeated rows give their pieces each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(model))
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches, most=1_000_000):
            rows, starts, data = [], [], []
            for row, ids in enumerate(shared.value.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    rows.append(row)
                    starts.append(at)
                    data.append(ids[at:at + capacity].tobytes())
            start = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([at // capacity for at in starts], pa.int32()), start,
                 pa.array([len(d) // 4 for d in data], pa.int64()), pa.array(data, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return kept.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration (number of each size), so that ``wanted`` are nearly placed in few sequences.

    Solves the linear programme by column generation and rounds down, so up to
    one configuration for each size is left to place.
    """
    n, most = len(sizes), capacity // sizes
    basis = np.diag(most).astype(float)
    while True:
        used = np.linalg.solve(basis, wanted)
        worth = np.linalg.solve(basis.T, np.ones(n))
        # the most valuable configuration: a knapsack over all sizes
        best = np.zeros((n + 1, capacity + 1))
        for i, (size, value) in enumerate(zip(sizes, worth)):
            best[i + 1] = best[i]
            for k in range(1, most[i] + 1):
                np.maximum(best[i + 1, k * size:], best[i, :capacity + 1 - k * size] + k * value, out=best[i + 1, k * size:])
        total = used.sum()
        if total - total / best[n, capacity] < max(0.5, 1e-5 * total):  # the least that any mix can reach
            return [(int(times + 1e-6), basis[:, j].astype(int)) for j, times in enumerate(used) if times >= 1 - 1e-6]
        column, room = np.zeros(n), capacity
        for i in range(n - 1, -1, -1):
            gains = [best[i, room - k * sizes[i]] + k * worth[i] for k in range(room // sizes[i] + 1)]
            column[i] = int(np.argmax(gains))
            room -= int(column[i]) * int(sizes[i])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column


class Plan:
    """Where the pieces of each length go: rows of ``length, first, per, sequence, offset``.

    The pieces numbered from ``first`` on fill sequences from ``sequence`` on,
    ``per`` in each, side by side from ``offset`` on, up to the next row's ``first``.
    Without ``groups`` every piece goes where it fits best.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int, groups: int = GROUPS):
        self.capacity, self.sequences = capacity, 0
        self.left = dict(sorted(counts.items(), reverse=True))
        self.next = dict.fromkeys(self.left, 0)
        self.rows: list[tuple[int, int, int, int, int]] = []
        # sequences with the same room, as (first, how many)
        self.rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        if groups:
            self._long(groups)
        for length in list(self.left):
            self._fit(length)
        self.table = np.array(sorted(self.rows), np.int64).reshape(-1, 5)

    def _put(self, length: int, per: int, sequence: int, times: int, room: int) -> None:
        self.rows.append((length, self.next[length], per, sequence, self.capacity - room))
        self.next[length] += per * times
        self.left[length] -= per * times

    def _long(self, groups: int) -> None:
        """Place most long pieces by configurations of rounded sizes."""
        long = [(s, n) for s, n in self.left.items() if LONG_SHARE * self.capacity < s < self.capacity]
        each = -(-sum(n for _, n in long) // groups)
        cuts: list[list[list[int]]] = []
        room = 0
        for size, n in long:
            while n:
                if not room:
                    cuts.append([])
                    room = each
                take = min(n, room)
                cuts[-1].append([size, take])
                n, room = n - take, room - take
        # groups whose largest pieces are alike share a size
        merged: dict[int, list[list[int]]] = {}
        for group in cuts:
            merged.setdefault(group[0][0], []).extend(group)
        if not merged:
            return
        wanted = np.array([sum(n for _, n in group) for group in merged.values()], float)
        for times, numbers in configurations(np.array(list(merged)), wanted, self.capacity):
            parts = [(self.sequences, times, self.capacity)]
            self.sequences += times
            for group, number in zip(merged.values(), numbers):
                for _ in range(number):
                    parts = self._fill(parts, group)
            for first, n, room in parts:
                self.rooms[room].append((first, n))

    def _fill(self, parts: list[tuple[int, int, int]], group: list[list[int]]) -> list[tuple[int, int, int]]:
        """Put one of the group's pieces into every sequence of ``parts`` (first, how many, room) while there are any."""
        done = []
        for first, n, room in parts:
            while n and group:
                size, there = group[0]
                take = min(n, there)
                self._put(size, 1, first, take, room)
                done.append((first, take, room - size))
                first, n = first + take, n - take
                group[0][1] -= take
                if not group[0][1]:
                    group.pop(0)
            if n:
                done.append((first, n, room))
        return done

    def _fit(self, length: int) -> None:
        """Put the rest of one length where it leaves the least room, then into new sequences."""
        for room in range(length, self.capacity + 1):
            while self.rooms[room] and self.left[length]:
                self._share(length, *self.rooms[room].pop(), room)
        if self.left[length]:
            n = -(-self.left[length] // (self.capacity // length))
            self.sequences += n
            self._share(length, self.sequences - n, n, self.capacity)

    def _share(self, length: int, first: int, n: int, room: int) -> None:
        per = room // length
        times = min(n, self.left[length] // per)
        if times:
            self._put(length, per, first, times, room)
            self.rooms[room - per * length].append((first, times))
        if times < n and self.left[length]:
            rest = self.left[length]
            if rest < per:
                self._put(length, rest, first + times, 1, room)
                self.rooms[room - rest * length].append((first + times, 1))
                times += 1
        if times < n:
            self.rooms[room].append((first + times, n - times))

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers within their lengths."""
        step = np.int64(2 ** 48)
        row = np.searchsorted(self.table[:, 0] * step + self.table[:, 1], length * step + number, side="right") - 1
        _, first, per, sequence, offset = self.table[row].T
        return sequence + (number - first) // per, offset + (number - first) % per * length


def plan(counts: Mapping[int, int], capacity: int) -> Plan:
    """A plan for ``counts`` (pieces of each length).

    Rounded lengths waste a little room; where few short pieces can use it, plain best fit may need fewer sequences.
    """
    return min((Plan(counts, capacity, groups) for groups in (GROUPS, 0)), key=lambda p: p.sequences)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps.

    ``length`` (long, 1 to ``capacity``) says how much room a row takes.  All
    other columns are kept; repeated rows get places of their own.  An empty
    table gives an empty one.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    fixed = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in fixed.groupBy("length").count().collect()}  # a row for each length at most
    places = spark.sparkContext.broadcast(plan(counts, capacity))
    slots = spark.createDataFrame([(s, -(-n // SLOT_ROWS)) for s, n in counts.items()], "length long, _slots long")
    dealt = (fixed.join(F.broadcast(slots), "length")
             .withColumn("_slot", F.pmod(F.xxhash64(*fixed.columns), "_slots")).drop("_slots"))
    upto = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "_slot").agg(F.count(F.lit(1)).alias("_size"))
              .select("length", "_slot", F.coalesce(F.sum("_size").over(upto), F.lit(0)).alias("_before")).checkpoint())
    number = F.row_number().over(Window.partitionBy("length", "_slot").orderBy(*fixed.columns))
    numbered = (dealt.withColumn("_number", number).join(broadcast_if_small(before), ["length", "_slot"])
                .select(*fixed.columns, (F.col("_before") + F.col("_number") - 1).alias("_number")))
    names = [*fixed.columns, "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.place(batch.column(batch.schema.get_field_index("length")).to_numpy(), batch.columns[-1].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names)

    return numbered.mapInArrow(run, T.StructType([*fixed.schema.fields, T.StructField("sequence_id", T.LongType()),
                                                  T.StructField("offset", T.LongType())]))
