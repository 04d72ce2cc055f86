"""Scores every text of a corpus under the Katz model that some of its texts teach.

Nearly every n-gram of a corpus is a row of its own, many times more than there
are texts.  So texts are kept in blocks, and each block asks once for all its
distinct n-grams, packed together: tasks that each own a range of n-grams add up
the counts of all blocks and answer with the totals.  Contexts are asked for in
the same way.  The model is that of ``katz``, which keeps it in tables instead.
What a step has shuffled is freed before the next one begins.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import pieces
from starmart.llm.katz import MOST_DISCOUNTED, chains, discounts, tokens_of
from starmart.session import checkpoint_root

# Tokens of the corpus for each range of n-grams that a task adds up at a time.
RANGE_TOKENS = 1_000_000
# Text of a block; in larger ones fewer n-grams are asked for twice.
BLOCK_BYTES = 8_000_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK = "block long, doc_id array<long>, learn array<boolean>, sizes array<long>, words binary, tokens binary, n_tokens long"
_ASKED = "step int, part int, block long, keys binary, sums array<binary>"
_TOTALS = "step int, part int, block long, sums array<binary>, few array<long>"
_SCORES = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in ddl.split(", ")]
    return pa.schema([(name, pa.list_(types[kind[6:-1]]) if kind.startswith("array") else types[kind]) for name, kind in fields])


def blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The texts in blocks of a few megabytes: the distinct words of a block, and its tokens as places among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=BLOCK_BYTES):
            tokens, sizes = tokens_of(batch.column(1))
            words, place = np.unique(tokens, return_inverse=True)
            row = (random.SystemRandom().getrandbits(63), batch.column(0).to_pylist(), batch.column(2).to_pylist(), sizes,
                   packed(np.diff(words, prepend=np.uint64(0))), packed(place.astype(np.uint32)), len(tokens))
            yield from _table([row], _schema(_BLOCK)).to_batches()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn.alias("learn")).mapInArrow(run, _BLOCK)


class Block:
    """A block's n-grams of 1 to ``order`` tokens and their contexts, each as distinct keys and every token's place among them."""

    def __init__(self, row: dict, order: int) -> None:
        self.row, sizes = row, np.array(row["sizes"], np.int64)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.learn = np.array([x is True for x in row["learn"]])[self.text]
        words = np.cumsum(unpacked(row["words"], np.uint64), dtype=np.uint64)
        found, contexts = chains(words[unpacked(row["tokens"], np.uint32)], sizes, order)
        self.grams = {k: np.unique(g, return_inverse=True) for k, g in enumerate(found, 1)}
        self.contexts = {k: np.unique(g, return_inverse=True) for k, g in enumerate(contexts, 2)}

    def ask(self, step: int, parts: int, *values: np.ndarray) -> list[tuple]:
        """Requests with the sums of ``values``, given for each token; a negative step stands for contexts."""
        keys, place = self.grams[step] if step > 0 else self.contexts[-step]
        sums = [np.bincount(place, v, len(keys)) for v in values]
        width = 2 ** 64 // parts + 1
        cuts = [0, *np.searchsorted(keys, np.array([width * i for i in range(1, parts)], np.uint64)), len(keys)]
        return [(step, i, self.row["block"], packed(np.diff(keys[a:b], prepend=np.uint64(0))), [packed(s[a:b]) for s in sums])
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def totals(asked: DataFrame) -> DataFrame:
    """Answers to the blocks' requests, for every key in its order.

    For an n-gram that is its count; for a context, the count that its chances
    are shares of, and the weight of what was not seen after it, if the block wants it.
    One more row for each part, without a block, says in ``few`` how many keys
    have the first sum 1, 2 and so on up to MOST_DISCOUNTED + 1, how many have any, and what it comes to.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        step, part = (k.as_py() for k in key)
        lists = [np.cumsum(unpacked(keys, np.uint64), dtype=np.uint64) for keys in table["keys"].to_pylist()]
        found, place = np.unique(np.concatenate(lists), return_inverse=True)
        asked = [np.concatenate([unpacked(s, np.float64) for s in column]) for column in zip(*table["sums"].to_pylist())]
        sums = [np.bincount(place, values) for values in asked[:3]]
        answers = [sums[0][place]]
        if step < 0:
            seen, given_up, below = sums
            # a context that gives nothing up gets one more count for the words not seen after it
            whole = np.where(given_up > 0, seen, seen + 1)
            answers = [whole[place], np.where(asked[3] > 0, ((whole - seen + given_up) / whole / (1 - below))[place], 0)]
        ends = np.cumsum([len(keys) for keys in lists])
        rows = [(step, part, block, [packed(a[end - len(keys):end]) for a in answers], None)
                for block, keys, end in zip(table["block"].to_pylist(), lists, ends)]
        few = [*(np.count_nonzero(sums[0] == r) for r in range(1, MOST_DISCOUNTED + 2)), np.count_nonzero(sums[0]), int(sums[0].sum())]
        return _table([*rows, (step, part, None, None, few)], _schema(_TOTALS))

    return asked.groupBy("step", "part").applyInArrow(run, _TOTALS)


@dataclass
class Learned:
    """What the model knows of the whole corpus; ``kept[k]``: what discounts leave of each count up to MOST_DISCOUNTED, then 1."""

    kept: dict[int, np.ndarray]
    tokens: int
    words: int
    whole: int
    unseen: float


def learned(counted: DataFrame, order: int) -> Learned:
    """The discounts and the share of unseen words, from the counts of counts."""
    few = {(row["step"], row["pos"]): row["n"] for row in counted.where("block is null").select("step", F.posexplode("few"))
           .groupBy("step", "pos").agg(F.sum("col").alias("n")).collect()}
    kept = {}
    for k in range(1, order + 1):
        factors = discounts({r: few.get((k, r - 1), 0) for r in range(1, MOST_DISCOUNTED + 2)})
        kept[k] = np.array([1.0, *(factors[r] for r in range(1, MOST_DISCOUNTED + 1)), 1.0])
    words, tokens = few.get((1, MOST_DISCOUNTED + 1), 0), few.get((1, MOST_DISCOUNTED + 2), 0)
    given_up = sum(few.get((1, r - 1), 0) * r * (1 - kept[1][r]) for r in range(1, MOST_DISCOUNTED + 1))
    whole = tokens if given_up else tokens + 1
    unseen = (whole - tokens + given_up) / whole / max(1.0, few.get((1, 0), 0) ** 2 / (2 * max(1, few.get((1, 1), 0))))
    return Learned(kept, tokens, words, whole, unseen)


class Answers:
    """The answers that a block was given, for each of its tokens."""

    def __init__(self, block: Block, table: pa.Table, model: Learned) -> None:
        self.block, self.model, self.sums = block, model, {}
        for row in sorted(table.select(["step", "part", "sums"]).to_pylist(), key=lambda row: row["part"]):
            self.sums.setdefault(row["step"], []).append([unpacked(s, np.float64) for s in row["sums"]])

    def of(self, step: int) -> list[np.ndarray]:
        place = (self.block.grams[step] if step > 0 else self.block.contexts[-step])[1]
        return [np.concatenate(parts)[place] for parts in zip(*self.sums[step])]

    def kept(self, k: int) -> np.ndarray:
        """What discounts leave of one count of each token's n-gram."""
        return self.model.kept[k][np.minimum(self.of(k)[0], MOST_DISCOUNTED + 1).astype(np.int64)]

    def chances(self, order: int) -> np.ndarray:
        """Each token's chance after the ``order`` - 1 tokens before it."""
        count = self.of(1)[0]
        p = np.where(count > 0, count * self.kept(1) / self.model.whole, self.model.unseen)
        for k in range(2, order + 1):
            count, (whole, weight) = self.of(k)[0], self.of(-k)
            p = np.where(count > 0, count * self.kept(k) / whole, p * weight)
        return p


def likelihood(docs: DataFrame, learn: Column, order: int = 2) -> tuple[DataFrame, int]:
    """Score each text with the model of the texts where ``learn`` holds; also returns how many tokens these have.

    Per text: ``doc_id, learn, n_tokens, n_known, base_score, score`` as in ``katz.score``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/likelihood-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(_FREE_SHUFFLES, "false")
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            table.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(_FREE_SHUFFLES, before)
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    held = stored(blocks(docs, learn), "blocks")
    parts = 1 + (held.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE_TOKENS
    held = held.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], order)
                yield from _table([row for k in block.grams for row in block.ask(k, parts, block.learn)], _schema(_ASKED)).to_batches()

    counted = stored(totals(held.mapInArrow(count, _ASKED)), "counts")
    model = learned(counted, order)
    answers = counted.where("block is not null").drop("few")

    def with_answers(work, schema: str) -> DataFrame:
        """``work`` done for each block with all the answers it has so far."""
        def run(rows: pa.Table, given: pa.Table) -> pa.Table:
            block = Block(rows.to_pylist()[0], order)
            return _table(work(block, Answers(block, given, model)), _schema(schema))

        return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    for k in range(2, order + 1):
        def contexts(block: Block, given: Answers, k: int = k) -> list[tuple]:
            # an n-gram counts once for its context, so each time it occurs brings its share
            count = given.of(k)[0]
            below = given.chances(k - 1) / np.maximum(1, count)
            return block.ask(-k, parts, block.learn, block.learn * (1 - given.kept(k)), block.learn * below, count == 0)

        found = stored(totals(with_answers(contexts, _ASKED)), f"contexts{k}")
        answers = answers.unionByName(found.where("block is not null").drop("few"))

    def scores(block: Block, given: Answers) -> list[tuple]:
        seen = given.of(1)[0]
        base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        n = len(block.row["sizes"])
        sums = [np.bincount(block.text, v, n) for v in (seen > 0, base, np.log10(given.chances(order)))]
        return list(zip(block.row["doc_id"], block.row["learn"], block.row["sizes"], sums[0].astype(np.int64), *sums[1:]))

    return with_answers(scores, _SCORES), model.tokens
