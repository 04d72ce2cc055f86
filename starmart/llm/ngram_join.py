"""Texts whose word shingles overlap, found through a token-group matrix.

Each distinct shingle set is condensed to tokens that similar sets share.
Documents that share tokens form small groups, and the matrix says which
tokens a group's union holds.  Only groups with a token in common are opened:
there a document must first overlap the union of the others far enough, and
what is left is compared exactly on the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small
from starmart.llm.batches import pieces
from starmart.llm.components import smallest_reachable
from starmart.llm.shingles import lists, mixed, shingle_sets
from starmart.session import checkpoint_root

# Minima that make a token; chance that a pair just at the threshold shares none.
MINIMA, MISSED = 7, 1e-9
# Documents in a group at most, about; columns of the dense overlap matrix at a time.
GROUP_ROWS, COLUMNS = 512, 4096
PIECE = 1_000_000


def token_count(percent: int) -> int:
    """Tokens per set so that similar sets share one but for a chance of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** MINIMA))


def set_tokens(values: np.ndarray, sizes: np.ndarray, tokens: int) -> np.ndarray:
    """(sets, tokens) min-wise hashes of non-empty sets; equal with the chance overlap ** MINIMA."""
    draw = np.random.default_rng(11)
    starts = np.cumsum(sizes) - sizes
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sizes), tokens), np.uint64)
    for t in range(tokens):
        token = np.full(len(sizes), t, np.uint64)
        for factor, flip in draw.integers(0, 2 ** 31, (MINIMA, 2), np.uint32):
            least = np.minimum.reduceat((low ^ flip) * (factor * np.uint32(2) + np.uint32(1)), starts)
            token = mixed(token * np.uint64(0x100000001B3) + least)
        out[:, t] = token
    return out


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each value, the same for equal ones, and how often each number occurs."""
    order = np.argsort(values).astype(np.int32)
    ordered = values[order]
    new = np.zeros(len(values), np.int32)
    new[1:] = ordered[1:] != ordered[:-1]
    del ordered
    column = np.empty(len(values), np.int32)
    column[order] = np.cumsum(new, dtype=np.int32)
    return column, np.bincount(column)


def similar(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(i, j)`` that connect the sets with ``100 * intersection >= percent * union`` as all such pairs do."""
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    column, shared = _numbered(values)
    # a set overlaps any other at most as far as it overlaps the union of all others
    bound = np.bincount(owner, shared[column] > 1, len(sizes))
    fit = 100 * bound >= percent * sizes
    if fit.sum() < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    use = fit[owner] & (shared[column] > 1)
    rows, columns = (np.cumsum(fit) - 1)[owner[use]], np.unique(column[use], return_inverse=True)[1]
    kept = np.flatnonzero(fit)
    both = np.zeros((len(kept), len(kept)), np.float32)
    for at in range(0, int(columns.max()) + 1, COLUMNS):
        here = (columns >= at) & (columns < at + COLUMNS)
        part = np.zeros((len(kept), COLUMNS), np.float32)
        part[rows[here], columns[here] - at] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (sizes[kept][:, None] + sizes[kept] - both)
    # walk from one set to all it reaches, and keep only the links walked
    left, found = np.ones(len(kept), bool), []
    for first in range(len(kept)):
        if left[first]:
            left[first], edge = False, [first]
            while edge:
                i = edge.pop()
                near = np.flatnonzero(linked[i] & left)
                left[near] = False
                found += [(i, j) for j in near]
                edge += near.tolist()
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return kept[pairs[:, 0]], kept[pairs[:, 1]]


def _summaries(docs: DataFrame, words: int, tokens: int) -> DataFrame:
    """``doc_id``, the size of its shingle set, a 128-bit digest of the set and its tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=PIECE):
            values, sizes = shingle_sets(batch.column(1), words)
            full = np.flatnonzero(sizes)
            out = np.zeros((len(sizes), tokens), np.uint64)
            digest = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                out[full] = set_tokens(values, sizes[full], tokens)
                starts = (np.cumsum(sizes) - sizes)[full]
                digest[0, full] = np.add.reduceat(mixed(values), starts)
                digest[1, full] = np.add.reduceat(mixed(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes.astype(np.int64)), *(pa.array(d.view(np.int64)) for d in digest),
                 lists(out.ravel(), np.full(len(sizes), tokens))], ["doc_id", "n_shingles", "one", "two", "tokens"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, one long, two long, tokens array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` of whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=PIECE):
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(*shingle_sets(batch.column(1), words))], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when 100 times the intersection of their sets of
    ``words``-word shingles is at least ``percent`` times the union;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A text
    with fewer words is one shingle.  Empty and NULL texts link with nothing,
    nor does a NULL ``doc_id``.  Repeated rows get equal results; other
    columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = _summaries(texts, words, token_count(percent)).checkpoint()
    # copies of one shingle set count once, as their smallest document
    sets = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two")
            .agg(F.min("doc_id").alias("doc"), F.min_by("tokens", "doc_id").alias("tokens")).checkpoint())
    tokens = sets.select("doc", F.explode(F.array_distinct("tokens")).alias("token"))
    often = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("often"), F.min("doc").alias("leader"))
             .where("often > 1").drop("often"))
    shared = tokens.join(often, "token").checkpoint()
    # documents go to the smallest one that they share a token with; large groups are cut into parts
    home = shared.groupBy("doc").agg(F.min("leader").alias("home"))
    parts = home.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("parts"))
    groups = (home.join(parts, "home")
              .select("doc", F.xxhash64("home", F.pmod(F.xxhash64("doc"), "parts")).alias("group"))).checkpoint()
    size = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    matrix = shared.join(groups, "doc").select("token", "group").distinct().join(size, "group")
    # of two groups with a common token, the documents of the smaller one ask the larger one
    larger = matrix.select("token", F.col("group").alias("opened"), F.col("size").alias("others"))
    asks = (matrix.join(larger, "token").where(F.struct("size", "group") < F.struct("others", "opened"))
            .select("group", "opened").distinct().join(groups, "group").select("doc", "opened")).checkpoint()
    rounds = asks.groupBy("opened").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("rounds"))
    asked = asks.join(rounds, "opened").select("doc", "opened", F.pmod(F.xxhash64("doc"), "rounds").alias("round"))
    members = (groups.join(size, "group").join(rounds.withColumnRenamed("opened", "group"), "group", "left")
               .where("size > 1 or rounds is not null")
               .select("doc", F.col("group").alias("opened"), F.explode(F.sequence(F.lit(0), F.coalesce("rounds", F.lit(1)) - 1)).alias("round")))
    opened = asked.unionByName(members).select("doc", F.xxhash64("opened", "round").alias("cell"))
    wanted = broadcast_if_small(groups.select(F.col("doc").alias("doc_id")))
    found = _sets(texts.join(wanted, "doc_id", "left_semi").select("doc_id", "text"), words)

    def compare(cell: pa.Table) -> pa.Table:
        names, shingles = cell["doc"].to_numpy(), cell["shingles"].combine_chunks()
        names, first = np.unique(names, return_index=True)  # a repeated row counts once
        shingles = shingles.take(pa.array(first))
        sizes = np.diff(shingles.offsets.to_numpy())
        i, j = similar(shingles.flatten().to_numpy(), sizes, percent)
        del cell, shingles
        pa.default_memory_pool().release_unused()
        return pa.table({"a": names[i], "b": names[j]})

    links = (opened.join(found.withColumnRenamed("doc_id", "doc"), "doc").select("cell", "doc", "shingles")
             .groupBy("cell").applyInArrow(compare, "a long, b long"))
    linked = smallest_reachable(links)
    classes = (sets.join(linked, F.col("doc") == F.col("node"), "left")
               .select("one", "two", F.coalesce("component", "doc").alias("component")))
    return (rows.drop("tokens").join(classes, ["one", "two"], "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each group of near duplicates; columns as they were."""
    gone = near_duplicates(docs, words, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_near_id")).checkpoint()
    return docs.join(broadcast_if_small(gone), docs["doc_id"] == F.col("_near_id"), "left_anti")
