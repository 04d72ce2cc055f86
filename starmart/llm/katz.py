"""A word language model with Katz backoff, kept in tables of n-grams.

Counts up to ``MOST_DISCOUNTED`` are lowered by Good-Turing's rule.  What a
context's n-grams give up goes to the words that were not seen after it, in
proportion to their chance under the next shorter context, so that every
context's chances add up to one.  Unseen words share what the single words
gave up; their number is estimated from the words seen once and twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import pieces
from starmart.llm.shingles import mixed, word_hashes
from starmart.session import checkpoint_root

MOST_DISCOUNTED = 5
# Stands for the end of a text, and before its first word for what came earlier.
END = np.uint64(0x2545F4914F6CDD1D)
_NEXT = np.uint64(0x9FB21C651E98DF25)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and how many tokens each text has."""
    words, sizes = word_hashes(texts)
    ends = np.cumsum(sizes + 1)
    tokens = np.full(int(ends[-1]), END)
    inside = np.ones(len(tokens), bool)
    inside[ends - 1] = False
    tokens[inside] = words
    return tokens, sizes + 1


def chains(tokens: np.ndarray, sizes: np.ndarray, order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each token its n-grams of 1 to ``order`` tokens, and the contexts of those from 2 on; an end comes before each text."""
    first = np.cumsum(sizes) - sizes
    found, contexts = [tokens], []
    for k in range(1, order):
        before = np.concatenate([[END], found[-1][:-1]]).astype(np.uint64)
        start = END
        for _ in range(k - 1):
            start = mixed(np.array([start]) * _NEXT + END)[0]
        before[first] = start
        contexts.append(before)
        found.append(mixed(before * _NEXT + tokens))
    return found, contexts


def grams(docs: DataFrame, order: int, *carry: str) -> DataFrame:
    """Each text's n-grams with how often it holds them: ``doc_id, carry, gram1 .. gramN, n``.

    ``gramK`` hashes a token and the K - 1 before it; ``context`` is that of the longest one.
    """
    names = ["doc_id", *carry, *[f"gram{k + 1}" for k in range(order)], *[f"context{k + 1}" for k in range(1, order)], "n"]
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("_text"), *carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=1_000_000):
            tokens, sizes = tokens_of(batch.column(1))
            text = np.repeat(np.arange(len(sizes)), sizes)
            found, contexts = chains(tokens, sizes, order)
            order_by = np.lexsort((found[-1], text))
            new = np.ones(len(tokens), bool)
            new[1:] = (np.diff(text[order_by]) != 0) | (found[-1][order_by][1:] != found[-1][order_by][:-1])
            at = order_by[new]
            n = np.diff(np.append(np.flatnonzero(new), len(tokens)))
            rows = pa.array(text[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), *[c.take(rows) for c in batch.columns[2:]],
                 *[pa.array(g[at].view(np.int64)) for g in [*found, *contexts]], pa.array(n.astype(np.int64))], names)

    types = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[2:])
    return kept.mapInArrow(run, f"doc_id long{types}, " + ", ".join(f"{name} long" for name in names[1 + len(carry):]))


@dataclass
class Model:
    """``tables[k]``: n-grams of k + 1 tokens with ``count`` and ``p``; ``backoff[k]``: weights by context."""

    tables: list[DataFrame]
    backoff: list[DataFrame]
    tokens: int
    words: int
    unseen: float


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for counts 1 to MOST_DISCOUNTED from how many n-grams have each count.

    Where too few n-grams leave the rule without a sensible factor, half a count is taken off.
    """
    one, top = counts.get(1, 0), MOST_DISCOUNTED + 1
    rest = top * counts.get(top, 0) / one if one else 1.0
    found = {}
    for r in range(1, top):
        seen = counts.get(r, 0)
        factor = ((r + 1) * counts.get(r + 1, 0) / seen / r - rest) / (1 - rest) if seen and rest < 1 else 0.0
        found[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return found


def _lowered(table: DataFrame) -> Column:
    """Each count of ``table`` times its Good-Turing factor."""
    few = table.where(F.col("count") <= MOST_DISCOUNTED + 1).groupBy("count").agg(F.count(F.lit(1)).alias("n"))
    lowered = F.col("count").cast("double")
    for r, factor in discounts({row["count"]: row["n"] for row in few.collect()}).items():
        lowered = F.when(F.col("count") == r, F.lit(r * factor)).otherwise(lowered)
    return lowered


def train(rows: DataFrame, order: int) -> Model:
    """Build the tables from the ``grams`` of the training texts and store them under the checkpoint folder."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/katz-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str, key: str) -> DataFrame:
        table.repartition(key).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    single = stored(rows.groupBy("gram1").agg(F.sum("n").alias("count")), "count1", "gram1")
    size = single.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words"),
                      F.count(F.when(F.col("count") == 1, 1)).alias("one"), F.count(F.when(F.col("count") == 2, 1)).alias("two")).first()
    lowered = _lowered(single)
    given = single.agg(F.coalesce(F.sum(lowered), F.lit(0.0))).first()[0]
    total = size.tokens if given < size.tokens else size.tokens + 1
    unseen = (total - given) / total / max(1.0, size.one ** 2 / (2 * max(1, size.two)))
    tables, backoff = [single.withColumn("p", lowered / total)], []
    for k in range(2, order + 1):
        gram, shorter, context = f"gram{k}", f"gram{k - 1}", f"context{k}"
        counted = stored(rows.groupBy(gram).agg(F.sum("n").alias("count"), F.first(shorter).alias(shorter),
                                                F.first(context).alias(context)), f"count{k}", context)
        below = tables[-1].select(shorter, F.col("p").alias("below"))
        around = (counted.withColumn("lowered", _lowered(counted)).join(below, shorter)
                  .groupBy(context).agg(F.sum("count").alias("all"), F.sum("lowered").alias("given"), F.sum("below").alias("below")))
        # a context that gives nothing up gets one more count for the words not seen after it
        whole = F.when(F.col("given") < F.col("all"), F.col("all")).otherwise(F.col("all") + 1)
        weights = stored(around.select(context, whole.alias("whole"), ((whole - F.col("given")) / whole / (1 - F.col("below"))).alias("weight")),
                         f"backoff{k}", context)
        tables.append(counted.withColumn("lowered", _lowered(counted)).join(weights.select(context, "whole"), context)
                      .select(gram, "count", (F.col("lowered") / F.col("whole")).alias("p")))
        backoff.append(weights.select(context, "weight"))
    return Model(tables, backoff, size.tokens, size.words, unseen)


def score(rows: DataFrame, model: Model, *carry: str) -> DataFrame:
    """Per document: ``n_tokens, n_known, base_score`` (single words, each count raised by 0.1) and ``score``.

    ``score`` is the log10 chance of the text: the longest n-gram that the
    tables hold gives a token's chance, else its context's weight times the
    chance under the next shorter context.
    """
    first = model.tables[0].withColumnRenamed("count", "seen")
    found = rows.join(first, "gram1", "left").withColumn("p", F.coalesce("p", F.lit(model.unseen)))
    for k, (table, weights) in enumerate(zip(model.tables[1:], model.backoff), 2):
        longer = table.select(f"gram{k}", F.col("p").alias("longer"))
        found = (found.join(longer, f"gram{k}", "left").join(weights, f"context{k}", "left")
                 .withColumn("p", F.coalesce("longer", F.col("p") * F.coalesce("weight", F.lit(1.0)))).drop("longer", "weight"))
    known = F.coalesce("seen", F.lit(0))
    base = F.log10((known + 0.1) / F.lit(model.tokens + 0.1 * (model.words + 1)))
    return found.groupBy("doc_id", *carry).agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(known > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("n") * base).alias("base_score"), F.sum(F.col("n") * F.log10("p")).alias("score"))
