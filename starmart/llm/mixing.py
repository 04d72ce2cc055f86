"""Mixing sources to target weights along a tree, e.g. domain, language, source.

A token budget runs down the tree.  Each node splits its share among its
children by weight; what a child cannot supply goes to its siblings, and only
what a whole subtree lacks goes back to the ancestors.  A leaf reads its
documents in a seeded order, epoch after epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small
from starmart.session import checkpoint_root

# Documents of one leaf are cut into slots of about this many before they are put in order.
SLOT_ROWS = 10_000
NONE = "(none)"
SEED = 7
_PLACES = 2 ** 40


def text_tokens(text: Column) -> Column:
    """Tokens estimated as a quarter of the UTF-8 bytes, rounded up; 0 for NULL and empty texts."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        chosen = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def allot(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
          budget_share: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves`` (``levels``, ``tokens``, one row per leaf).

    ``budget_share`` is the total budget over the tokens there are; each leaf
    can give at most ``max_epochs`` times its tokens.
    """
    wanted = F.lit(True)
    for level in levels:
        wanted = wanted & (_weight(level, weights) > 0)
    able = leaves.withColumn("able", F.when(wanted, F.col("tokens").cast("double") * max_epochs).otherwise(F.lit(0.0)))
    tokens = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    total = F.lit(float(tokens) * budget_share)
    shares = None
    above: list[str] = []
    for level in levels:
        path = [*above, level]
        nodes = able.groupBy(*path).agg(F.sum("able").alias("able")).withColumn("weight", _weight(level, weights))
        nodes = nodes.join(shares, above) if above else nodes.withColumn("budget", total)
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        # filled first: those with the least to give for their weight
        ratio = F.when(F.col("weight") > 0, F.col("able") / F.col("weight")).otherwise(F.lit(float("inf")))
        filled = siblings.orderBy(ratio, level)
        left = F.col("budget") - F.coalesce(F.sum("able").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # the level to which every child is filled is the largest that any of them sees
        nodes = nodes.withColumn("_fill", F.when(waiting > 0, left / waiting))
        nodes = nodes.withColumn("_fill", F.max("_fill").over(siblings))
        shares = nodes.select(*path, F.when(F.col("weight") > 0, F.least("able", F.col("weight") * F.col("_fill")))
                              .otherwise(F.lit(0.0)).alias("budget"))
        above = path
    return leaves.join(shares, list(levels)).withColumn("budget", F.greatest(F.lit(0), F.floor(F.col("budget") + F.lit(1e-6))))


def place(epoch: Column, doc_id: Column, seed: int = SEED) -> Column:
    """Where a document lies in its leaf's order of an epoch (from 0); each epoch has an order of its own."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch.cast("long"), F.coalesce(doc_id, F.lit(-1))), F.lit(_PLACES))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        budget_share: float = 0.8, max_epochs: int = 2, seed: int = SEED, tokens: Column | None = None) -> DataFrame:
    """All documents with ``mix_leaf``, ``mix_tokens``, ``mix_copies`` (how often it is read) and ``mix_place`` (in the last epoch).

    ``levels`` names the tree's levels from the top, each with its column;
    NULL there counts as ``(none)``.  ``weights`` gives values of a level their
    weight among siblings; others weigh 1, and weight 0 leaves a subtree out.
    Rows that repeat a ``doc_id`` are read or left together.  The document
    that crosses a leaf's budget is taken if at least half of it fits.
    An empty table gives an empty one.  Columns that already have one of the
    four names are replaced, all others stay as they are.
    """
    checkpoint_root(docs.sparkSession)
    # the leaf as one text: levels joined by a character that is rare in names, and never null
    leaf = F.to_json(F.array(*[F.coalesce(c.cast("string"), F.lit(NONE)) for c in levels.values()]))
    size = text_tokens(F.col("text")) if tokens is None else tokens
    sized = docs.withColumns({"mix_leaf": leaf, "mix_tokens": size})
    narrow = sized.select("mix_leaf", "mix_tokens", "doc_id")
    parts = F.from_json("mix_leaf", "array<string>")
    leaves = (narrow.groupBy("mix_leaf").agg(F.sum("mix_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
              .withColumns({name: parts[i] for i, name in enumerate(levels)}))
    plan = (allot(leaves.checkpoint(), list(levels), weights, budget_share, max_epochs)
            .withColumn("_epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(1)))
            .select("mix_leaf", "_epochs", (F.col("budget") - F.col("_epochs") * F.col("tokens")).alias("_rest"),
                    F.ceil(F.col("rows") / SLOT_ROWS).cast("long").alias("_slots"))).checkpoint()

    last_place = place(F.col("_epochs"), F.col("doc_id"), seed)
    slot = F.floor(F.col("mix_place") * F.col("_slots") / F.lit(_PLACES))
    placed = (narrow.join(broadcast_if_small(plan), "mix_leaf")
              .withColumn("mix_place", last_place).withColumn("_slot", slot))
    # where the last, unfinished epoch of each leaf ends: first its slot, then the place in that slot
    slots = placed.groupBy("mix_leaf", "_slot").agg(F.sum("mix_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    upto = F.sum("_sum").over(Window.partitionBy("mix_leaf").orderBy("_slot"))
    last = (slots.withColumn("_upto", upto).where(F.col("_upto") > F.col("_rest"))
            .groupBy("mix_leaf").agg(F.min("_slot").alias("_slot"),
                                     F.min_by(F.col("_rest") - F.col("_upto") + F.col("_sum"), "_slot").alias("_room")))
    inside = (placed.drop("_rest").join(last, ["mix_leaf", "_slot"])
              .withColumn("_run", F.sum("mix_tokens").over(Window.partitionBy("mix_leaf").orderBy("mix_place")))
              .groupBy("mix_leaf").agg(F.coalesce(
                  F.min(F.when(F.col("_run") - F.col("mix_tokens") / 2 > F.col("_room"), F.col("mix_place"))),
                  F.max("mix_place") + 1).alias("_end")))
    cut = broadcast_if_small(plan.drop("_slots", "_rest").join(inside, "mix_leaf", "left").checkpoint())
    # a leaf without an end gives its whole last epoch only if nothing was left over to cut
    more = F.when(F.col("_end").isNull(), F.lit(0)).otherwise((F.col("mix_place") < F.col("_end")).cast("int"))
    return (sized.join(cut, "mix_leaf").withColumn("mix_place", last_place)
            .withColumn("mix_copies", (F.col("_epochs") + more).cast("int")).drop("_epochs", "_end"))
