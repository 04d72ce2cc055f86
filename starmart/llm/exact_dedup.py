"""Exact deduplication of texts that differ only in white space.

Copies are merged in three steps, and each compares the whole normalised text
besides its digest: inside a map task, per (digest, salt) and per digest.  A
text held by a third of all rows so reaches the last step as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small
from starmart.session import checkpoint_root

SALTS = 16


def without_blanks(text: Column) -> Column:
    """The text without any of ``[\\x20\\x09-\\x0D]``; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("copies").alias("copies"), F.max_by("best", "rank").alias("best"),
                                   F.max("rank").alias("rank"))


def duplicate_groups(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    The longest original text of a group stays (then the smallest ``doc_id``).
    NULL and empty texts form one group.  Rows that repeat a ``doc_id`` with
    equal texts count each and share their fate; a NULL ``doc_id`` stays only
    where its group has no other.  Other columns are ignored.  Texts whose
    digests collide are told apart by their content.
    """
    checkpoint_root(docs.sparkSession)
    content = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                          without_blanks(F.col("text")).alias("content"))
    rows = content.withColumn("digest", digest(F.col("content")))
    # one number that orders by length first and by smaller doc_id second, so that the
    # aggregation buffers keep a fixed size
    rank = (F.col("n_chars").cast("decimal(38,0)") * F.lit(Decimal(2 ** 64))
            - F.coalesce(F.col("doc_id").cast("decimal(38,0)"), F.lit(Decimal(2 ** 63))))
    single = rows.select("digest", "content", F.lit(1).cast("long").alias("copies"), F.col("doc_id").alias("best"),
                         rank.cast("decimal(38,0)").alias("rank"),
                         F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    merged = _merged(_merged(single, "digest", "content", "salt").repartition("digest"), "digest", "content")
    groups = (merged.groupBy("digest")
              .agg(F.count(F.lit(1)).alias("contents"), F.max_by("best", "rank").alias("keep_id"),
                   F.sum("copies").alias("group_size")).checkpoint())
    told = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    found = rows.select("doc_id", "digest").join(groups.where("contents = 1"), "digest").select(*told)
    collided = groups.where("contents > 1").select("digest")
    if collided.isEmpty():
        return found
    apart = (merged.join(collided, "digest", "left_semi")
             .select("digest", "content", F.col("best").alias("keep_id"), F.col("copies").alias("group_size")))
    return found.unionByName(rows.join(apart, ["digest", "content"]).select(*told))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their copies, all columns as they were.

    A ``doc_id`` that is NULL or has several texts loses only the texts that
    are copies.  Of rows that share both, one stays.
    """
    id_of, digest = F.col("_copy_id"), F.col("_copy_digest")
    found = (duplicate_groups(docs).where("group_size > 1")
             .groupBy(F.col("doc_id").alias("_copy_id"), F.col("digest").alias("_copy_digest"))
             .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).checkpoint())
    same = F.col("doc_id").eqNullSafe(id_of) & (sha256(without_blanks(F.col("text"))) == digest)
    gone = found.where("not kept or rows > 1").select("_copy_id", "_copy_digest")
    left = docs.join(broadcast_if_small(gone), same, "left_anti")
    repeated = found.where("kept and rows > 1").select("_copy_id", "_copy_digest")
    if repeated.isEmpty():
        return left
    one = docs.join(broadcast_if_small(repeated), same).dropDuplicates(["_copy_id", "_copy_digest"])
    return left.unionByName(one.select(*docs.columns))
