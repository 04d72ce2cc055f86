"""What single load runs did to the sales fact, and what it looks like without one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.sales import resolve_enriched


def run_history(runs: DataFrame, checked: DataFrame, matched: DataFrame) -> DataFrame:
    """Per ``load_seq`` of ``runs``: transactions inserted, updated and unchanged, rows rejected, days rewritten.

    The runs load in ascending order, each into what the earlier ones left.
    ``checked`` holds their enriched rows with a ``reason`` where rejected,
    ``matched`` the rows stored before the first run.  Instead of loading run
    by run, each accepted version of a transaction is compared with the one before it.
    """
    rejected = checked.where("reason is not null").groupBy("load_seq").agg(F.count(F.lit(1)).alias("rows_rejected"))
    # brought together by transaction once, for every step up to the counts
    versions = checked.where("reason is null").select("transaction_id", "load_seq", "date_key", "quantity", "total_amount") \
        .repartition("transaction_id").dropDuplicates(["transaction_id", "load_seq"])
    in_order = Window.partitionBy("transaction_id").orderBy("load_seq")
    steps = versions.select("*", F.lag(F.struct("quantity", "total_amount")).over(in_order).alias("_last"),
                            F.first("date_key").over(in_order).alias("_first_day"))
    stored = matched.select("transaction_id", F.col("date_key").alias("_day"), F.struct("quantity", "total_amount").alias("_stored"))
    inserted = F.col("_stored").isNull() & F.col("_last").isNull()
    changed = inserted | ~F.coalesce("_last", "_stored").eqNullSafe(F.struct("quantity", "total_amount"))
    # a transaction stored twice meets each version twice
    met = steps.join(stored, "transaction_id", "left").select(
        "load_seq", "transaction_id", inserted.alias("_inserted"), changed.alias("_changed"),
        F.coalesce("_day", "_first_day").alias("_day"))
    told = met.groupBy("load_seq", "transaction_id").agg(F.max("_inserted").alias("_inserted"), F.max("_changed").alias("_changed"))
    counts = told.groupBy("load_seq").agg(
        F.count_if("_inserted").alias("rows_inserted"), F.count_if(F.col("_changed") & ~F.col("_inserted")).alias("rows_updated"),
        F.count_if(~F.col("_changed")).alias("rows_unchanged"))
    days = met.where("_changed").groupBy("load_seq").agg(F.sort_array(F.collect_set("_day")).alias("days_rewritten"))
    zero = F.lit(0).cast("long")
    return (runs.join(counts, "load_seq", "left").join(rejected, "load_seq", "left").join(days, "load_seq", "left")
            .select("load_seq", *[F.coalesce(name, zero).alias(name)
                                  for name in ("rows_inserted", "rows_updated", "rows_unchanged", "rows_rejected")],
                    F.coalesce("days_rewritten", F.array().cast("array<int>")).alias("days_rewritten")))


def without_run(affected: DataFrame, others: DataFrame, before: DataFrame) -> DataFrame:
    """The stored rows ``affected`` by a run as they would be had only the ``others`` loaded.

    ``others`` holds all versions that other runs accepted of these
    transactions, ``before`` the stored rows that were there before any run.
    Those keep everything but quantity and total; rows that runs inserted take
    all columns from the remaining versions, or go where none remains.
    """
    left = resolve_enriched(others)
    news = [c for c in left.columns if c != "transaction_id"]
    first = before.select("sales_key", F.struct("quantity", "total_amount").alias("_before"))
    joined = (affected.join(first, "sales_key", "left")
              .join(left.select("transaction_id", F.struct(*news).alias("_left")), "transaction_id", "left")
              .where("_before is not null or _left is not null"))
    return joined.select(*[
        F.when(F.col("_left").isNotNull(), F.col(f"_left.{c}")).otherwise(F.col(f"_before.{c}")).alias(c) if c in ("quantity", "total_amount")
        else F.when(F.col("_before").isNull(), F.col(f"_left.{c}")).otherwise(F.col(c)).alias(c) if c in news else F.col(c)
        for c in affected.columns])
