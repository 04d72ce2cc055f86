"""Data quality checks over the warehouse inputs.

Each check returns its findings as rows; a load decides whether to fail or
quarantine.  Column checks scan a table once and explode only the
violations; key checks are grouped aggregations; reference checks are
anti-joins against the (small, checked) key sets of the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import json as js
from starmart.functions.collation import collated
from starmart.functions.joins import broadcast_if_small
from starmart.schemas import (CALENDAR_END, CALENDAR_START, SALES_RAW_LENGTHS, SALES_RAW_REQUIRED,
                              WEB_EVENTS_LENGTHS, WEB_EVENTS_REQUIRED)


def _column_findings(df: DataFrame, table: str, row_id: str, required: list[str],
                     lengths: dict[str, int], json_cols: list[str] = ()) -> DataFrame:
    checks: list[tuple[str, str, Column]] = []
    checks += [(c, "null", F.col(c).isNull()) for c in required]
    checks += [(c, "too_long", F.length(c) > n) for c, n in lengths.items()]
    checks += [(c, "invalid_json", js.invalid(c)) for c in json_cols]
    found = F.array(*[F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem")))
                      for c, p, cond in checks])
    return (df.select(F.col(row_id).cast("string").alias("row_id"),
                      F.filter(found, lambda x: x.isNotNull()).alias("_found"))
            .where(F.size("_found") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("_found").alias("_f"))
            .select("table_name", "row_id", "_f.column_name", "_f.problem"))


def check_columns(sales_raw: DataFrame, web_events: DataFrame) -> DataFrame:
    """NULLs in required columns, overlong strings and invalid JSON, one row per (row, column)."""
    return (_column_findings(sales_raw, "sales_raw", "transaction_id", SALES_RAW_REQUIRED, SALES_RAW_LENGTHS)
            .unionByName(_column_findings(web_events, "web_events", "event_id", WEB_EVENTS_REQUIRED,
                                          WEB_EVENTS_LENGTHS, ["event_metadata"])))


def duplicate_keys(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Key values held by two or more rows; strings compare under the warehouse collation."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    group_cols = [collated(c).alias(f"_k{i}") if isinstance(fields[c], T.StringType) else F.col(c).alias(f"_k{i}")
                  for i, c in enumerate(columns)]
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    grouped = present.groupBy(*group_cols).agg(*[F.min(c).alias(f"_v{i}") for i, c in enumerate(columns)],
                                               F.count(F.lit(1)).alias("copies"))
    return (grouped.where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
                    F.concat_ws("|", *[F.col(f"_v{i}").cast("string") for i in range(len(columns))]).alias("key_value"),
                    "copies"))


def check_unique(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]]) -> DataFrame:
    out = None
    for table, cols in keys:
        found = duplicate_keys(tables[table], table, cols)
        out = found if out is None else out.unionByName(found)
    return out


def _valid_day_key(col: str) -> Column:
    day = F.try_to_date(F.col(col).cast("string"), "yyyyMMdd")
    in_range = day.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))
    return day.isNotNull() & in_range & (F.length(F.col(col).cast("string")) == 8)


def _orphans(rows: DataFrame, table: str, row_key: str, column: str, keys: DataFrame, key_col: str) -> DataFrame:
    present = rows.select(row_key, column).where(F.col(column).isNotNull())
    valid = broadcast_if_small(keys.select(F.col(key_col).alias(column)).distinct())
    return (present.join(valid, column, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(row_key).cast("bigint").alias("row_key"), F.col(column).cast("bigint").alias("missing_value")))


def _bad_days(rows: DataFrame, table: str, row_key: str, column: str) -> DataFrame:
    return (rows.where(F.col(column).isNotNull() & ~_valid_day_key(column))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(row_key).cast("bigint").alias("row_key"), F.col(column).cast("bigint").alias("missing_value")))


def check_foreign_keys(fact_sales: DataFrame, inventory: DataFrame, dim_customer: DataFrame,
                       dim_product: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows whose references point at no dimension row (NULL passes); the calendar bounds date keys."""
    parts = [
        _orphans(fact_sales, "fact_sales", "sales_key", "customer_key", dim_customer, "customer_key"),
        _orphans(fact_sales, "fact_sales", "sales_key", "product_key", dim_product, "product_key"),
        _orphans(fact_sales, "fact_sales", "sales_key", "location_key", dim_location, "location_key"),
        _bad_days(fact_sales, "fact_sales", "sales_key", "date_key"),
        _orphans(inventory, "inventory_snapshots", "inventory_key", "product_key", dim_product, "product_key"),
        _orphans(inventory, "inventory_snapshots", "inventory_key", "location_key", dim_location, "location_key"),
        _bad_days(inventory, "inventory_snapshots", "inventory_key", "snapshot_date_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scorecard(column_findings: DataFrame, duplicates: DataFrame, orphans: DataFrame,
              validation: DataFrame) -> DataFrame:
    """Counts of findings per (table, check)."""
    rows = (column_findings.select("table_name", F.col("problem").alias("check_name"))
            .unionByName(duplicates.select("table_name", F.lit("duplicate_key").alias("check_name")))
            .unionByName(orphans.select("table_name", F.lit("orphan").alias("check_name")))
            .unionByName(validation.select(F.lit("sales_raw").alias("table_name"),
                                           F.col("reason").alias("check_name"))))
    return rows.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
