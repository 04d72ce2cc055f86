"""The warehouse's string comparison rule.

Natural keys and customer attributes compare ignoring case, accents and
trailing spaces.  Spark expresses that as the ICU collation
``UNICODE_CI_AI_RTRIM``; joins and groupings on collated columns hash the
collation key, so they still partition and shuffle like plain keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WAREHOUSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(col: Column | str) -> Column:
    """``col`` under the warehouse collation, for joins, grouping and equality."""
    return F.collate(F.col(col) if isinstance(col, str) else col, WAREHOUSE_COLLATION)


def representatives(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with the values of ``columns`` replaced so that equal means equal under the collation.

    Of all distinct values in these columns that the collation calls equal,
    the smallest stands for the others.  ``key`` must be unique; NULLs stay.
    """
    cells = (rows.select(key, F.posexplode(F.array(*columns)).alias("_at", "_value")).where(F.col("_value").isNotNull()))
    values = cells.select("_value").distinct()
    smallest = F.min("_value").over(Window.partitionBy(collated("_value")))
    chosen = (cells.join(values.withColumn("_chosen", smallest), "_value")
              .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_at", "_chosen"))).alias("_cells")))
    return (rows.drop(*columns).join(chosen, key, "left")
            .select(*[c for c in rows.columns if c not in columns],
                    *[F.try_element_at("_cells", F.lit(i)).alias(c) for i, c in enumerate(columns)]))
