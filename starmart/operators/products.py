"""Product dimension rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import as_date


def product_status(dim_product: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Deactivate products discontinued on or before ``as_of``; never reactivate."""
    discontinued = F.col("discontinue_date").isNotNull() & (F.col("discontinue_date") <= F.lit(as_date(as_of)))
    return dim_product.select("product_key", "product_id", "discontinue_date",
                              F.col("is_active").alias("was_active"),
                              F.when(discontinued, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"))


def apply_product_status(dim_product: DataFrame, as_of, now) -> DataFrame:
    """The dimension with flags applied; rows whose flag changed get ``updated_at = now``."""
    status = product_status(dim_product, as_of).select("product_key", F.col("is_active").alias("_active"))
    joined = dim_product.join(status, "product_key", "inner")
    flipped = ~F.col("is_active").eqNullSafe(F.col("_active"))
    cols = [F.col("_active").alias(c) if c == "is_active" else
            F.when(flipped, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c) if c == "updated_at" else
            F.col(c) for c in dim_product.columns]
    return joined.select(*cols)
