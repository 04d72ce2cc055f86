"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, key_from_date


def date_dimension(spark: SparkSession, start: dt.date | str, end: dt.date | str, fiscal_start_month: int = 1,
                   holidays: list[dt.date] | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``.

    ISO week numbers; day_of_week counts Sunday as 1; Saturday and Sunday
    are weekend days; names are full English names.  The fiscal year starts
    in ``fiscal_start_month`` and is named for the calendar year it ends in.
    ``holidays`` marks is_holiday (none by default).
    """
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    d = F.col("date")
    months_in = F.pmod(F.month(d) - F.lit(fiscal_start_month), F.lit(12))
    fiscal_year = F.year(d) if fiscal_start_month == 1 else \
        F.when(F.month(d) >= fiscal_start_month, F.year(d) + 1).otherwise(F.year(d))
    holiday = F.col("date").isin([as_date(h) for h in holidays]) if holidays else F.lit(False)
    return (spark.range(max(days, 0))
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
            .select(key_from_date(d).alias("date_key"), "date", F.year(d).alias("year"),
                    F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week"),
                    F.dayofmonth(d).alias("day_of_month"), F.dayofweek(d).alias("day_of_week"),
                    F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).isin(1, 7).alias("is_weekend"),
                    holiday.alias("is_holiday"), fiscal_year.cast("int").alias("fiscal_year"),
                    (F.floor(months_in / 3) + 1).cast("int").alias("fiscal_quarter")))
