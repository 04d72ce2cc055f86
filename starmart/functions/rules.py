"""Business rules of the warehouse as Column expressions.

These stay JVM-side and inside whole-stage code generation; no Python UDF
is involved.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount tier lower bounds on lifetime value, inclusive, highest first.
TIER_BOUNDS = [(Decimal("50000"), "PLATINUM"), (Decimal("20000"), "GOLD"), (Decimal("5000"), "SILVER")]
TIER_DEFAULT = "BRONZE"

# Spend-trend thresholds relative to the previous period.
GROWING_ABOVE = Decimal("1.1")
DECLINING_BELOW = Decimal("0.9")


def discount_tier(lifetime_value: Column) -> Column:
    """PLATINUM / GOLD / SILVER / BRONZE; a NULL value falls through to BRONZE."""
    expr = None
    for bound, name in TIER_BOUNDS:
        cond = lifetime_value >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(TIER_DEFAULT)


def spend_trend(current_total: Column, previous_total: Column) -> Column:
    """NEW when there was nothing before, else GROWING / DECLINING / STABLE."""
    return (F.when(previous_total == 0, "NEW")
            .when(current_total > previous_total * F.lit(GROWING_ABOVE), "GROWING")
            .when(current_total < previous_total * F.lit(DECLINING_BELOW), "DECLINING")
            .otherwise("STABLE"))


def stock_status(available: Column, reorder_point: Column) -> Column:
    """OUT_OF_STOCK / LOW_STOCK / IN_STOCK; a comparison with NULL falls through."""
    return (F.when(available <= 0, "OUT_OF_STOCK")
            .when(available <= reorder_point, "LOW_STOCK")
            .otherwise("IN_STOCK"))


def mean_money(col: Column | str, precision: int = 16, scale: int = 6) -> Column:
    """Exact decimal mean, rounded half up to ``scale`` decimals.

    The input is widened to decimal(12,2) first so Spark takes its exact
    decimal average rather than the double shortcut it uses for narrow
    decimals.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("decimal(12,2)")).cast(f"decimal({precision},{scale})")
