"""The warehouse's business functions for SQL users.

``register_functions`` creates session SQL functions with the same rules
as ``starmart.functions.rules``; Spark inlines SQL functions into the plan,
so they run JVM-side like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "discount_tier": """
        CREATE OR REPLACE TEMPORARY FUNCTION discount_tier(lifetime_value DECIMAL(15,2))
        RETURNS STRING
        RETURN CASE WHEN lifetime_value >= 50000 THEN 'PLATINUM' WHEN lifetime_value >= 20000 THEN 'GOLD'
                    WHEN lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END""",
    "spend_trend": """
        CREATE OR REPLACE TEMPORARY FUNCTION spend_trend(current_total DECIMAL(22,2), previous_total DECIMAL(22,2))
        RETURNS STRING
        RETURN CASE WHEN previous_total = 0 THEN 'NEW'
                    WHEN current_total > previous_total * 1.1 THEN 'GROWING'
                    WHEN current_total < previous_total * 0.9 THEN 'DECLINING' ELSE 'STABLE' END""",
    "stock_status": """
        CREATE OR REPLACE TEMPORARY FUNCTION stock_status(available INT, reorder_point INT)
        RETURNS STRING
        RETURN CASE WHEN available <= 0 THEN 'OUT_OF_STOCK' WHEN available <= reorder_point THEN 'LOW_STOCK'
                    ELSE 'IN_STOCK' END""",
}


def register_functions(spark: SparkSession) -> list[str]:
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    return list(FUNCTIONS)
