"""Parquet readers with the declared schemas.

Every table lives as ``<base_dir>/<name>.parquet`` (a file or a folder).
Reading with an explicit schema skips inference and keeps a drifting file
from silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    ddl = schemas.TABLES.get(name)
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(path)


class Warehouse:
    """Named access to the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        # days and hours are those of UTC, and repeated JSON members are valid, in any session
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
