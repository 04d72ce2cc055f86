"""Where the warehouse keeps the tables its jobs write.

Layout under one root folder (shared storage on a cluster):

* ``fact_sales/partition_name=<range>/date_key=<day>/``  the sales fact in its six date ranges, by day
* ``agg_daily_sales/date_key=<day>/``      the daily rollup
* ``dim_customer/version-<n>/``, ``dim_product/version-<n>/``  dimensions, the latest complete version counts
* ``fact_inventory/snapshot_date_key=<day>/``, ``fact_web_events/partition_name=<range>/``
* ``audit_log/``, ``etl_log/``             append-only logs
* ``quarantine/<table>/``                  rows set aside by loads, with their reason
* ``_staging/<run>/``                      intermediate copies of one run

Parquet has no transactions.  A job therefore lands everything it will change
complete in ``_staging``, then writes one small list of these changes under
``_commits/<run>``.  That list decides: without it nothing has happened, and
once it is there, the changes are carried out, by the next job if this one stops
midway.  Each of them can be repeated without harm.  One job writes to a store at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ETL_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_unchanged", T.LongType()),
    T.StructField("days_rewritten", T.ArrayType(T.IntegerType())),
])


# Every changed row is written twice, staged and in place, so the files are packed tightly.
COMPRESSION = "zstd"
# Folders of a table that is replaced whole, by version number.
VERSION = "version-"


@dataclass
class Change:
    """One table's part of a commit, read from ``staged`` (a copy in the run's staging folder).

    ``kind`` is ``days`` (replace the partitions that the copy holds, and empty
    the folders in ``cleared``), ``whole`` (the table's next version) or ``rows`` (add rows to a log).
    A copy that is ``placed`` holds each partition in few files already; of one with more than the
    table needs, only ``columns`` are taken.
    """

    kind: str
    table: str
    staged: str
    partitions: list[str] = field(default_factory=list)
    sort: list[str] = field(default_factory=list)
    cleared: list[str] = field(default_factory=list)
    version: int = 0
    placed: bool = False
    columns: list[str] = field(default_factory=list)


class Store:
    """The written side of the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.finish_open_commits()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _files(self, name: str):
        """Hadoop's file system and path of ``name``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        files, path = self._files(name)
        return files.exists(path)

    def mark(self, name: str) -> None:
        """Write an empty file."""
        files, path = self._files(name)
        files.create(path, True).close()

    def read(self, name: str) -> DataFrame:
        """A stored table; of one that is replaced whole, the latest complete version."""
        version = self._version(name)
        return self.spark.read.parquet(self.path(name) + (f"/{VERSION}{version}" if version else "")).drop("commit_id")

    def standing(self, name: str, given: DataFrame) -> DataFrame:
        """The stored table, or ``given`` while the store has none."""
        return self.read(name) if self.exists(name) else given

    def _version(self, name: str) -> int:
        """Number of the latest version of ``name`` that was written to its end; 0 if it has none."""
        files, done = self._files(f"{name}/{VERSION}*/_SUCCESS")
        return max((int(f.getPath().getParent().getName()[len(VERSION):]) for f in files.globStatus(done) or []), default=0)

    # -- commits -----------------------------------------------------------
    def committed(self, name: str) -> bool:
        """Whether the changes of this name count."""
        return self.exists(f"_commits/{name}/_SUCCESS")

    def commit(self, run_id: str, changes: list[Change], name: str | None = None) -> None:
        """Make all ``changes``, staged by ``run_id``, count at once, then carry them out.

        A ``name`` other than the run's lets a job that is started again see what it has done.
        """
        for change in changes:
            if change.kind == "whole":
                change.version = self._version(change.table) + 1
        rows = [(run_id, json.dumps(asdict(change))) for change in changes]
        (self.spark.createDataFrame(rows, "run_id string, change string").coalesce(1)
         .write.mode("append").parquet(self.path(f"_commits/{name or run_id}")))
        self._carry_out(name or run_id, run_id, changes)

    def finish_open_commits(self) -> None:
        """Carry out what stopped runs had committed."""
        files, listed = self._files("_commits/*/*")
        found: dict[str, set[str]] = {}
        for file in files.globStatus(listed) or []:
            found.setdefault(file.getPath().getParent().getName(), set()).add(file.getPath().getName())
        for name, marks in found.items():
            if "_SUCCESS" in marks and "_DONE" not in marks:
                rows = self.spark.read.parquet(self.path(f"_commits/{name}")).collect()
                self._carry_out(name, rows[0].run_id, [Change(**json.loads(row.change)) for row in rows])

    def _carry_out(self, name: str, run_id: str, changes: list[Change]) -> None:
        for change in changes:
            rows = self.spark.read.parquet(self.path(f"_staging/{run_id}/{change.staged}")).select(*change.columns or "*")
            if change.kind == "days":
                self.overwrite_partitions(rows, change.table, change.partitions, change.sort, placed=change.placed)
                for folder in change.cleared:
                    if self.exists(f"{change.table}/{folder}"):
                        rows.drop(*change.partitions).limit(0).write.mode("overwrite").parquet(self.path(f"{change.table}/{folder}"))
            elif change.kind == "whole":
                rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.path(change.table)}/{VERSION}{change.version}")
            else:
                rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(f"{change.table}/commit_id={name}"))
        self.mark(f"_commits/{name}/_DONE")

    # -- staging -----------------------------------------------------------
    def new_run(self) -> str:
        return f"run-{uuid.uuid4().hex[:16]}"

    def stage(self, df: DataFrame, run_id: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` under this run's staging folder and read it back.

        The copy fixes the rows once (nondeterministic inputs are not
        recomputed), cuts lineage, and survives lost executors.
        """
        target = self.path(f"_staging/{run_id}/{name}")
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def drop_run(self, run_id: str) -> None:
        """Remove the staging folder this run created."""
        files, path = self._files(f"_staging/{run_id}")
        files.delete(path, True)

    # -- writes ------------------------------------------------------------
    def overwrite_partitions(self, df: DataFrame, name: str, partition_col: str | list[str],
                             sort_cols: list[str] | None = None, files_per_partition: int | None = None,
                             placed: bool = False) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite).

        Rows are range-partitioned on (partition columns, sort columns) so a
        large partition is written by many tasks, each file sorted.  Rows that
        are ``placed`` lie that way already and are not moved again.
        """
        n = files_per_partition or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
        keys = parts + (sort_cols or [])
        ((df if placed else df.repartitionByRange(n, *keys)).sortWithinPartitions(*keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*parts).parquet(self.path(name)))

    def build(self, df: DataFrame, name: str, partitions: list[str], sort_cols: list[str], placed: bool = False) -> None:
        """Write a partitioned table for the first time, or anew; it counts as built once it is whole."""
        self.overwrite_partitions(df, name, partitions, sort_cols, placed=placed)
        self.mark(f"{name}/_WHOLE")

    def built(self, name: str) -> bool:
        return self.exists(f"{name}/_WHOLE")

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as the table's next version; readers stay with the last one until it is complete."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{VERSION}{self._version(name) + 1}")

    def not_quarantined(self, rejected: DataFrame, table: str, run_id: str) -> DataFrame:
        """The rejected rows that no other run has set aside before."""
        name = f"quarantine/{table}"
        if not self.exists(name):
            return rejected
        return rejected.exceptAll(self.read(name).where(F.col("run_id") != run_id).select(*rejected.columns))

    def quarantine(self, rejected: DataFrame, table: str, run_id: str) -> None:
        """Keep rejected rows that no other run has set aside before."""
        self.not_quarantined(rejected, table, run_id).write.mode("overwrite").parquet(self.path(f"quarantine/{table}/run_id={run_id}"))

    def log_row(self, run_id: str, process: str, start: dt.datetime, processed: int, inserted: int, updated: int,
                rejected: int, status: str, unchanged: int | None = None, days: list[int] | None = None) -> DataFrame:
        """One row for ``etl_log``."""
        end = dt.datetime.now(dt.timezone.utc)
        row = (run_id, process, start, end, processed, inserted, updated, rejected, status, unchanged, days)
        return self.spark.createDataFrame([row], ETL_LOG_SCHEMA).coalesce(1)

    def log_run(self, run_id: str, *facts) -> None:
        """Log a run whose data is in place; logging it again replaces its row."""
        self.log_row(run_id, *facts).write.mode("overwrite").parquet(self.path(f"etl_log/commit_id={run_id}"))

    def logged(self, run_id: str) -> bool:
        """True when ``run_id`` already has an etl_log row (a replayed batch)."""
        return self.exists("etl_log") and not self.read("etl_log").filter(F.col("run_id") == run_id).isEmpty()
