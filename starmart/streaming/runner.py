"""Starting, driving and reading back the warehouse streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.store import Store


def read_arrivals(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``.

    A batch takes all files that have landed since the last one, so an arrival
    may be written by many tasks and its files may come in any order.
    """
    return spark.readStream.schema(schemas.TABLES[table]).parquet(landing_dir)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
                        name: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    A later call with the same checkpoint resumes after the last committed
    batch.  For continuous running use ``trigger(processingTime=...)``
    with the same handler and checkpoint.
    """
    query = (stream.writeStream.queryName(name).outputMode(output_mode)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def write_batch(df: DataFrame, store: Store, name: str, batch_id: int) -> None:
    """Write one batch's rows under ``name/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(store.path(f"{name}/batch_id={batch_id}"))


def read_batches_before(store: Store, name: str, batch_id: int) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``name``; None when there are none."""
    if not store.exists(name):
        return None
    df = store.read(name)
    return df.where(F.col("batch_id") < batch_id)


def latest_snapshot_before(store: Store, name: str, batch_id: int) -> DataFrame | None:
    """The full-state snapshot written by the newest batch before ``batch_id``."""
    if not store.exists(name):
        return None
    df = store.read(name)
    newest = df.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return df.where(F.col("batch_id") == newest).drop("batch_id")


class BucketedState:
    """Stream state kept as versioned hash buckets: ``<name>/bucket=<b>/batch_id=<n>``.

    A batch rewrites only the buckets holding keys it touches, as a new
    version tagged with its batch id; readers take, per bucket, the newest
    version before the batch that is running.  Work per batch follows the
    keys it touches, not the size of the whole state, and a replayed batch
    rebuilds the same versions from the same inputs.  ``initial`` supplies
    buckets no batch has written yet.
    """

    def __init__(self, store: Store, name: str, key_cols: list[str], buckets: int = 64,
                 initial: DataFrame | None = None):
        self.store, self.name, self.key_cols, self.buckets, self.initial = store, name, key_cols, buckets, initial

    def bucket_of(self) -> "F.Column":
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.key_cols]), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """Buckets holding any of ``keys`` (bounded by the bucket count)."""
        return sorted(r[0] for r in keys.select(self.bucket_of().alias("b")).distinct().collect())

    def _versions(self, batch_id: int, buckets: list[int] | None) -> dict[int, int]:
        if not self.store.exists(self.name):
            return {}
        parts = self.store.read(self.name).select("bucket", "batch_id").where(F.col("batch_id") < batch_id)
        if buckets is not None:
            parts = parts.where(F.col("bucket").isin(buckets))
        return {r[0]: r[1] for r in parts.groupBy("bucket").agg(F.max("batch_id")).collect()}

    def current(self, batch_id: int, buckets: list[int] | None = None) -> DataFrame | None:
        """The state of ``buckets`` (all when None) as of the batches before ``batch_id``."""
        versions = self._versions(batch_id, buckets)
        parts = []
        if versions:
            cond = None
            for b, v in versions.items():
                c = (F.col("bucket") == b) & (F.col("batch_id") == v)
                cond = c if cond is None else cond | c
            parts.append(self.store.read(self.name).where(cond).where(F.col("_present"))
                         .drop("bucket", "batch_id", "_present"))
        if self.initial is not None:
            wanted = set(range(self.buckets)) if buckets is None else set(buckets)
            fresh = sorted(wanted - set(versions))
            if fresh:
                parts.append(self.initial.where(self.bucket_of().isin(fresh)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def final(self, schema: str) -> DataFrame:
        """The state after all batches with the columns of ``schema``; no rows when nothing has arrived yet."""
        found = self.current(1 << 62)
        empty = self.store.spark.createDataFrame([], schema)
        return empty if found is None else found.select(*empty.columns)

    def write(self, df: DataFrame, batch_id: int, buckets: list[int]) -> None:
        """Store ``df``, the full new content of ``buckets``, as this batch's version of them.

        Every listed bucket gets a marker row, so a bucket that became empty
        is recorded as empty rather than falling back to an older version.
        """
        spark = df.sparkSession
        rows = df.withColumn("bucket", self.bucket_of()).withColumn("_present", F.lit(True))
        markers = spark.createDataFrame([(b, False) for b in buckets], "bucket int, _present boolean")
        (rows.unionByName(markers, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id))
         .repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(self.store.path(self.name)))
