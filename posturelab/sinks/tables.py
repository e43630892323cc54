"""Idempotent table sinks on plain Parquet folders.

Plain Parquet has no merge, so each write goes to its own ``batch=<id>`` folder and
is overwritten as a whole when the same batch is written again (a retried
micro-batch converges).  Readers resolve the folders:

* :class:`KeyedTable` keeps, per key, the row of the latest version (later writes
  replace earlier ones, as an upsert would);
* :class:`InsertOnceTable` keeps, per key, the row written first (a record already
  present is never added again, as an append-only log with unique ids);
* :class:`StepTable` is written anew as a whole by every step of a stream, from what the step before left.

Readers resolve with one grouped aggregate per key, and the shuffle is keyed by the
table key.  A long-running stream writes one folder per micro-batch;
:meth:`KeyedTable.compact` writes the resolved rows once as a ``snapshot=<id>``
folder, and readers then read that snapshot plus only the later batch folders.
Nothing is deleted: older folders stay as they are and are simply no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch"
SNAPSHOT_PREFIX = "snapshot"
SEED_BATCH = -1


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def _written(spark: SparkSession, path: str, schema: str, after: int | None = None) -> DataFrame:
    full_schema = f"{schema}, {BATCH_COL} BIGINT"
    try:
        rows = spark.read.schema(full_schema).option("basePath", path).parquet(f"{path.rstrip('/')}/{BATCH_COL}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full_schema)
    # A filter on the partition column prunes the folders already in a snapshot.
    return rows if after is None else rows.where(F.col(BATCH_COL) > F.lit(after))


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the complete snapshot folders under ``path`` (listed through Hadoop's file system)."""
    try:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(f"{SNAPSHOT_PREFIX}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)
    except Exception:  # no JVM gateway (Spark Connect): read every batch folder
        return []


class KeyedTable:
    """A table where a later write of a key replaces the earlier row.

    ``order`` columns rank the versions of one key; the batch id breaks ties, so a
    later write wins.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], order: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.order = list(key), list(order)
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.columns).write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def seed(self, rows: DataFrame) -> None:
        """Stored rows that every later write may replace."""
        self.write(rows, SEED_BATCH)

    def all_versions(self, before: int | None = None) -> DataFrame:
        """Every row still to resolve: the latest snapshot and the batches written after it.

        With ``before``, only batches with a smaller id count.
        """
        snapshots = [i for i in _snapshot_ids(self.spark, self.path) if before is None or i < before]
        if snapshots:
            last = snapshots[-1]
            snapshot = self.spark.read.schema(f"{self.schema}, {BATCH_COL} BIGINT").parquet(
                f"{self.path.rstrip('/')}/{SNAPSHOT_PREFIX}={last}"
            )
            rows = snapshot.unionByName(_written(self.spark, self.path, self.schema, after=last))
        else:
            rows = _written(self.spark, self.path, self.schema)
        return rows if before is None else rows.where(F.col(BATCH_COL) < F.lit(before))

    def _resolved(self, before: int | None = None) -> DataFrame:
        rank = F.struct(*[F.coalesce(F.col(c), F.lit(-(2**63)).cast("bigint")) for c in self.order], F.col(BATCH_COL))
        value = F.struct(*[c for c in self.columns if c not in self.key], F.col(BATCH_COL))
        latest = self.all_versions(before).groupBy(*self.key).agg(F.max_by(value, rank).alias("_row"))
        return latest.select(
            *[F.col(c) if c in self.key else F.col(f"_row.{c}").alias(c) for c in self.columns],
            F.col(f"_row.{BATCH_COL}").alias(BATCH_COL),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """The present rows, or those before the batch ``before`` was written."""
        return self._resolved(before).select(*self.columns)

    def seeded(self) -> DataFrame:
        """The stored rows that :meth:`seed` has written."""
        return _written(self.spark, self.path, self.schema).where(F.col(BATCH_COL) == F.lit(SEED_BATCH)).select(*self.columns)

    def compact(self) -> int | None:
        """Writes the resolved rows, with the batch each came from, as a snapshot of every
        batch written so far; returns the snapshot id (None when nothing is written)."""
        top = self.all_versions().agg(F.max(BATCH_COL).alias("m")).first()["m"]
        if top is None:
            return None
        snapshots = _snapshot_ids(self.spark, self.path)
        if snapshots and snapshots[-1] >= top:
            return snapshots[-1]  # nothing written since the last snapshot
        self._resolved().write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{SNAPSHOT_PREFIX}={top}")
        return int(top)


class InsertOnceTable:
    """A table that keeps the first row written under each key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark, self.path, self.schema = spark, path, schema
        self.key = list(key)
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def existing_keys(self, before_batch: int | None = None) -> DataFrame:
        rows = _written(self.spark, self.path, self.schema)
        if before_batch is not None:
            rows = rows.where(F.col(BATCH_COL) < F.lit(before_batch))
        return rows.select(*self.key)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Writes the rows whose key was not written by an earlier batch."""
        new = rows.select(*self.columns).join(self.existing_keys(batch_id), self.key, "left_anti")
        new.write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def seed(self, rows: DataFrame) -> None:
        """Stored rows, kept as they are (rows repeating a key included)."""
        rows.select(*self.columns).write.mode("overwrite").parquet(_batch_path(self.path, SEED_BATCH))

    def read(self) -> DataFrame:
        rows = _written(self.spark, self.path, self.schema)
        seeded = rows.where(F.col(BATCH_COL) == F.lit(SEED_BATCH)).select(*self.columns)
        later = rows.where(F.col(BATCH_COL) != F.lit(SEED_BATCH))
        first = F.min_by(F.struct(*[c for c in self.columns if c not in self.key]), F.col(BATCH_COL))
        appended = (
            later.join(seeded.select(*self.key).distinct(), self.key, "left_anti")
            .groupBy(*self.key)
            .agg(first.alias("_row"))
            .select(*[F.col(c) if c in self.key else F.col(f"_row.{c}").alias(c) for c in self.columns])
        )
        return seeded.unionByName(appended)


class StepTable:
    """What a stream carries from one micro-batch to the next, as a table that each micro-batch writes anew.

    A repeated micro-batch starts again from what the one before it left.  Versions that are two steps old and were
    written by this object are removed, so the table takes as much room as its present content.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._own: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """The version of the preceding micro-batch; empty before the first one."""
        if not batch_id:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(_batch_path(self.path, batch_id - 1))

    def latest(self) -> DataFrame:
        """The version written last; empty if there is none."""
        rows = _written(self.spark, self.path, self.schema)
        last = rows.agg(F.max(BATCH_COL).alias("last")).first()["last"]
        return rows.where(F.col(BATCH_COL) == F.lit(last)).drop(BATCH_COL)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Writes the version of this micro-batch and returns it as written."""
        path = _batch_path(self.path, batch_id)
        rows.write.mode("overwrite").parquet(path)
        if batch_id not in self._own:
            self._own.append(batch_id)
        return self.spark.read.schema(self.schema).parquet(path)

    def forget(self, batch_id: int) -> None:
        """Removes the versions written by this object that no micro-batch from ``batch_id`` on reads."""
        jvm = self.spark.sparkContext._jvm
        for old in [b for b in self._own if b < batch_id - 1]:
            path = jvm.org.apache.hadoop.fs.Path(_batch_path(self.path, old))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._own.remove(old)
