"""A keyed table kept current by streaming micro-batches.

Each micro-batch writes its rows into its own folder ``batch_id=<n>`` of the table, replacing that folder if the batch is
replayed after a failure, so a batch's effect is applied exactly once. The current table is put together when it is read, with
a partial aggregate: the row with the highest ``batch_id`` per key, or the sums per key where batches hold changes.

Every ``MERGE_EVERY`` batches the table so far is written to ``_merged/last_batch=<n>``, and readers take the latest complete one
and the batches after it, so reads do not slow down with the number of batches. Only finished batches are merged and nothing
is deleted, so a crash while merging loses nothing: readers go on with the former state. Folders of merged batches
are no longer read; the table's owner can remove them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.session import hadoop_path

MERGE_EVERY = 50


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, replacing an earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def _numbers(spark: SparkSession, folder: str, name: str, marker: str = "") -> list[int]:
    """Numbers ``n`` of the subfolders ``<name>=<n>``, ascending; with ``marker``, of those that have this file."""
    files, path = hadoop_path(spark, folder)
    if not files.exists(path):
        return []
    found = [status.getPath().getName() for status in files.listStatus(path)]
    numbers = sorted(int(f.split("=")[1]) for f in found if f.startswith(f"{name}="))
    return [n for n in numbers if not marker or files.exists(hadoop_path(spark, f"{folder}/{name}={n}/{marker}")[1])]


def parts_to_read(spark: SparkSession, table_path: str, before: int | None = None) -> tuple[int | None, list[int]]:
    """The last batch of the merged state to read, if any, and the batches after it, up to but without ``before``."""
    merged = [n for n in _numbers(spark, f"{table_path}/_merged", "last_batch", "_SUCCESS") if before is None or n < before]
    last = merged[-1] if merged else None
    batches = _numbers(spark, table_path, "batch_id")
    return last, [n for n in batches if (last is None or n > last) and (before is None or n < before)]


def read_history(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The merged state and the rows of later batches, with their ``batch_id``."""
    last, batches = parts_to_read(spark, table_path, before)
    rows = None
    if batches:
        folders = [f"{table_path}/batch_id={n}" for n in batches]
        rows = spark.read.option("basePath", table_path).parquet(*folders).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if last is not None:
        merged = spark.read.parquet(f"{table_path}/_merged/last_batch={last}").withColumn("batch_id", F.lit(last).cast("bigint"))
        rows = merged if rows is None else merged.unionByName(rows)
    if rows is None:
        raise FileNotFoundError(f"no batch of {table_path} has been written yet")
    return rows


def read_current(spark: SparkSession, table_path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row per key across all batches, without the ``batch_id`` column."""
    history = read_history(spark, table_path, before)
    values = [c for c in history.columns if c not in keys and c != "batch_id"]
    latest = history.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_summed(spark: SparkSession, table_path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The sum of every value per key, for tables whose batches hold changes, one row per key in each."""
    history = read_history(spark, table_path, before)
    last, batches = parts_to_read(spark, table_path, before)
    if len(batches) + (last is not None) == 1:
        return history.drop("batch_id")
    return history.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in history.columns if c not in keys and c != "batch_id"])


def merge_finished(
    spark: SparkSession,
    table_path: str,
    keys: list[str],
    batch_id: int,
    read: Callable[..., DataFrame] = read_current,
    every: int | None = None,
) -> None:
    """At the start of every ``every``-th batch, write the state of all batches before it as one table."""
    target = f"{table_path}/_merged/last_batch={batch_id - 1}"
    if batch_id == 0 or batch_id % (every or MERGE_EVERY):
        return
    files, done = hadoop_path(spark, f"{target}/_SUCCESS")
    if not files.exists(done):
        read(spark, table_path, keys, before=batch_id).write.mode("overwrite").parquet(target)


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of an append-only batch table, without the ``batch_id`` column."""
    return spark.read.parquet(table_path).drop("batch_id")
