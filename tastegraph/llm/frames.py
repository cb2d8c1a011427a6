"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.session import new_scratch_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back.

    Later steps then start from the written table: lost executors do not bring back the work that
    made it, and an expensive step used twice runs once.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Keep every input column inside the struct ``row`` beside the named working columns.

    Working columns can then have any name without clashing with the caller's columns.
    """
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpacked(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo ``packed``: the input columns, then the results, which replace columns of the same name."""
    kept = [f for f in df.schema["row"].dataType.names if f not in columns]
    return df.select(*[F.col("row").getField(f).alias(f) for f in kept], *[c.alias(n) for n, c in columns.items()])


def without(df: DataFrame, column: str, unwanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose value in ``column`` is not in the one column of ``unwanted``; columns can have any name."""
    work = packed(df, key=df[column])
    values = unwanted.toDF("unwanted")
    return unpacked(work.join(values, work["key"].eqNullSafe(values["unwanted"]), "left_anti"))


def free_shuffles(df: DataFrame) -> None:
    """Let Spark delete the files of finished shuffles now.

    It does so when the driver's memory is searched for unused objects, which may not happen for the rest of a job.
    """
    df.sparkSession.sparkContext._jvm.System.gc()


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
