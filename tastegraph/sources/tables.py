"""Declared schemas of the review-site tables and a reader that enforces them.

Reading with a declared schema keeps column pruning and predicate pushdown at the Parquet scan and
fails fast when a file's columns do not have the expected types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tastegraph.session import hadoop_path

# The eleven compliment counters of a reviewer profile, in the order the job adds them up.
COMPLIMENT_COLUMNS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _struct(
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", DoubleType()),
    ("rated_at", TimestampNTZType()),
)

REQUESTS = _struct(
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", DoubleType()),
)

REVIEWERS = _struct(
    ("user_id", StringType()),
    ("name", StringType()),
    ("average_stars", DoubleType()),
    ("review_count", LongType()),
    ("fans", LongType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    *[(c, LongType()) for c in COMPLIMENT_COLUMNS],
    ("member_since", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

VENUES = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("attributes", MapType(StringType(), StringType(), True)),
    ("categories", StringType()),
    ("updated_at", TimestampNTZType()),
)

CHECKINS = _struct(("business_id", StringType()), ("time", StringType()))

PHOTOS = _struct(
    ("photo_id", StringType()),
    ("business_id", StringType()),
    ("caption", StringType()),
    ("label", StringType()),
)

TIPS = _struct(
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("text", StringType()),
    ("date", TimestampNTZType()),
    ("likes", LongType()),
)

RATING_LINES = _struct(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

RECORD_LINES = _struct(("kind", StringType()), ("line", StringType()))

SCHEMAS: dict[str, StructType] = {
    "ratings": RATINGS,
    "requests": REQUESTS,
    "reviewers": REVIEWERS,
    "venues": VENUES,
    "checkins": CHECKINS,
    "photos": PHOTOS,
    "tips": TIPS,
    "rating_lines": RATING_LINES,
    "record_lines": RECORD_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the Parquet table ``path`` lacks, and return the table.

    A repeated or resumed run adds nothing twice. Of the stored rows only the key columns are read.
    """
    spark = rows.sparkSession
    files, table = hadoop_path(spark, path)
    if files.exists(table):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read table ``name`` as a stream of its files.

    The glob matches ``<name>.parquet`` whether it is one file or a folder of part files, so new
    files landing in the folder become new micro-batches.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(table_path(tables_dir, name) + "*")
    )
