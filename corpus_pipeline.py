"""The corpus pipeline: from raw documents to a clean, mixed training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents for the next one. ``run`` writes every
stage's result as Parquet and reads it again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.decontamination import drop_contaminated
from tastegraph.llm.frames import saved
from tastegraph.llm.jaccard_join import keep_one_of_each_group
from tastegraph.llm.mixing import mix_sources
from tastegraph.llm.queries import read_table
from tastegraph.llm.secrets import redact_secrets
from tastegraph.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the labelled examples mark as toxic."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return drop_toxic(docs, labels)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 5-word shingles with a Jaccard similarity of 0.8 or more."""
    return keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker; ``n_chars`` follows the new text."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else redacted


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("secrets", secrets),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
