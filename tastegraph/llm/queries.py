"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, tables_dir)`` per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.chunks import repeated_passages
from tastegraph.llm.decontamination import find_contamination
from tastegraph.llm.fingerprints import compare_with_next
from tastegraph.llm.jaccard_join import similar_groups
from tastegraph.llm.licenses import find_licenses
from tastegraph.llm.mixing import sample_counts
from tastegraph.llm.packing import pack_documents
from tastegraph.llm.personal_data import ALWAYS, find_personal_data
from tastegraph.llm.secrets import scan_secrets
from tastegraph.llm.spans import listed
from tastegraph.llm.substrings import remove_repeats
from tastegraph.llm.token_alignment import align_tokenizers, weigh_links
from tastegraph.llm.toxicity import score_toxicity

FIXED_SECRETS = ("assign", "access", "hex")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _span_digest(scanned: DataFrame, column: str, fixed: tuple[str, ...]) -> DataFrame:
    """Count the spans of every fixed kind and list all spans; the digest covers the fixed kinds."""
    spans = F.col(column)
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in fixed]
    base = F.filter(spans, lambda s: s["kind"].isin(*fixed))
    return scanned.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed kind, a digest of these spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_digest(scan_secrets(docs), "secrets", FIXED_SECRETS)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per fixed kind, a digest of these spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_digest(find_personal_data(docs), "personal_data", ALWAYS)


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    counted = sample_counts(read_table(spark, tables_dir, "documents"))
    return counted.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether a twentieth of the words or more is hit."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: 4-word shingles with a Jaccard similarity of 85 % or more."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"))


def repeated_substring_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has too."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how much they and the next document's are alike."""
    return compare_with_next(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of a document that documents with smaller ids have too, with the ids of the first ones."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, is held out from the labels."""
    held_out = lambda column: F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels.filter(~held_out("id")))
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, with the share of each notice's words that is there."""
    return find_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens: one row per piece, with a checksum of its tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), file, end_id=2)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how usual its links are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
