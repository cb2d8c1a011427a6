"""Very long texts, and documents whose columns have the names of working columns. Texts, keys and addresses are made up."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastegraph.llm import personal_data, secrets, spans

KEY = "q7Rk2Zp9Xv4Lm8Tn3Wb6Yc1H"


def test_running_totals(spark):
    for size in (1, 2, 3, 10, 17, 100):
        numbers = [i * 7 % 5 for i in range(size)]
        row = spark.createDataFrame([(numbers,)], "n array<int>").select(spans.running_totals(F.col("n"))).first()
        assert row[0] == [sum(numbers[:i]) for i in range(size)]


def test_secrets_beside_words(spark):
    texts = {
        f"example/{KEY}": 1,
        KEY: 1,
        "kJhGqWeRtYuIoPaSdFgHzXcVbNm": 1,
        f"{KEY[:13]}EXAMPLEKEY": 0,
        "getElementByIdentifier-in-a-box": 0,
        "documentation/of/theNewInterface": 0,
        "-".join(["word"] * 100_000): 0,
    }
    found = secrets.scan_secrets(spark.createDataFrame(list(texts.items()), "text string, n int")).collect()
    for row in found:
        assert len([s for s in row.secrets if s.kind == "entropy_base64"]) == row.n, row.text[:60]
        assert all(row.text[s.start : s.end] == s.value for s in row.secrets)


def test_many_matches_in_one_text(spark):
    text = " ".join(f"a{i}@example.com" for i in range(20_000))
    started = time.monotonic()
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert len(row.personal_data) == 20_000 and all(text[s.start : s.end] == s.value for s in row.personal_data[::997])
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("stage", range(5))
def test_stages_keep_all_columns(spark, data_root, stage):
    name, function = corpus_pipeline.STAGES[stage]
    d = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    more = {c: F.lit("own") for c in ("label", "toxic_id", "extra_id", "bad_id", "copy", "id", "key", "unwanted", "row")}
    out = function(spark, docs.withColumns(more), d)
    assert out.columns[: len(docs.columns) + len(more)] == [*docs.columns, *more]
    assert out.filter(" or ".join(f"{c} != 'own'" for c in more)).count() == 0 and out.count() > 0
