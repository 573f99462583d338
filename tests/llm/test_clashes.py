"""Columns with clashing names, and very long gaps in texts."""

from arenalytics.llm import token_counts
from arenalytics.llm.decontamination import find_leaks
from tests.llm.test_byte_bpe import library
from pyspark.sql import functions as F


def test_leaks_with_a_column_called_id(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, passage, "x"), (2, "other words", "y")], "doc_id long, text string, id string")
    items = spark.createDataFrame([(7, passage, "x")], "item_id long, text string, id string")
    assert {r.doc_id: r.n_hit for r in find_leaks(docs, items).collect()} == {1: 11, 2: 0}


def test_fields_with_very_long_gaps(spark):
    ranks, encoding = library()
    rows = [(1, "a b", " " * 1_000_000 + "x y"), (2, "\n" * 1_000_000, "end"), (3, "it's", "a" + " " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, title string, body string")
    fields = {"title": F.col("title"), "body": F.col("body")}
    got = {r.doc_id: r for r in token_counts.field_tokens(docs, fields, ranks).collect()}
    assert got[3].n_tokens == len(encoding.encode_ordinary("it's\na" + " " * 9000))
    longest = max(len(encoding.decode_single_token_bytes(i)) for i in range(50256) if encoding.decode([i]).isspace())
    assert got[1].n_tokens >= 1_000_000 // longest and all(r.n_tokens == r.title_tokens + r.body_tokens + r.between_tokens for r in got.values())
