"""From raw documents to training tokens: filter, strip repeats, drop copies and leaks, encode.

Each stage reads what the one before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import bpe
from arenalytics.llm.decontamination import find_leaks
from arenalytics.llm.line_dedup import remove_repeated_lines
from arenalytics.llm.perplexity import quality_rules
from arenalytics.llm.queries import tokenizer_path
from arenalytics.llm.simhash import near_duplicates
from arenalytics.sources.tables import materialize, read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the whole row as its ``row key``: ids may be missing or shared."""
    return docs.withColumn("row key", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts of ``keyed`` rows, for an operator to judge under their keys."""
    return keyed.select(F.col("row key").alias("doc_id"), "text", "lang")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` less the rows whose key is a ``doc_id`` in ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("row key")).distinct()
    return keyed.join(gone, "row key", "left_anti").drop("row key")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    keyed = _keyed(docs)
    return _without(keyed, quality_rules(_by_key(keyed)).filter("NOT kept"))


def strip_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines that an earlier document holds. A document may be left with an empty text.

    Documents without an id come last.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row key")
    placed = _keyed(docs).withColumn("doc_id", place).drop("row key")
    stripped = remove_repeated_lines(placed).withColumn("doc_id", F.col("doc_id.doc_id"))
    return stripped.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates; documents without an id come last."""
    keyed = _keyed(docs)
    groups = near_duplicates(_by_key(keyed), shingle=3, radius=2).select(F.col("doc_id").alias("row key"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row key")
    placed = keyed.select("row key", place.alias("place")).distinct().join(groups.distinct(), "row key")
    first = placed.groupBy("component_id").agg(F.min("place").alias("place")).select("place.`row key`")
    # Rows that are equal in every column share a key.
    return keyed.join(first, "row key", "left_semi").dropDuplicates(["row key"]).drop("row key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = _keyed(docs)
    return _without(keyed, find_leaks(_by_key(keyed), read_table(spark, sf_dir, "benchmark")).filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text left, and the text that they decode to."""
    tokenizer = bpe.read_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", strip_repeated_lines),
    ("SimHash near-dedup", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
