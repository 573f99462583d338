"""One job per operator: each reads whole tables of a folder and returns a row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import bpe, byte_bpe, token_counts
from arenalytics.llm.decontamination import find_leaks
from arenalytics.llm.line_dedup import remove_repeated_lines
from arenalytics.llm.perplexity import COUNTS, quality_rules
from arenalytics.llm.quality_model import quality_scores
from arenalytics.llm.search import best_documents
from arenalytics.llm.secrets import find_secrets
from arenalytics.llm.simhash import near_duplicates
from arenalytics.llm.substring_dedup import remove_repeats
from arenalytics.llm.toxicity import toxicity_scores
from arenalytics.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if '://' in folder else f'file://{folder}'}/{name}"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold_of(n: int) -> Column:
    """The remainder of an id's checksum: splits rows for good into those to learn from and those to test on."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that a 50-word passage of an earlier document covers, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned quality score for each document."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    scored = quality_scores(docs, labels, held_out=_fold_of(4) == 2)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    judged = quality_rules(read_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "perplexity")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words of them, and of which items."""
    found = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def title_and_body_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and how they divide between its first line and the rest."""
    ranks = token_counts.read_ranks(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    text = F.col("text")
    fields = {
        "title": F.substring_index(text, "\n", 1),
        "body": F.when(F.contains(text, F.lit("\n")), F.expr("substr(text, instr(text, '\\n') + 1)")),
    }
    return token_counts.field_tokens(read_table(spark, sf_dir, "documents"), fields, ranks)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, if need be but for one word, and a digest of the rest."""
    kept = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, with digests of their ids and of the text they decode to."""
    return _token_digests(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def _token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    tokenizer = bpe.read_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    encoded = bpe.encode(docs, tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds, and where all spans lie."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, basic),
        _sha256(listed(F.filter("spans", lambda s: s["kind"].isin(*basic)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document, and the group of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, radius=2)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned toxicity score for each document."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    scored = toxicity_scores(docs, labels, held_out=_fold_of(5) == 0)
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "plain", "misspelled", "quoted"
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=10)


def byte_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level tokens of each document, with digests of their ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
