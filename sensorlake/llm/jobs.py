"""Text jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

Every job applies one operator to its whole table and returns one row per input
row, with long texts and lists reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.byte_pair_encoding import encode_texts
from sensorlake.llm.decontamination import benchmark_passages
from sensorlake.llm.language_model import language_scores
from sensorlake.llm.license_scans import license_scan
from sensorlake.llm.line_labels import fit_line_labels, line_quality
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.personal_data import KINDS, fit_personal_data
from sensorlake.llm.personal_data import personal_data as find_personal_data
from sensorlake.llm.quality_classifier import KEEP_FROM, fit_quality, held_out, quality_scores
from sensorlake.llm.repeated_passages import cut_repeated_passages
from sensorlake.llm.sharding import kd_shards
from sensorlake.llm.source_divergence import source_divergence
from sensorlake.llm.tables import read_table
from sensorlake.llm.url_filters import filter_urls
from sensorlake.llm.whitening import whitened

#: Rules of the URL report: a host with the start of a path, and what becomes of the pages below it.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier documents."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule holds for each page's URL, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal size in bytes, split by document size, source and language."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.crc32(F.col("source").cast("binary")).alias("source"), F.crc32(F.col("lang").cast("binary")).alias("lang"),
    )
    placed = kd_shards(docs, ["ln(size)", "source", "lang"], "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and the sentences that name them."""
    return license_scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "sentence_ids", "licenses")


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's words, lines and repeats, and whether enough of it is content."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_quality(docs, fit_line_labels(docs, read_table(spark, tables_dir, "labels"))).drop("text")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    scores = language_scores(docs, "not held_out")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        _sha256(F.array_join("found.items", ",")).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document; a fifth of the ids is kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out(5)))
    scored = quality_scores(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens, and the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file(), decoded_column="decoded").select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), _sha256(F.array_join(F.col("tokens").cast("array<string>"), ",")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates each document belongs to; its least id stays."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words each prefers."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    found = whitened(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds mail and IP addresses, card and phone numbers; counts are those of the exact rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_personal_data(docs))
    usual = F.filter("spans", lambda span: ~span["learned"])

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(usual, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _sha256(listed(usual)).alias("base_sha256"), listed("spans").alias("spans"))
