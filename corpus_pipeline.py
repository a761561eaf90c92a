"""From raw documents to training tokens: five stages, each written as Parquet before the next one reads it.

1. documents of poor quality go;
2. of each group of near-duplicates one document stays;
3. passages of 50 bytes or more that an earlier document holds are cut;
4. documents with a passage of a benchmark item go;
5. texts are encoded, and decoded again for comparison.

``documents`` has the columns doc_id, text, lang, source and n_chars; every stage
but the last returns them, with any other columns there are. Repeated rows count as
one document from stage 2 on; documents of equal id are told apart by their text,
and a null id counts as the largest. Null texts count as empty, and an empty table
passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.byte_pair_encoding import encode_texts
from sensorlake.llm.decontamination import without_benchmark_passages
from sensorlake.llm.jobs import tokenizer_file
from sensorlake.llm.near_duplicates import without_near_duplicates
from sensorlake.llm.quality_classifier import KEEP_FROM, fit_quality, quality_scores
from sensorlake.llm.repeated_passages import without_repeated_passages
from sensorlake.llm.tables import free_name, read_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels of the folder, scores at 0.3 or more."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return quality_scores(docs, model, score).where(F.col(score) >= KEEP_FROM).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more.

    With 60 bands of 7 rows, a pair just at 0.80 is missed with a chance of one in a million.
    """
    return without_near_duplicates(docs, threshold=80, bands=60, band_rows=7)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that documents of smaller id hold too."""
    return without_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``tokens`` and whether decoding gives the text back."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_file(), decoded_column="decoded")
    return encoded.select("doc_id", "tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a folder; returns what the last one made."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
