"""Document quality scores from boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sensorlake.llm.boosted_trees import Trees, fit_trees
from sensorlake.llm.memory import give_back_memory
from sensorlake.llm.words import distinct, small_batches, text_blocks, word_hashes, words_by_text

TRAINING_ROWS = 20_000
KEEP_FROM = 0.3

#: Kinds of bytes whose shares describe a text; bytes that are not listed form the first kind.
KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "#*$%&", "|<>", "()[]{}=_/\\+~^@", "'\"-:;"]
_KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _k
_KIND[128:] = len(KINDS)
_KINDS = len(KINDS) + 1


def kinds_of_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each kind lie between two offsets."""
    n = len(offsets) - 1
    return np.bincount(_KIND[data] + np.repeat(np.arange(n) * _KINDS, np.diff(offsets)), minlength=n * _KINDS).reshape(n, _KINDS)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: sizes, shares of kinds of bytes, word lengths, repetition."""
    parts = []
    for _, data, offsets in text_blocks(texts):
        size, kinds = np.diff(offsets), kinds_of_bytes(data, offsets)
        hashes, starts = word_hashes(data, offsets)
        bounds = words_by_text(starts, offsets)
        words = np.diff(bounds)
        different = np.array([len(distinct(hashes[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)])
        pairs = np.array([len(distinct(hashes[a : max(a, b - 1)] * np.uint64(3) + hashes[a + 1 : b])) for a, b in zip(bounds, bounds[1:], strict=False)])
        lines = kinds[:, KINDS.index("\n")] + 1
        parts.append(
            np.column_stack(
                [np.log1p(size), np.log1p(words), words / lines, size / np.maximum(words, 1), different / np.maximum(words, 1), pairs / np.maximum(words - 1, 1), kinds / np.maximum(size, 1)[:, None]]
            )
        )
    return np.concatenate(parts) if parts else np.zeros((0, 6 + _KINDS))


def _statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))], ["label", "statistics"])

    return docs.select("label", "text").mapInArrow(run, "label int, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``label_column`` (0 or 1) of ``labels(doc_id, ...)`` from the texts of ``docs(doc_id, text)``.

    At most ``training_rows`` labels are used, those with the least hash of their
    id: trees of this size gain nothing from more. Labels that are null or have no
    document are left out; without any, every text gets the same score.
    """
    chosen = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    found = _statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    rows = np.stack(found["statistics"]) if len(found) else np.zeros((0, 6 + _KINDS))
    order = np.lexsort([*rows.T, found["label"]])
    return fit_trees(rows[order], found["label"].to_numpy(np.float64)[order])


def quality_scores(docs: DataFrame, model: Trees, score: str = "score", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``score``: the chance, 0 to 1, that a text is of good quality.

    Only the text counts. A null text is scored as an empty one; every row stays,
    repeated or not. A column of the name of ``score`` is replaced.
    """
    kept = docs.drop(score) if score != text_column else docs
    schema = StructType([*kept.schema.fields, StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            found = model.probability(text_statistics(batch[text_column]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score])
        give_back_memory()

    return kept.mapInArrow(run, schema)


def held_out(parts: int) -> Column:
    """True for the ids kept from training: those whose CRC-32, as text, is a multiple of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))
