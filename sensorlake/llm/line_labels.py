"""Content and boilerplate lines, told apart by a linear-chain conditional random field.

Each line is described by a few numbers. The field weighs them for both labels and
weighs each change of label from line to line; decoding picks the best labels of
all lines of a text together. The share of words in content lines decides whether a
text stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from sensorlake.llm.quality_classifier import kinds_of_bytes
from sensorlake.llm.words import shingle_hashes, small_batches, text_blocks, word_hashes, words_by_text

TRAINING_ROWS = 2_000
STRETCH_LINES = 40
CONTENT_SHARE = 0.5

LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class LineModel:
    """``weights`` (features by label) and ``change`` (label by next label); label 1 is content."""

    weights: np.ndarray
    change: np.ndarray

    def labels(self, lines: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels (Viterbi) of the lines of many texts; ``first`` has each text's first line, plus the end.

        All texts take a step together, the longest ones to the end.
        """
        scores, sizes = lines @ self.weights, np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = first[:-1][order], sizes[order]
        back = np.zeros((len(lines), 2), np.int8)
        best = scores[begins[sizes > 0]]
        last = np.zeros(len(sizes), np.int64)
        for step in range(1, int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step))
            last[active : len(best)] = best[active:].argmax(axis=1)
            paths = best[:active, :, None] + self.change
            back[begins[:active] + step] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[begins[:active] + step]
        last[: len(best)] = best.argmax(axis=1)
        result = np.zeros(len(lines), np.int64)
        for step in range(int(sizes.max(initial=0)) - 1, -1, -1):
            active = int(np.searchsorted(-sizes, -step))
            at = begins[:active] + step
            result[at] = last[:active]
            last[:active] = back[at, last[:active]]
        return result


def fit_lines(texts: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Weights that make the labels of all lines likely; each text has its lines and one label for all of them.

    Plain gradient ascent on the exact likelihood, with forward and backward sums over all texts at a time.
    """
    columns = texts[0][0].shape[1] if texts else line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    weights, change = np.zeros((columns, 2)), np.zeros((2, 2))
    if len({label for _, label in texts}) < 2:
        weights[0, 1] = 1.0
        return LineModel(weights, change)
    size = np.array([len(x) for x, _ in texts])
    lines = np.zeros((len(texts), size.max(), columns))
    for k, (x, _) in enumerate(texts):
        lines[k, : len(x)] = x
    truth = np.array([label for _, label in texts])
    inside = np.arange(size.max()) < size[:, None]
    speed = [np.zeros_like(weights), np.zeros_like(change)]
    power = [np.zeros_like(weights), np.zeros_like(change)]
    for step in range(1, steps + 1):
        score = lines @ weights
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, size.max()):
            forward[:, t] += np.logaddexp(forward[:, t - 1, :1] + change[0], forward[:, t - 1, 1:] + change[1])
        for t in range(size.max() - 2, -1, -1):
            after = score[:, t + 1] + backward[:, t + 1]
            backward[:, t] = np.where(inside[:, t + 1, None], np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:]), 0)
        total = np.logaddexp(*forward[np.arange(len(size)), size - 1].T)[:, None, None]
        chance = np.exp(forward + backward - total) * inside[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :] - total[..., None]) * inside[:, 1:, None, None]
        weight = 1 / (size * len(size))
        wanted = np.eye(2)[truth][:, None, :] * inside[:, :, None]
        slopes = [np.einsum("ntc,ntl,n->cl", lines, wanted - chance, weight) - penalty * weights, -np.einsum("ntab,n->ab", pairs, weight) - penalty * change]
        for label in (0, 1):
            slopes[1][label, label] += ((size - 1) * weight)[truth == label].sum()
        for k, value in enumerate((weights, change)):
            speed[k] = 0.9 * speed[k] + 0.1 * slopes[k]
            power[k] = 0.99 * power[k] + 0.01 * slopes[k] ** 2
            value += rate * (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-6)
    return LineModel(weights, change)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the lines of some texts, the words of each line, and each text's first line, plus the end."""
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate((offsets, breaks)))
    if len(edges) < 2:
        edges = np.array([0, 0])
    kinds, size = kinds_of_bytes(data, edges), np.diff(edges)
    hashes, starts = word_hashes(data, offsets)
    bounds = words_by_text(starts, edges)
    words = np.diff(bounds)
    again = np.concatenate(([0, 0], np.cumsum(hashes[1:] == hashes[:-1])))[: len(hashes) + 1]
    features = np.column_stack(
        [np.ones(len(size)), np.log1p(words) / 4, np.minimum(size / np.maximum(words, 1), 20) / 10, np.diff(again[bounds]) / np.maximum(words, 1), np.sqrt(kinds / np.maximum(size, 1)[:, None])]
    )
    return features, words, np.searchsorted(edges, offsets)


def text_counts(data: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The numbers that ``COUNTS`` names, of one text and the (case-sensitive) hashes of its words."""
    codes = np.frombuffer(data, np.uint8)
    spaces = sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        windows = shingle_hashes(words, WINDOW)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            found = np.zeros(len(words) + 1, np.int32)
            twice = order[np.append(same, False) | np.append(False, same)]
            found[twice] += 1
            found[twice + WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(found)))
    return len(words), len(data) - int(np.count_nonzero((codes & 0xC0) == 0x80)) - spaces, int(np.count_nonzero(_IS_SYMBOL[codes])), len(lines) - len(set(lines)), repeated


def fit_line_labels(docs: DataFrame, labels: DataFrame, label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> LineModel:
    """Learn from texts that are good or bad as a whole: ``labels(doc_id, ...)`` holds 1 or 0.

    At most ``training_rows`` labels are used, those with the least hash of their
    id; a few dozen weights need no more. All lines of their texts count, in stretches
    of ``STRETCH_LINES``. Without texts of both labels every line counts as content.
    """
    chosen = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = []
    for row in found.select("label", F.encode("text", "UTF-8").alias("data")).where("octet_length(data) > 0").orderBy("data").toLocalIterator():
        data = np.frombuffer(bytes(row["data"]), np.uint8)
        lines = line_features(data, np.array([0, len(data)]))[0]
        texts += [(lines[k : k + STRETCH_LINES], row["label"]) for k in range(0, len(lines), STRETCH_LINES)]
    return fit_lines(texts)


def line_quality(docs: DataFrame, model: LineModel, text_column: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed``, ``content_share`` and ``kept``.

    ``word_chars`` are characters in words, ``n_dup_lines`` lines that equal an
    earlier one, ``n_repeat_words`` words in five-word windows that occur twice or
    more. A text fails with fewer than ten words or over a fifth of its words
    repeated; another one is kept if enough of its words are in content lines. Null
    texts have no words. Every row stays; columns of those names are replaced.
    """
    added = [*(StructField(n, LongType()) for n in COUNTS), StructField("base_failed", BooleanType()), StructField("content_share", DoubleType()), StructField("kept", BooleanType())]
    docs = docs.drop(*(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            counts, shares = [], []
            for _, data, offsets in text_blocks(batch[text_column]):
                hashes, starts = word_hashes(data, offsets, fold_case=False)
                bounds = words_by_text(starts, offsets)
                counts += [text_counts(data[a:b].tobytes(), hashes[c:d]) for a, b, c, d in zip(offsets, offsets[1:], bounds, bounds[1:], strict=False)]
                features, words, first = line_features(data, offsets)
                content = np.concatenate(([0], np.cumsum(words * model.labels(features, first))))
                shares.append((content[first[1:]] - content[first[:-1]]) / np.maximum(np.diff(bounds), 1))
            numbers = np.array(counts, np.int64).reshape(-1, len(COUNTS))
            share = np.concatenate(shares) if shares else np.zeros(0)
            failed = (numbers[:, 0] < LEAST_WORDS) | (100 * numbers[:, 4] > REPEATED_PERCENT * numbers[:, 0])
            new = [*(pa.array(c) for c in numbers.T), pa.array(failed), pa.array(share), pa.array(~failed & (share >= content_share))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
