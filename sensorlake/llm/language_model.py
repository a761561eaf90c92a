"""Likelihood of texts under a hidden Markov language model trained on the corpus itself.

A text is its words, A-Z as a-z, and one end. Every word that makes up at least a
``1 / FREQUENT_SHARE`` part of all tokens is a symbol of the model; all others are
told apart by their last two bytes, and by how often they occur among the words of
their ending. So the model's size is bounded, while its word counts cover each
word of the corpus.

Texts are written once, in blocks. A block sends its words to the shards that count
them and gets back the counts of just these words. Training passes over all blocks
send back expected counts for each symbol, which are summed before they reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sensorlake.llm.markov_model import MarkovModel, estimated, expected_counts, first_model, log_likelihood
from sensorlake.llm.tables import spread_over, written, written_in_blocks
from sensorlake.llm.words import small_batches, text_blocks, word_endings, word_hashes, words_by_text

STATES = 6
PASSES = 2
FREQUENT_SHARE = 20_000
COMPARED_WORDS = 256
BLOCK_BYTES = 8 << 20

ENDINGS = 1021
END = np.uint64(1)
ADDED = 0.1


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: index of the first, hash and ending of every token, and each text's first token, plus the end."""
    for first, data, offsets in text_blocks(texts):
        hashes, starts = word_hashes(data, offsets)
        bounds = words_by_text(starts, offsets)
        yield (
            first, np.insert(hashes, bounds[1:], END), np.insert(word_endings(data, offsets) % ENDINGS, bounds[1:], 0), bounds + np.arange(len(bounds)),
        )


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted distinct hashes, the ending of each, and its summed counts."""
    hashes, endings, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    return hashes[order][first], endings[order][first], np.add.reduceat(counts[order], first)


def _block_words(table: pa.Table, shards: int) -> pa.Table:
    """The distinct words of a block and their counts in training texts, by shard."""
    training = table["training"].to_numpy()
    parts = []
    for first, hashes, endings, bounds in _tokens(table["text"].combine_chunks()):
        counts = np.repeat(training[first : first + len(bounds) - 1], np.diff(bounds)).astype(np.int64)
        parts.append(_merged([(hashes, endings.astype(np.uint16), counts)]))
    hashes, endings, counts = _merged(parts)
    cuts = np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64))
    rows = [(shard, a, b) for shard, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    binary = {n: pa.array([x[a:b].tobytes() for _, a, b in rows], pa.binary()) for n, x in (("hashes", hashes), ("endings", endings), ("counts", counts))}
    block = table["block"][0].as_py()
    return pa.table({"shard": pa.array([r[0] for r in rows], pa.int64()), "block": pa.array([block] * len(rows), pa.int64()), "tokens": pa.array([int(counts[a:b].sum()) for _, a, b in rows], pa.int64())} | binary)


def _summed(table: pa.Table, frequent_from: float) -> pa.Table:
    """A shard's counts over all blocks, for each block its own words; and one row, without block, that sums the shard up."""
    sent = [tuple(np.frombuffer(x, t) for x, t in zip(r, (np.uint64, np.uint16, np.int64), strict=True)) for r in zip(*(table[c].to_pylist() for c in ("hashes", "endings", "counts")), strict=True)]
    hashes, endings, counts = _merged(sent)
    back = [(block, own[0].tobytes(), counts[np.searchsorted(hashes, own[0])].tobytes()) for block, own in zip(table["block"].to_pylist(), sent, strict=True)]
    often = (counts >= frequent_from) & (counts > 0) & (hashes != END)
    rare = (counts > 0) & ~often & (hashes != END)
    sums = np.concatenate((np.bincount(endings[rare], minlength=ENDINGS), np.bincount(endings[rare], counts[rare], ENDINGS).astype(np.int64), [counts[hashes == END].sum()]))
    back.append((None, hashes[often].tobytes(), counts[often].tobytes()))
    columns = {n: pa.array([b[k] for b in back], t) for k, (n, t) in enumerate((("block", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())))}
    return pa.table(columns | {"sums": pa.array([None] * (len(back) - 1) + [sums.tobytes()], pa.binary())})


class _Vocabulary:
    """Symbols: the end, frequent words, then endings of all others."""

    def __init__(self, rows: Iterator):
        hashes, counts, sums = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(2 * ENDINGS + 1, np.int64)
        for row in rows:
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            counts.append(np.frombuffer(row["counts"], np.int64))
            sums = sums + np.frombuffer(row["sums"], np.int64)
        words, often = np.concatenate(hashes), np.concatenate(counts)
        order = np.argsort(words)
        self.words, self.often = words[order], often[order]
        kinds, uses, self.ends = sums[:ENDINGS], sums[ENDINGS:-1], int(sums[-1])
        self.tokens = int(often.sum() + uses.sum()) + self.ends
        self.distinct = len(words) + int(kinds.sum()) + (self.ends > 0)
        self.rare = uses + ADDED * (kinds + 1)
        weights = np.concatenate(([self.ends + ADDED], self.often + ADDED, self.rare))
        self.overall = weights / weights.sum()

    def symbols(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        result = 1 + len(self.words) + endings
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            result = np.where(self.words[at] == hashes, 1 + at, result)
        return np.where(hashes == END, 0, result)


def _totals(texts: DataFrame, count, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all training texts of the rows that ``count(hashes, endings, bounds)`` gives for a run of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in small_batches(batches, "text"):
            for _, *tokens in _tokens(batch["text"]):
                found = count(*tokens)
                total = found if total is None else total + found
        if total is not None:
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["row", *(f"c{k}" for k in range(width))])

    columns = [f"c{k}" for k in range(width)]
    sums = texts.where("training").select("text").mapInArrow(run, "row bigint, " + ", ".join(f"{c} double" for c in columns))
    found = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    return found["row"].to_numpy(np.int64), found[columns].to_numpy(np.float64)


def _train(texts: DataFrame, words: _Vocabulary, states: int, passes: int) -> MarkovModel:
    frequent = np.sort(np.argsort(-words.often, kind="stable")[:COMPARED_WORDS])
    keys = words.words[frequent]
    n = len(keys)

    def together(hashes: np.ndarray, endings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, hashes), n - 1)
        known = keys[at] == hashes
        holds = np.zeros((len(bounds) - 1, n), np.float32)
        holds[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[known], at[known]] = 1
        return (holds.T @ holds).astype(np.float64)

    pairs = np.zeros((n, n))
    if n:
        rows, found = _totals(texts, together, n)
        pairs[rows] = found
    order = np.concatenate((1 + frequent, np.delete(np.arange(len(words.overall)), 1 + frequent)))
    model = first_model(pairs, words.overall[order], states)
    emit = np.empty_like(model.emit)
    emit[order] = model.emit
    model = MarkovModel(model.start, model.share, model.change, emit)
    for _ in range(passes):

        def counted(hashes: np.ndarray, endings: np.ndarray, bounds: np.ndarray, model: MarkovModel = model) -> np.ndarray:
            return np.concatenate([np.atleast_2d(x) for x in expected_counts(model, words.symbols(hashes, endings), bounds)])

        rows, found = _totals(texts, counted, states)
        total = np.zeros((1 + states + len(words.overall), states))
        total[rows] = found
        model = estimated(total[0], total[1 : 1 + states], total[1 + states :], words.overall)
    return model


def _scored(texts: pa.Table, counts: pa.Table, words: _Vocabulary, model: MarkovModel, names: list[str]) -> pa.Table:
    known = [(np.frombuffer(h, np.uint64), np.frombuffer(c, np.int64)) for h, c in zip(counts["hashes"].to_pylist(), counts["counts"].to_pylist(), strict=True)]
    hashes, uses = (np.concatenate(x) for x in zip(*known, strict=True))
    order = np.argsort(hashes)
    hashes, uses = hashes[order], uses[order]
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for _, tokens, endings, bounds in _tokens(texts["text"].combine_chunks()):
        own = uses[np.searchsorted(hashes, tokens)]
        symbols = words.symbols(tokens, endings)
        base = np.log10((own + ADDED) / (words.tokens + ADDED * (words.distinct + 1)))
        ending = symbols - 1 - len(words.words)
        within = np.where(ending >= 0, np.log10((own + ADDED) / words.rare[np.maximum(ending, 0)]), 0)
        columns[0].append(np.diff(bounds))
        columns[1].append(np.add.reduceat((own > 0).astype(np.int64), bounds[:-1]))
        columns[2].append(np.add.reduceat(base, bounds[:-1]))
        columns[3].append(np.add.reduceat(within, bounds[:-1]) + log_likelihood(model, symbols, bounds) / np.log(10))
    added = [pa.array(np.concatenate(c)) for c in columns]
    return pa.Table.from_arrays([*(texts[n] for n in names), *added], [*names, "n_tokens", "n_known", "base_score", "score"])


def language_scores(
    docs: DataFrame, training: str, text_column: str = "text", states: int = STATES, passes: int = PASSES, frequent_share: int = FREQUENT_SHARE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` is a condition in SQL: rows that meet it are learned from, all rows
    are scored. ``score`` is the base-10 logarithm of the model's chance of the whole
    text, ``base_score`` that of its words one by one, each counted with 0.1 added.
    Null texts are empty and hold just the end. With nothing to learn from, all words
    are alike. Every row stays; columns of the names above are replaced,
    and one named ``block`` is left out.
    """
    docs = docs.withColumns({"text": F.col(text_column), "training": F.coalesce(F.expr(training), F.lit(False))})
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "block")
    names = [c for c in docs.columns if c not in ("text", "training", text_column)]
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(shards, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1)
    key = F.pmod(F.xxhash64(*names, "text"), F.lit(blocks)).cast("long")
    texts = written_in_blocks(docs.select(*names, "text", "training", key.alias("block")), "texts", blocks)

    counted = written(
        texts.select("text", "training", "block").groupBy("block").applyInArrow(
            lambda t: _block_words(t, blocks), "shard bigint, block bigint, tokens bigint, hashes binary, endings binary, counts binary"
        ),
        "words",
    )
    tokens = counted.agg(F.sum("tokens")).first()[0] or 0
    frequent_from = max(1.0, tokens / frequent_share)
    counts = written(spread_over(counted, "shard", blocks).groupBy("shard").applyInArrow(lambda t: _summed(t, frequent_from), "block bigint, hashes binary, counts binary, sums binary"), "counts")
    words = _Vocabulary(counts.where("block is null").toLocalIterator())
    model = _train(texts, words, states, passes)

    longs, doubles = ([StructField(n, t()) for n in found] for t, found in ((LongType, ("n_tokens", "n_known")), (DoubleType, ("base_score", "score"))))
    schema = StructType([*(texts.schema[n] for n in names), *longs, *doubles])
    known = counts.where("block is not null").select("block", "hashes", "counts")
    scored = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(lambda t, c: _scored(t, c, words, model, names), schema)
    return scored.withColumn("train_tokens", F.lit(words.tokens).cast("long"))
