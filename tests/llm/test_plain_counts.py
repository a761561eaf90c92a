"""Counts, base scores and block layouts against plain versions, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sensorlake.llm.language_model import language_scores
from sensorlake.llm.line_labels import fit_lines, line_quality
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.repeated_passages import cut_repeated_passages
from sensorlake.session import session_conf

WORDS = ["ba", "Co", "d#u", "fé", "x|", "<gi>", "漢字", "no\x00", "u v", "w"]


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", "\t", "\n", "\r\n", "\x0b "]) for _ in range(words))


TEXTS = [None, "", " \n\t ", "a", "\n\na\n a\na\n", *(_text(k, 1 + k) for k in range(60)), _text(3, 4) * 5, _text(7, 30) * 2, _text(99, 400_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one of them over a megabyte, and repeated rows."""
    rows = [*enumerate(TEXTS), (10, TEXTS[10]), (None, TEXTS[20])]
    return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, other string").repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _counts(text: str | None) -> tuple:
    words = _words(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often, hit = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            hit.update(range(k, k + 5))
    lines = [line for line in (text or "").split("\n") if _words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words)


def test_line_counts(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = line_quality(docs.withColumnRenamed("other", "kept"), fit_lines([])).select("doc_id", *names).collect()
    wanted = [*enumerate(TEXTS), (10, TEXTS[10]), (None, TEXTS[20])]
    assert Counter(tuple(r) for r in found) == Counter((i, *_counts(text)) for i, text in wanted)


def test_base_scores(docs):
    rows = [*enumerate(TEXTS), (10, TEXTS[10]), (None, TEXTS[20])]
    fold = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)] + [None]
    count = Counter(w for i, text in rows if i is not None and i % 3 for w in fold(text))
    total = sum(count.values())
    score = lambda words: sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
    wanted = sorted((-1 if i is None else i, len(w), sum(count[x] > 0 for x in w), total, score(w)) for i, w in ((i, fold(text)) for i, text in rows))
    scores = language_scores(docs, "doc_id % 3 != 0", block_bytes=100_000).collect()
    found = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in scores)
    assert [f[:4] for f in found] == [w[:4] for w in wanted]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in wanted])


def test_more_blocks_than_buckets(spark, docs):
    """Where Spark allows fewer buckets than there are blocks, buckets hold several blocks and nothing else changes."""
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    results = []
    for most in ("100000", "3"):
        with session_conf(spark, {"spark.sql.sources.bucketing.maxBuckets": most}):
            cut = cut_repeated_passages(docs, block_bytes=50_000).select(*columns).collect()
            scores = language_scores(docs, "doc_id % 3 != 0", block_bytes=50_000).select("doc_id", "n_tokens", "n_known", "train_tokens").collect()
        results.append((Counter((*r[:4], bytes(r[4])) for r in cut), Counter(map(tuple, scores))))
    assert results[0] == results[1]


def test_long_copies_are_linked(spark):
    text = _text(5, 300_000)
    rows = [(3, text), (8, text + " one more end"), (9, text[: len(text) // 2])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(3, 3), (8, 3), (9, 9)]
