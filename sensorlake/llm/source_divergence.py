"""How far the sources of a language differ in the words they use.

Words are long and repeat in every task; their digests are eight bytes. The counts
of all words are therefore stored with digest and text side by side, and only the
digests are moved to be summed. The texts of words that many documents use are read
afterwards: the smallest and the largest text of a digest differ only where two words
share it, and such words are counted again by their text. Reports get their words last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import written
from sensorlake.llm.words import LOWER, small_batches, text_bytes
from sensorlake.operators.joins import join_small

MIN_DOCUMENTS = 30
TOP_TERMS = 50
DIGEST_BITS = 64
BLOCK_BYTES = 16 << 20
SLICE_ROWS = 50_000
BLOCK_CELLS = 1 << 22

GROUP = ["lang", "source"]
WORD = ["lang", "digest", "split"]
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of some texts in a row, A-Z as a-z, and the index of the text that each is from."""
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = _IS_LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = np.frombuffer(LOWER, np.uint8)[data[inside]]
    bounds = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(offsets, starts, "right") - 1


def _block_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``[lang, source, term, n, docs, first]`` of a batch of ``[lang, source, text]``."""
    words, text = _words(batch["text"])
    size = max(1, len(words.dictionary))
    in_text, times = np.unique(text * size + words.indices.to_numpy(), return_counts=True)
    text, word = np.divmod(in_text, size)
    groups = batch.select(GROUP).to_pandas()
    group_of_text, lang_of_text = (groups.groupby(by).ngroup().to_numpy(np.int64) for by in (GROUP, "lang"))
    keys, row = np.unique(group_of_text[text] * size + word, return_inverse=True)
    group, word = np.divmod(keys, size)
    member = np.unique(group_of_text, return_index=True)[1][group]
    first = np.zeros(len(keys), bool)
    first[np.unique(lang_of_text[member] * size + word, return_index=True)[1]] = True
    member = pa.array(member)
    columns = [*(batch[name].take(member) for name in GROUP), words.dictionary.take(pa.array(word)).cast(pa.string()), *(pa.array(np.bincount(row, w, len(keys)).astype(np.int64)) for w in (times, None)), pa.array(first)]
    return pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "n", "docs", "first"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``[lang, source, term, n, docs, first]``: occurrences of each word and documents with it, summed within blocks of texts only.

    ``first`` marks one row of each word of a language in a block. A word is a run of letters A-Z, taken as a-z, and characters beyond ASCII.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            yield _block_counts(batch)

    return docs.select(*GROUP, "text").mapInArrow(run, "lang string, source string, term string, n long, docs long, first boolean")


def _frequent_words(stored: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The counts of frequent digests with ``split``, and the text of each ``[lang, digest, split]``.

    ``split`` is the text of words that share their digest with another one, else
    empty. Such words have together at least the documents of each, so none is missed.
    """
    frequent = stored.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents).select("lang", "digest")
    found = join_small(stored, written(frequent, "frequent_digests"), ["lang", "digest"], "inner")
    texts = written(found.where("first").groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "frequent_words")
    plain = texts.where("term = last").select("lang", "digest", F.lit("").alias("split"), "term")
    shared = texts.where("term != last").select("lang", "digest", F.lit(True).alias("shared"))
    if shared.isEmpty():
        return found.withColumn("split", F.lit("")), plain
    counts = join_small(found, shared, ["lang", "digest"], "left").withColumn("split", F.when(F.col("shared"), F.col("term")).otherwise(""))
    return counts, plain.unionByName(counts.where("shared").select("lang", "digest", "split", "term").distinct())


def _share(n: str, total: str) -> Column:
    """``1 + floor(10**9 * (n + 5) / (total + 5 * kept))`` in whole numbers of up to 38 digits."""
    return F.expr(f"1 + (cast({n} + 5 as decimal(19, 0)) * 1000000000BD) div cast({total} + 5 * kept as decimal(19, 0))")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between every two sources of a language over one slice of its words.

    Rows without ``n`` name all sources, with their share for words they don't have.
    """
    sources = rows[rows["n"].isna()]
    found = rows[rows["n"].notna()]
    absent, names = sources["share"].to_numpy(np.int64), pd.Index(sources["source"])
    word = found.groupby(["digest", "split"], sort=True).ngroup().to_numpy()
    order = np.argsort(word, kind="stable")
    word, column, share = word[order], names.get_indexer(found["source"])[order], found["share"].to_numpy(np.int64)[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, BLOCK_CELLS // len(names))
    for first in range(0, int(word[-1]) + 1 if len(word) else 0, step):
        begin, end = np.searchsorted(word, [first, first + step])
        block = np.tile(absent, (min(step, int(word[-1]) + 1 - first), 1))
        block[word[begin:end] - first, column[begin:end]] = share[begin:end]
        for k in range(len(names)):
            sums[k] += np.abs(block - block[:, k : k + 1]).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other], "value": sums[one, other]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = DIGEST_BITS) -> DataFrame:
    """How the sources of each language differ: from each other, and in the words they prefer.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty, repeated
    rows each time, and other columns are not read. A language keeps the words in
    at least ``min_documents`` of its documents. A source's share of a word is
    smoothed by five occurrences and counted in billionths. Returns ``[lang,
    source, part, item, value, rank]``:

    * ``pair``: every other source of the language, by the summed difference of all shares;
    * ``term``: the ``top_terms`` words whose share exceeds the language's most.

    An empty table gives no rows, and a language without frequent words distances of 0.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    stored = written(term_counts(texts).withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits)), "term_counts")
    counts, terms = _frequent_words(stored, min_documents)
    sums = written(counts.groupBy(*GROUP, "digest", "split").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "frequent_counts")
    words = sums.groupBy(*WORD).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents).drop("docs")
    kept = written(join_small(sums.drop("docs"), written(words, "kept_words"), WORD, "inner"), "kept_counts")

    langs = kept.groupBy(*WORD).agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    totals = texts.select(*GROUP).distinct().join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(langs, "lang", "left")
    totals = written(totals.na.fill(0, ["total", "kept", "lang_total"]), "source_totals")
    shares = join_small(kept, totals, GROUP, "inner").withColumn("share", _share("n", "total"))

    slices = 1 + kept.count() // SLICE_ROWS
    absent = F.when(F.col("kept") > 0, _share("0", "greatest(total, if(kept > 0, 0, 1))")).otherwise(0)
    named = totals.select(*GROUP, F.lit(None).cast("long").alias("digest"), F.lit("").alias("split"), F.lit(None).cast("long").alias("n"), absent.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    rows = shares.select(*GROUP, "digest", "split", "n", "share", F.pmod("digest", F.lit(slices)).cast("int").alias("slice")).unionByName(named)
    pairs = rows.groupBy("lang", "slice").applyInPandas(_distances, "lang string, source string, item string, value long").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))

    above = shares.withColumn("value", F.col("share") - _share("lang_n", "lang_total")).where("value > 0")
    best = above.withColumn("place", F.rank().over(Window.partitionBy(*GROUP).orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    named_terms = join_small(terms, written(best.select(*GROUP, "digest", "split", "value"), "preferred_words"), WORD, "inner").select(*GROUP, F.col("term").alias("item"), "value")

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (
        pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        .unionByName(named_terms.select(*GROUP, F.lit("term").alias("part"), "item", "value", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top_terms))
    )


# DuckDB SQL over the table documents, with the defaults: all counts by text.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS k, coalesce(lang, '') AS lang, coalesce(source, '') AS source, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
     t AS (SELECT k, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
     w AS (SELECT lang, term, count(*) AS lang_n FROM t GROUP BY ALL HAVING count(DISTINCT k) >= 30),
     v AS (SELECT lang, count(*) AS kept, sum(lang_n) AS lang_total FROM w GROUP BY ALL),
     c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN w USING (lang, term) GROUP BY ALL),
     g AS (SELECT DISTINCT lang, source FROM d),
     s AS (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL),
     p AS (SELECT g.lang, g.source, w.term, coalesce(c.n, 0) AS n,
                  1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (coalesce(s.total, 0) + 5 * v.kept)::HUGEINT AS p,
                  1 + (1000000000::HUGEINT * (w.lang_n + 5)) // (v.lang_total + 5 * v.kept)::HUGEINT AS q
           FROM g JOIN w USING (lang) JOIN v USING (lang) LEFT JOIN s USING (lang, source) LEFT JOIN c USING (lang, source, term)),
     f AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(x.value, 0) AS value
           FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
           LEFT JOIN (SELECT a.lang, a.source, b.source AS other, sum(abs(a.p - b.p)) AS value FROM p a JOIN p b USING (lang, term) GROUP BY ALL) x
             ON x.lang = a.lang AND x.source = a.source AND x.other = b.source
           UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50
"""
