"""Differences between sources against SQL over the texts, also where many words share a digest."""

from __future__ import annotations

import duckdb
import pytest

from sensorlake.llm import jobs
from sensorlake.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.oracle import assert_same

KIND = "doc_id long, text string, lang string, source string, term string"


def _sql(docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    return con


def test_whole_table(spark, odd):
    assert_same(jobs.source_differences(spark, odd), _sql(spark.read.parquet(f"{odd}/documents.parquet")), SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("bits", [64, 3, 1])
def test_words_that_share_a_digest(spark, bits):
    """Made-up texts with nulls, repeated rows, a source without words, a language with one source and a clashing column."""
    texts = ["Alpha beta ÉTÉ été", "alpha,alpha gamma-beta 1x2", "", None, "a" * 3000 + " beta", "delta"]
    rows = [(k, texts[k % 6], ["en", "de", None][k % 7 % 3], ["s1", "s2", None, "s3"][k % 4], "x") for k in range(700)]
    rows += [(900, "1 2 3", "en", "none", "x"), (901, "alpha", "xx", "only", "x"), (901, "alpha", "yy", "a", "x"), (902, "beta", "yy", "b", "x")]
    docs = spark.createDataFrame(rows, KIND).repartition(6)
    assert_same(source_divergence(docs, digest_bits=bits), _sql(docs), SOURCE_DIVERGENCE_SQL)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], KIND)).count() == 0
