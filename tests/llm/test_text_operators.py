"""Text operators against plain versions of what they compute, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_near_duplicates
from sensorlake.llm import decontamination, markov_model, repeated_passages
from sensorlake.llm.boosted_trees import fit_trees
from sensorlake.llm.byte_pair_encoding import decode_tokens, encode_texts
from sensorlake.llm.decontamination import benchmark_passages
from sensorlake.llm.language_model import language_scores
from sensorlake.llm.license_scans import license_scan
from sensorlake.llm.line_labels import fit_line_labels, line_quality
from sensorlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from sensorlake.llm.quality_classifier import fit_quality, quality_scores
from sensorlake.llm.repeated_passages import cut_repeated_passages, without_repeated_passages
from sensorlake.llm.sharding import kd_shards
from sensorlake.llm.suffix_sorting import suffix_array
from sensorlake.llm.url_filters import filter_urls

WORDS = [a + b for a in ("ba", "co", "du", "fe", "Gi", "é") for b in ("l", "nt", "ra", "s.", "to")]


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "\n"]) for _ in range(words))


def _changed(text: str, seed: int, share: float) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) if pick.random() < share else w for w in text.split(" "))


ODD = [None, "", "  \n ", "a", "a" * 70, "one two three", "é" * 40, "x\x00y \t z"]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    texts = [_text(k, 20 + 7 * k) for k in range(30)]
    near = [_changed(texts[k % 30], k, 0.01 * (k % 4)) for k in range(90)]
    shared = [f"{_text(500 + k, 9)} {texts[7][:160]} {_text(600 + k, 9)}" for k in range(20)]
    found = list(enumerate(ODD + texts + near + shared + [texts[3]] * 12))
    return found + [found[9], (None, texts[5])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1.5) for r in rows], "doc_id bigint, text string, block string, size double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates(docs, rows, empty):
    sets = {(i, t): _shingles(t) for i, t in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets, key=lambda k: (k[0] is None, k[0] or 0))
    for n, a in enumerate(keys):
        for b in keys[:n]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and find(a) != find(b):
                root[max(find(a), find(b), key=keys.index)] = min(find(a), find(b), key=keys.index)
    wanted = Counter((i, len(sets[i, t]), find((i, t))[0]) for i, t in rows)
    assert Counter(tuple(r) for r in near_duplicates(docs, block_shingles=3_000).collect()) == wanted
    kept = [r["doc_id"] for r in without_near_duplicates(docs).collect() if r["doc_id"] is not None]
    assert sorted(kept) == sorted({i for i, _, first in wanted if i == first and i is not None})
    assert near_duplicates(empty).count() == 0


def test_corpus_keeps_one_of_texts_that_agree_to_80_percent(spark):
    """Of 90 shingles, each changed word replaces five: two leave 80 of 100 in common, three 75 of 105."""
    plain = [f"w{k}" for k in range(94)]
    texts = [" ".join(f"{w}x{n}" if k in range(20, 20 + 10 * n, 10) else w for k, w in enumerate(plain)) for n in (0, 2, 3)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in keep_one_of_near_duplicates(spark, frame, "").collect()) == [0, 2]


def test_documents_of_equal_or_no_id_are_told_apart(spark):
    """Only copies go: not the other text of a copy's id, and never all of a group without ids."""
    a, b, c, d = (_text(k, 60) for k in (901, 902, 903, 904))
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (4, d), (4, d + " to"), (5, None), (5, ""), (6, "")]
    kept = without_near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, keeper string")).select("doc_id", "text").collect()
    kept = Counter(tuple(r) for r in kept)
    assert kept[1, a] == kept[2, b] == kept[None, c] == kept[5, None] == kept[5, ""] == kept[6, ""] == 1
    assert sum(kept.values()) == 7 and sum(n for (k, _), n in kept.items() if k == 4) == 1


def test_cut_texts_keep_their_replacement_characters(spark):
    """A cut through a character removes all of it, like the ü that begins with the same byte as é; a U+FFFD of the text stays."""
    passage = "é" * 40
    frame = spark.createDataFrame([(1, "a" + passage), (2, "\ufffd b " + passage[:30] + "ü\ufffd"), (3, "\ufffd")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["text"] for r in without_repeated_passages(frame).collect()} == {1: "a" + passage, 2: "\ufffd b \ufffd", 3: "\ufffd"}


def test_pipeline_on_odd_rows(spark, data_dir, tmp_path):
    """Null texts, equal and missing ids, repeated rows and columns named like the stages' own; then no rows at all."""
    folder = str(tmp_path)
    names = ["score", "found", "keeper", "block", "n_bytes", "_row"]
    texts = [None, "", _text(1, 80), _text(1, 80), _text(2, 300), _text(3, 90) + " \ufffd"]
    rows = [(k % 5 or None, text, "en", "s", len(text or ""), *names) for k, text in enumerate(texts * 2)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(k, 1, 0) for k in range(5)], "doc_id bigint, quality int, toxic int")
    for name, table in {"documents": frame, "labels": labels, "benchmark": spark.createDataFrame([("1", "not in any text")], "item_id string, text string")}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    docs = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == frame.columns, name
        assert all(tuple(r[n] for n in names) == tuple(names) for r in docs.collect()), name
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(found) == docs.count() > 0 and all(r["round_trip"] for r in found)
    empty = frame.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name


def test_repeated_passages(docs, rows, empty):
    late, first = 2**63 - 1, {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(first.get(data[k : k + 50], late), late if i is None else i)
    wanted = Counter()
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < (late if i is None else i):
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        wanted[i, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept] += 1
    for size in (8 << 20, 2_000):
        found = cut_repeated_passages(docs, block_bytes=size).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert Counter((*r[:4], bytes(r[4])) for r in found) == wanted
    left = without_repeated_passages(docs)
    assert left.columns == docs.columns and left.where("block = 'x' and size = 1.5").count() == docs.count()
    assert cut_repeated_passages(empty).count() == 0


def test_pieces_of_a_common_line_are_dealt_to_all_shards():
    """A line of 30 bytes with other text around it in each document would fill the shard of its anchor."""
    pick = random.Random(5)
    around = lambda: "".join(pick.choice("abcdefgh") for _ in range(40))
    texts = pa.table({"block": [0] * 500, "id": range(500), "text": [f"{around()} Read the whole story here: {around()}" for _ in range(500)]})
    sent = repeated_passages._submitted(texts, "text", "id", 50, 16)
    largest = {}
    for most in (1 << 30, 2_000):
        shards = [repeated_passages._repeated(sent.slice(k, 1), most) for k in range(sent.num_rows)]
        pieces = repeated_passages._pieces(texts, pa.concat_tables(shards), "text", "id", 50, 16)
        sizes = [len(c) for c in pieces["content"].to_pylist()]
        largest[most] = max(sizes) / sum(sizes)
    assert largest[2_000] < 0.1 < largest[1 << 30]


def test_suffix_array_with_queues_on_disk():
    pick = random.Random(3)
    for memory in (64, 1 << 20):
        for symbols in (1, 2, 4, 200):
            text = [c for _ in range(6) for c in [*(pick.randint(1, symbols) for _ in range(pick.randint(1, 30))), 0]]
            order = suffix_array(np.array(text, np.uint16), len(text), memory)
            cut = [text[k : text.index(0, k) + 1] for k in order]
            assert sorted(order.tolist()) == list(range(len(text))) and cut == sorted(cut)


def test_benchmark_passages(spark, docs, rows, empty):
    items = [("7", _text(3, 60)), ("10", "one, TWO three"), ("11", "?!"), ("12", None), (None, "a")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(t))
    windows = {}
    for item, text in items:
        own = words(text) if item else []
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    wanted = Counter()
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for window, by in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= by
        wanted[i, len(own), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (256 << 10, 10):
        found = benchmark_passages(docs, benchmark, part_bytes=size).select("doc_id", "found.*").collect()
        assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found) == wanted
    assert benchmark_passages(empty, benchmark).count() == 0
    assert benchmark_passages(docs, benchmark.limit(0)).where("found.n_hit > 0").count() == 0


def test_one_automaton_at_a_time(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(str(k), _text(k, 30)) for k in range(6)], "item_id string, text string")
    plan = benchmark_passages(docs, benchmark, part_bytes=10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1

    plain = decontamination.ahocorasick.Automaton

    class Automaton:
        alive = most = 0

        def __init__(self):
            self.plain = plain()
            Automaton.alive += 1
            Automaton.most = max(Automaton.most, Automaton.alive)

        def __getattr__(self, name):
            return getattr(self.plain, name)

        def __len__(self):
            return len(self.plain)

        def __del__(self):
            Automaton.alive -= 1

    monkeypatch.setattr(decontamination.ahocorasick, "Automaton", Automaton)
    batches = [pa.record_batch({"text": [_text(k, 30)]}) for k in range(6)]
    parts = [((str(k), _text(k, 30)),) for k in range(6)]
    found = [f["found"][0].as_py()["items"] for _, f in decontamination._all_parts(iter(batches), "text", parts, 10)]
    decontamination._automaton.cache_clear()
    assert found == [[str(k)] for k in range(6)] and Automaton.most == 1


def test_encoding_equals_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    extra = ["a<|endoftext|>  b", "don't I'LL", "日本語 👩‍👩‍👧", " \n\n  x", "=-" * 200, "\x85\xa0z"]
    frame = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(1000 + k, t) for k, t in enumerate(extra)], "doc_id bigint, text string"))
    encoded = encode_texts(frame, path)
    for row in decode_tokens(encoded, path).collect():
        assert row["tokens"] == plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert encode_texts(empty, path).count() == 0


def test_url_rules(spark):
    pick = random.Random(2)
    rules = dict((".".join(pick.choice("ab") for _ in range(pick.randint(1, 3))) + pick.choice(["/", "/x", "/x/y"]), pick.choice(["allow", "block"])) for _ in range(30))
    urls = ["http://" + ".".join(pick.choice("aBc") for _ in range(pick.randint(1, 4))) + pick.choice(["", "/", "/x", "/x/yz?q", "#x"]) for _ in range(300)]
    urls += [None, "", "x", "://"] + ["http://a.b/x/y"] * 200

    def wanted(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = _fold(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [(len(r), len(r.split("/")[0]), r, v) for r, v in rules.items() if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        return (host, path, *max(fits, default=(0, 0, None, "allow"))[2:])

    frame = spark.createDataFrame([(u, "x") for u in urls], "url string, key string")
    found = filter_urls(frame, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()
    assert Counter((r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found) == Counter((u, *wanted(u)) for u in urls)
    assert filter_urls(frame.limit(0), spark.createDataFrame([("a/", "block")], "rule string, verdict string")).count() == 0


def test_shards(spark):
    frame = spark.range(4_000).selectExpr("id", "if(id % 3 = 0, 7, id % 50) as kind", "cast(1 + id % 97 as bigint) as bytes")
    found = kd_shards(frame, ["kind", "null"], "bytes", 8).groupBy("shard").agg(F.sum("bytes"), F.count("*"), F.countDistinct("slot"), F.max("slot")).collect()
    assert sorted(r[0] for r in found) == list(range(8))
    assert max(r[1] for r in found) - min(r[1] for r in found) <= 3 * 97
    assert all(r[2] == r[3] == r[4] + 1 for r in found)
    assert kd_shards(frame.limit(0), ["kind"], "bytes").count() == 0
    total = frame.agg(F.sum("bytes")).first()[0]
    sized = kd_shards(frame, ["kind"], "bytes", target_bytes=total // 5).groupBy("shard").agg(F.sum("bytes")).collect()
    assert len(sized) == 6 and max(r[1] for r in sized) <= total // 5 + 3 * 97


def test_licences(spark):
    texts = {
        "Text.\nReleased under the MIT License.": ["MIT"], "all RIGHTS  reserved": ["proprietary"], "The MIT License is nice.": [], None: [],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file\nexcept in compliance with the License. Hello.': ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.": ["CC-BY-4.0", "CC-BY-NC-4.0"],
    }
    found = license_scan(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["text"]: r["licenses"] for r in found.collect()} == texts


def test_licences_in_wrapped_notices(spark):
    mit = """MIT License

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM."""
    gpl = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
    apache = """# Copyright Example Authors
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law, software is distributed as it is."""
    wanted = {
        mit: ([6, 7], ["MIT"]), gpl: ([9, 10], ["GPL-3.0-or-later"]), apache: ([2, 3], ["Apache-2.0"]), gpl.replace("\n", "\r\n"): ([9, 10], ["GPL-3.0-or-later"]),
        "This file is not\nlicensed under the MIT License.": ([], []), "Licensed under the MIT License\nexcept for the images.": ([], []), "All rights. Reserved.": ([], []),
    }
    found = license_scan(spark.createDataFrame([(t,) for t in wanted], "text string"))
    assert {r["text"]: (r["sentence_ids"], r["licenses"]) for r in found.collect()} == wanted


BSD = """Copyright (c) 2020, The Example Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GNU = """{0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2} as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version."""


def test_usual_notices_name_their_licence(spark):
    notices = {
        BSD: "BSD-2-Clause", "Copyright 2020 A. All rights reserved.\n" + MIT: "MIT", "Copyright 2020 A. All rights reserved.": "proprietary",
        BSD + """3. Neither the name of the University of Example nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""": "BSD-3-Clause",
        GNU.format("This program", ";", "General Public License", ";", 2): "GPL-2.0-or-later", GNU.format("This program", ":", "General Public License", ",", 3): "GPL-3.0-or-later",
        GNU.format("This library", ";", "Lesser General Public License", ";", "2.1"): "LGPL-2.1-or-later", GNU.format("This library", ":", "Lesser General Public License", ",", 3): "LGPL-3.0-or-later",
        GNU.format("This program", ":", "Affero General Public License", ",", 3): "AGPL-3.0-or-later",
        """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""": "MPL-2.0",
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.": "0BSD",
        """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.""": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy.": "Unlicense",
        """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""": "Zlib",
    }
    frame = spark.createDataFrame([(text, "x") for text in notices] * 2, "text string, licenses string")
    found = license_scan(frame).collect()
    assert len(found) == 2 * len(notices)
    assert {r["text"]: r["licenses"] for r in found} == {text: [name] for text, name in notices.items()}
    assert license_scan(frame.limit(0)).count() == 0
    assert "Python" not in license_scan(frame)._jdf.queryExecution().executedPlan().toString()


def _labelled(spark):
    """Good texts are prose; bad ones are lists of single words between bars."""
    rows = [(k, _text(k, 60) if k % 2 else " | ".join(_text(k, 60).split()), k % 2) for k in range(200)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_quality_on_held_out_texts(spark, docs, empty):
    frame = _labelled(spark)
    model = fit_quality(frame.drop("quality"), frame.where("doc_id < 120"))
    held = quality_scores(frame.where("doc_id >= 120"), model).collect()
    assert all((r["score"] >= 0.3) == (r["quality"] == 1) for r in held)
    assert quality_scores(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality_scores(empty, model).count() == 0
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).probability(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_line_labels_on_held_out_texts(spark, docs, empty):
    frame = _labelled(spark)
    model = fit_line_labels(frame.drop("quality"), frame.where("doc_id < 120"))
    held = line_quality(frame.where("doc_id >= 120"), model).where("not base_failed").collect()
    assert len(held) > 30 and all(r["kept"] == (r["quality"] == 1) for r in held)
    counts = line_quality(spark.createDataFrame([("a b c d e\na b c d e\n$ é x y z",), (None,)], "text string"), model).collect()
    assert [tuple(r)[1:7] for r in counts] == [(15, 15, 1, 1, 10, True), (0, 0, 0, 0, 0, True)]
    assert line_quality(docs, model).count() == docs.count() and line_quality(empty, model).count() == 0


def test_likelihood_is_exact(monkeypatch):
    from itertools import product
    from math import log, prod

    monkeypatch.setattr(markov_model, "CHUNK", 3)
    pick = np.random.default_rng(1)
    even = lambda *n: (lambda x: x / x.sum(axis=-1, keepdims=True))(pick.random(n))
    model = markov_model.MarkovModel(even(3), even(3), even(3, 3), even(3, 5).T)
    symbols = pick.integers(0, 5, 8)
    wanted = [log(sum(model.start[p[0]] * model.emit[x[0], p[0]] * prod(model.change[p[k - 1], p[k]] * model.emit[x[k], p[k]] for k in range(1, len(x))) for p in product(range(3), repeat=len(x)))) for x in (symbols[:1], symbols[1:])]
    assert np.allclose(markov_model.log_likelihood(model, symbols, np.array([0, 1, 8])), wanted)


def test_language_scores(docs, empty):
    scores = language_scores(docs, "doc_id % 10 != 0")
    total = scores.groupBy().agg(F.sum("base_score"), F.sum("score"), F.count("*"), F.max("train_tokens")).first()
    assert total[1] > total[0] and total[2] == docs.count() and total[3] > 0
    assert language_scores(docs, "false").where("n_known > 0 or score > 1e-9").count() == 0
    assert language_scores(empty, "true").count() == 0
