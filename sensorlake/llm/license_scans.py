"""Licences in texts, recognised by known sentences in a known order.

Texts are cut into sentences and normalised; each sentence that a licence is known
by becomes its number, and the numbers of a text are matched against the rules of
the licences, longest first. All of it is column expressions over each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands in a sentence for up to twelve words of its own: the names of people, organisations or works.
NAMES = "somebodysnames"


def _free_software(work: str, license: str, version: str, sign: str, since: str) -> str:
    return (
        f"This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {license} "
        f"as published by the Free Software Foundation{since} either version {version} of the License, or (at your option) any later version."
    )


#: Sentences by which licences are known, with the numbers that rules use.
SENTENCES = {
    1: "Licensed under the Apache License, Version 2.0.",
    2: 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    3: "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    4: "Released under the MIT License.",
    5: "Licensed under the MIT License.",
    6: "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    7: 'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.',
    8: "This work is licensed under the GNU General Public License, version 3.",
    9: _free_software("program", "General Public License", "3", ":", ","),
    10: "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    11: "Licensed under CC BY-NC 4.0.",
    12: "Licensed under CC BY 4.0.",
    13: "Licensed under CC BY-SA 4.0.",
    14: "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    15: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    16: f"Neither the name of {NAMES} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    17: "All rights reserved.",
    18: 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    19: _free_software("program", "General Public License", "2", ";", ";"),
    20: _free_software("library", "Lesser General Public License", "2.1", ";", ";"),
    21: _free_software("library", "Lesser General Public License", "3", ":", ","),
    22: _free_software("program", "Lesser General Public License", "3", ":", ","),
    23: _free_software("program", "Affero General Public License", "3", ":", ","),
    24: "This program is free software; you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation.",
    25: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    26: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    27: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    28: f"To the extent possible under law, {NAMES} dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    29: "This is free and unencumbered software released into the public domain.",
    30: "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    31: 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
}

#: What "all rights reserved" stands for where no licence is named; licences themselves often begin with it.
RESERVED = "proprietary"

#: Licences (SPDX identifiers where there is one) and the sentences, in order, that stand for them.
RULES = [
    ("Apache-2.0", [1]), ("Apache-2.0", [2]), ("Apache-2.0", [2, 3]),
    ("MIT", [4]), ("MIT", [5]), ("MIT", [6, 7]),
    ("GPL-3.0-only", [8]), ("GPL-3.0-or-later", [9]), ("GPL-3.0-or-later", [9, 10]),
    ("CC-BY-NC-4.0", [11]), ("CC-BY-4.0", [12]), ("CC-BY-4.0", [14]), ("CC-BY-SA-4.0", [13]),
    ("BSD-2-Clause", [15]), ("BSD-3-Clause", [15, 16]), (RESERVED, [17]),
    ("MIT", [18]), ("MIT", [18, 6]), ("MIT", [18, 6, 7]), ("GPL-2.0-or-later", [19]), ("GPL-2.0-or-later", [19, 10]), ("GPL-2.0-only", [24]), ("GPL-2.0-only", [24, 10]),
    ("LGPL-2.1-or-later", [20]), ("LGPL-3.0-or-later", [21]), ("LGPL-3.0-or-later", [22]), ("LGPL-3.0-or-later", [22, 10]), ("AGPL-3.0-or-later", [23]), ("AGPL-3.0-or-later", [23, 10]),
    ("MPL-2.0", [25]), ("ISC", [26]), ("0BSD", [27]), ("CC0-1.0", [28]), ("Unlicense", [29]), ("Zlib", [30]), ("BSL-1.0", [31]),
]


def normalised_lines(text: Column) -> Column:
    """A text in lower case between line breaks, with one space for each run of other signs than letters and digits.

    A stop before white space becomes a line ``S`` of its own. Lines that go on in
    lower case, as wrapped text does, are joined to the one before; at all other
    breaks a sentence may end or go on.
    """
    joined = F.lower(F.concat(F.lit("\n"), F.regexp_replace(text, r"\n(?=\p{Ll})", " "), F.lit("\n")))
    parted = F.regexp_replace(F.regexp_replace(joined, r"[.!?]\s+", "\nS\n"), r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(parted, r" ?\n[ \n]*", "\n")


def _words(lines: Column) -> Column:
    """The words of normalised lines between single spaces, without stops at either end."""
    return F.btrim(F.translate(lines, "\n", " "), F.lit("S "))


def license_scan(docs: DataFrame, text_column: str = "text", sentences: dict[int, str] | None = None, rules: list[tuple[str, list[int]]] | None = None) -> DataFrame:
    """``docs`` with ``sentence_ids``, the known sentences of a text in their order, and ``licenses``, sorted.

    A known sentence counts wherever it fills whole lines or all between two stops,
    wrapped in any way and with comment signs or indents before its lines.
    A rule holds where its sentences follow each other, whatever unknown ones stand
    between. Longer rules come first, and a sentence counts for one rule only. That all
    rights are reserved counts where nothing else is found. Null
    and empty texts have neither. Every row stays; columns of those names are replaced.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    plain = {number: _words(normalised_lines(F.lit(sentence))) for number, sentence in sentences.items()}
    known = F.create_map(*(c for number, words in plain.items() for c in (words, F.lit(number))))
    longest_first = F.array_join(F.sort_array(F.array(*plain.values()), asc=False), "|")

    def as_pattern(words: Column) -> Column:
        """Words that line breaks may part; stops are the only capitals, so names never reach beyond one."""
        return F.replace(F.replace(words, F.lit(" "), F.lit(r"[ \n]")), F.lit(NAMES), F.lit(r"[^ \nS]+(?:[ \n][^ \nS]+){0,11}?"))

    def number(sentence: Column) -> Column:
        named = [F.when(F.rlike(sentence, as_pattern(words)), F.lit(k)) for k, words in plain.items() if NAMES in sentences[k]]
        return F.coalesce(known[_words(sentence)], *named)

    pattern = F.concat(F.lit(r"\n(?:"), as_pattern(longest_first), F.lit(r")(?=\n)"))
    found = F.regexp_extract_all(normalised_lines(F.coalesce(F.col(text_column), F.lit(""))), pattern, F.lit(0))
    numbers = F.transform(found, number)

    signs = F.concat(F.lit("<"), F.array_join(F.col("sentence_ids").cast("array<string>"), "><"), F.lit(">"))
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{n}>" for n in numbers)).alias("signs")) for name, numbers in ordered))
    start = F.struct(signs.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        left = F.replace(state["left"], rule["signs"], F.lit("|"))
        return F.when(F.contains(state["left"], rule["signs"]), F.struct(left.alias("left"), F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state)

    found = F.aggregate(table, start, apply, lambda state: F.array_sort(F.array_distinct(state["found"])))
    found = F.when(F.size(found) > 1, F.array_remove(found, RESERVED)).otherwise(found)
    nothing = F.array().cast("array<string>")
    return docs.withColumn("sentence_ids", numbers).withColumn("licenses", F.when(F.size("sentence_ids") > 0, found).otherwise(nothing))
