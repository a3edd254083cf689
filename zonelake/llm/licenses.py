"""Licence scans: lines and paragraphs compared with licence templates.

A text is normalised (lower case, only letters and digits kept) and cut into
lines and into paragraphs.  Each is compared with the templates by the Dice
coefficient of their sets of word pairs.  The coefficient can only reach the
threshold if both sets are of similar size and share one of the template's
longest pairs, which leaves few templates to compare with.  For notices that
share their line or paragraph with other text, the sentences of a line and all
runs of as many words as the template has, around such a pair, are compared too.

Relatives such as GPL and LGPL differ by a word or a number.  These marks must be
the same in the text and the template, however similar the rest is.  Wordings that
several licences share are reported under the family's name.

Only DataFrame functions are used.  NULL and empty texts match nothing, repeated
rows match alike, and of a licence's templates that fit a part the best is reported.
A notice on one line of a longer paragraph is reported for the line and the paragraph.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.sources.inputs import raw_table

MIN_DICE = 0.8
#: Words and numbers that tell a licence from its relatives.
MARKS = ("lesser", "affero", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs", *"0123456789")


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for licence, name, versions in (("GPL", "General", "23"), ("LGPL", "Lesser General", "23"), ("AGPL", "Affero General", "3")):
        yield licence, f"This work is licensed under the GNU {name} Public License."
        for version in versions:
            yield f"{licence}-{version}.0", f"This work is licensed under the GNU {name} Public License, version {version}."
            yield f"{licence}-{version}.0", (
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
                f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    yield "LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."
    yield "LGPL-2.1", ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                       "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.")


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    terms = {"SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for version, scope in (("4.0", "International"), ("3.0", "Unported")):
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            name = "-".join(["Attribution", *[terms[t] for t in kind.split("-")[1:]]])
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."
            yield f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."


#: Licence, and the wording of a notice or of one paragraph of the licence text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("All rights reserved", "All rights reserved."),
    *_gnu_templates(), *_creative_commons_templates(),
)


def marks_in(words: list[str]) -> list[str]:
    return sorted(set(words) & set(MARKS))


def word_pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def template_table(spark: SparkSession, templates: tuple = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per template and pair to look for: a text without any of these pairs can't reach the threshold.

    A text that reaches it shares at least ``need`` of the template's pairs, so
    it holds one of any ``all - need + 1`` of them; the longest are the rarest.
    """
    rows = []
    for number, (licence, wording) in enumerate(templates):
        words = re.findall(r"[a-z0-9]+", wording.lower())
        pairs = word_pairs(words)
        need = math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
        sought = sorted(pairs, key=lambda p: (-len(p), p))[: len(pairs) - need + 1]
        low, high = need, math.floor(len(pairs) * (2 - min_dice) / min_dice + 1e-9)
        rows += [(number, licence, sorted(pairs), marks_in(words), len(words) - 1, low, high, pair) for pair in sought]
    return spark.createDataFrame(rows, "template int, license string, pairs array<string>, marks array<string>, length int, low int, high int, pair string")


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _parts(plain: Column) -> Column:
    """Lines, and paragraphs of several lines, of the normalised text."""
    lines = F.transform(F.split(plain, "\n"), lambda line, i: F.struct(F.lit("line").alias("part"), i.alias("number"), F.trim(line).alias("words")))
    blocks = F.transform(F.split(plain, "\n ?\n"), lambda block, i: F.struct(F.lit("paragraph").alias("part"), i.alias("number"), F.trim(block).alias("words")))
    several = F.filter(blocks, lambda block: F.contains(block["words"], F.lit("\n")))
    return F.concat(lines, F.transform(several, lambda block: F.struct(
        block["part"].alias("part"), block["number"].alias("number"), F.regexp_replace(block["words"], r"\s+", " ").alias("words"))))


def _sentences(text: Column) -> Column:
    """The normalised sentences of lines that have several."""
    cut = F.transform(F.split(text, "\n"), lambda line, i: F.transform(F.split(line, r"[.!?;:]\s+"), lambda s: F.struct(
        F.lit("in line").alias("part"), i.alias("number"), F.trim(_plain(s)).alias("words"))))
    return F.flatten(F.filter(cut, lambda sentences: F.size(sentences) > 1))


def _blocks(words: Column, size: int) -> Column:
    """Blocks of twice ``size`` words that overlap by half: every run of ``size`` words lies in one."""
    block = F.lit(rf"(?:\S++ ?+){{1,{2 * size}}}+")
    later = F.regexp_replace(words, rf"^(?:\S++ ?+){{{size}}}+", "")
    return F.concat(F.regexp_extract_all(words, block, F.lit(0)), F.regexp_extract_all(later, block, F.lit(0)))


def _dice(found: Column, pairs: Column) -> Column:
    return 2 * F.size(F.array_intersect(found, pairs)) / (F.size(found) + F.size(pairs))


def _same_marks(words: Column, marks: Column) -> Column:
    return F.array_sort(F.array_intersect(F.array(*map(F.lit, MARKS)), words)) == marks


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: tuple = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document, part of it, and licence found there.

    Columns: the id, ``part`` (line or paragraph, or "in line" or "in paragraph"
    if only a passage of it matches), ``number`` (of the line or paragraph, from
    0), ``license``, and the ``template`` that fits best with its ``dice``.
    """
    wanted = template_table(docs.sparkSession, templates, min_dice)
    low, high, longest = wanted.agg(F.min("low"), F.max("high"), F.max("length")).first()
    sought = "|".join(sorted({r.pair.replace(" ", "[ \\n]+") for r in wanted.select("pair").collect()}))
    holds_one = rf"(?<![^ \n])(?:{sought})(?![^ \n])"
    plain = _plain(F.col(f"`{text}`"))
    all_parts = F.concat(_parts(plain), _sentences(F.col(f"`{text}`")))
    parts = (docs.where(plain.rlike(holds_one)).select(F.col(f"`{doc_id}`").alias(doc_id), F.inline(all_parts))
             .where(F.col("words").rlike(holds_one)))
    whole = F.array(F.struct(F.lit(False).alias("block"), F.col("words").alias("run")))
    blocks = F.transform(_blocks(F.col("words"), longest + 1), lambda b: F.struct(F.lit(True).alias("block"), F.trim(b).alias("run")))
    runs = parts.select(doc_id, "part", "number", F.inline(F.when(F.col("part").startswith("in "), whole).otherwise(F.concat(whole, blocks))))
    words = F.split("run", " ")
    listed = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    sized = (runs.where(F.col("run").rlike(holds_one)).withColumn("found", F.when(F.col("block"), listed).otherwise(F.array_distinct(listed)))
             .where(F.col("block") | F.size("found").between(low, high)))
    size, length, at = F.size("found"), F.col("length"), F.col("at") + 1
    starts = F.sequence(F.greatest(F.lit(1), at - length + 1), F.least(at, size - length + 1))
    best = F.array_max(F.transform(starts, lambda start: F.when(
        _same_marks(F.slice(words, start, length + 1), F.col("marks")), _dice(F.array_distinct(F.slice("found", start, length)), F.col("pairs")))))
    matches = (sized.select("*", F.posexplode("found").alias("at", "pair")).join(F.broadcast(wanted), "pair")
               .where(F.when(F.col("block"), size > length).otherwise(size.between(F.col("low"), F.col("high")) & _same_marks(words, F.col("marks"))))
               .withColumn("dice", F.when(F.col("block"), best).otherwise(_dice(F.col("found"), F.col("pairs"))))
               .where(F.col("dice") >= min_dice))
    # A part that matches as a whole is not reported again for a passage of it.
    is_whole = ~F.col("block") & ~F.col("part").startswith("in ")
    unit = F.regexp_replace("part", "^in ", "").alias("unit")
    best_fit = F.max(F.struct(is_whole.alias("whole"), "dice", (-F.col("template")).alias("first"))).alias("m")
    return (matches.groupBy(doc_id, unit, "number", "license").agg(best_fit)
            .select(doc_id, F.when(F.col("m.whole"), F.col("unit")).otherwise(F.concat(F.lit("in "), F.col("unit"))).alias("part"),
                    "number", "license", (-F.col("m.first")).alias("template"), "m.dice"))


def license_query(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan_licenses(raw_table(spark, root, "documents"))
