"""Licence notices in documents, compared with known ones by the words that stand next to each other.

A notice may stand anywhere in a text: on a line of its own, within a
sentence or above code. Any run of words is a candidate that begins and ends
with word pairs of a licence template. Its set of word pairs is compared with
the template's by the Dice coefficient. A template is looked for only in
texts that hold enough of its pairs for a sufficient coefficient. Everything
is built from DataFrame functions, in one pass and without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

LEAST_DICE = 0.8

# The conditions of the BSD licences. The opening alone doesn't tell which of them is meant.
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:")
BSD_TWO_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
# Licences that source files name in a line of their own.
SPDX_LICENSES = ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-NC-ND-4.0",
                 "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC",
                 "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")

# Customary notices: licence and wording.
TEMPLATES = (
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_LICENSES),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", BSD_OPENING),
    ("BSD-2-Clause", f"{BSD_OPENING} {BSD_TWO_CLAUSES}"),
    ("BSD-3-Clause", f"{BSD_OPENING} {BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    *((f"{short}-{version}", wording.format(name=name, version=number)) for short, version, name, number in (
        ("AGPL", "3.0", "Affero General Public License", "3"),
        ("GPL", "2.0", "General Public License", "2"),
        ("GPL", "3.0", "General Public License", "3"),
        ("LGPL", "2.1", "Lesser General Public License", "2.1"),
        ("LGPL", "3.0", "Lesser General Public License", "3"),
    ) for wording in (
        "This work is licensed under the GNU {name}, version {version}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.")),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def _given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring words in their order, without case and punctuation."""
    plain = F.lower(F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))
    return _given(F.split(plain, " "), lambda words: F.when(
        F.size(words) > 1, F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1),
                                      F.slice(words, F.lit(2), F.size(words) - 1),
                                      lambda one, other: F.concat_ws(" ", one, other)))
        .otherwise(F.array().cast("array<string>")))


def notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, text: str = "text",
            carry: list[str] | None = None, least_dice: float = LEAST_DICE) -> DataFrame:
    """``carry`` columns (all by default) of each row once per notice in it, with ``license``, ``dice`` and ``notice``.

    Notices don't overlap: of several readings of the same words, the one
    with the most word pairs of its template counts; of equals, the more
    similar one, then the licence that comes last by name. Null and empty texts have no notices,
    repeated rows are each reported. Input columns that bear one of the new
    names are replaced.
    """
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in ("license", "dice", "notice")]
    known = docs.sparkSession.createDataFrame(list(templates), "license string, wording string")
    known = [(row["license"], row["pairs"]) for row in known.select(
        "license", F.array_distinct(word_pairs(F.col("wording"))).alias("pairs")).collect() if row["pairs"]]
    if not known:
        raise ValueError("a licence template needs at least two words")
    # Dice of sets with a and b members is at most 2 * min(a, b) / (a + b).
    reach = least_dice / (2 - least_dice)
    models = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(pairs).alias("pairs"),
                                F.lit(math.ceil(len(pairs) * reach - 1e-9)).alias("least"),
                                F.lit(math.floor(len(pairs) / reach + 1e-9)).alias("most")) for name, pairs in known))
    telling = F.lit(sorted({pair for _, pairs in known for pair in pairs}))

    def readings(pairs: Column, met: Column, model: Column) -> Column:
        """For each place where the template may begin, the most similar run of words from there."""
        def run(places: Column, first: Column, number: Column) -> Column:
            ends = F.transform(F.slice(places, number + 1, model["most"]), lambda last, more: F.struct(
                ((more + 1) / (last - first + 1 + F.size(model["pairs"]))).alias("likeness"), last.alias("last")))
            return _given(F.array_max(ends)["last"], lambda last: _given(
                F.array_distinct(F.slice(pairs, first + 1, last - first + 1)), lambda own: _given(
                    F.size(F.array_intersect(own, model["pairs"])), lambda both: F.struct(
                        both.alias("both"), (F.lit(2.0) * both / (F.size(own) + F.size(model["pairs"]))).alias("dice"),
                        model["license"].alias("license"), first.alias("first"), last.alias("last")))))

        places = F.transform(F.filter(met, lambda one: F.array_contains(model["pairs"], one["pair"])),
                             lambda one: one["at"])
        return _given(places, lambda places: F.filter(
            F.transform(F.filter(F.transform(places, lambda first, number: F.struct(
                first.alias("first"), number.alias("number"))),
                # Enough of the template's pairs follow closely enough.
                lambda one: F.coalesce(F.get(places, one["number"] + model["least"] - 1) - one["first"]
                                       < model["most"], F.lit(False))),
                lambda one: run(places, one["first"], one["number"])),
            lambda found: found["dice"] >= least_dice))

    def apart(found: Column) -> Column:
        none = F.filter(found, lambda one: F.lit(False))
        return F.aggregate(F.sort_array(found, asc=False), none, lambda kept, one: F.when(
            F.exists(kept, lambda other: (other["first"] <= one["last"] + 1) & (one["first"] <= other["last"] + 1)),
            kept).otherwise(F.concat(kept, F.array(one))))

    def among(pairs: Column) -> Column:
        def with_shared(shared: Column) -> Column:
            possible = F.filter(models, lambda model: F.size(F.array_intersect(shared, model["pairs"])) >= model["least"])
            met = F.filter(F.transform(pairs, lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))),
                           lambda one: F.array_contains(shared, one["pair"]))
            return _given(possible, lambda possible: F.when(F.size(possible) > 0, _given(met, lambda met: _given(
                F.flatten(F.transform(possible, lambda model: readings(pairs, met, model))), apart))))
        return _given(F.array_intersect(pairs, telling), with_shared)

    def with_wording(found: Column) -> Column:
        words = F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
        return F.when(F.size(found) > 0, _given(words, lambda words: F.transform(found, lambda one: F.struct(
            one["license"].alias("license"), one["dice"].alias("dice"), F.regexp_replace(F.array_join(
                F.slice(words, one["first"] + 1, one["last"] - one["first"] + 2), ""), r"\s+$", "").alias("notice")))))

    found = _given(_given(word_pairs(F.col(text)), among), with_wording)
    return (docs.select(*dict.fromkeys([*wanted, text])).select(*wanted, F.explode(found).alias("_found"))
            .select(*wanted, "_found.license", "_found.dice", "_found.notice"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it names."""
    return notices(read_table(spark, folder, "documents", ["doc_id", "text"]), carry=["doc_id"])
