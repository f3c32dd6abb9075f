"""Licence notices in text, by likeness to known templates.

Lines and paragraphs are normalised to lower-case words and compared with templates by
the Dice coefficient of their word pairs. Longer ones are also searched for a template
in windows of its length. Single digits count as equal there; the version of a licence
is read from the matched words afterwards. Everything runs as column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
GNU_KINDS = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
# Usual notices, as the licences' own texts suggest them or as they are often shortened,
# and the titles that head full licence texts. Names in VERSIONED get the version found.
TEMPLATES = (
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    *[
        (name, text.format(kind))
        for name, kind in GNU_KINDS.items()
        for text in (
            "This work is licensed under the GNU {} Public License, version 3.",
            "Licensed under the GNU {} Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
            "your option) any later version.",
            "GNU {} Public License Version 3, 29 June 2007",
        )
    ],
    ("GPL", "GNU General Public License Version 2, June 1991"),
    ("LGPL", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache", "Apache License Version 2.0, January 2004"),
    ("MPL", "Mozilla Public License Version 2.0 1. Definitions"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *[(f"CC-{kind}", f"Licensed under CC {kind} 4.0.") for kind in CC_KINDS],
    *[
        (
            f"CC-{kind}",
            f"This work is licensed under a Creative Commons {'-'.join(CC_PARTS[k] for k in kind.split('-'))} 4.0 "
            "International License.",
        )
        for kind in CC_KINDS
    ],
    ("CC0", "Licensed under CC0 1.0."),
    ("CC0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Licensed under the ISC License."),
    ("BSD", "Licensed under the BSD License."),
    ("All rights reserved", "All rights reserved."),
)
VERSIONED = re.compile("Apache|MPL|CC|A?L?GPL")
# A version in normalised words: one or two digits after what names the licence.
VERSION = r"\b(?:version|v|license|cc0|by|nc|nd|sa|attribution|noncommercial|noderivatives|noderivs|sharealike) (\d)\b(?: (\d)\b)?"
LEAST_DICE = 0.8


def template_pairs(text: str) -> list[str]:
    """Distinct word pairs of a template, normalised like the documents."""
    words = re.sub(r"\b\d\b", "0", re.sub(r"[\W_]+", " ", text.lower())).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_pattern(templates: list[list[str]], least_dice: float) -> str:
    """Pattern that every text near one of the templates matches somewhere.

    Such a text has at least ``least_dice / (2 - least_dice)`` of the template's pairs.
    So of any more than the other share of the pairs it has at least one; the longest
    pairs are taken, as they are rarest elsewhere.
    """
    chosen: set[str] = set()
    for pairs in templates:
        may_lack = int(len(pairs) * (1 - least_dice / (2 - least_dice)))
        chosen.update(sorted(pairs, key=lambda p: (-len(p), p))[: may_lack + 1])
    forms = [re.sub(r"\b0\b", r"\\d", p).replace(" ", r"[^\p{L}\p{N}]++") for p in sorted(chosen)]
    return r"\b(?:" + "|".join(forms) + ")"


def split_words(unit: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(unit), r"[^\p{L}\p{N}]++", " ")), " ")


def word_pairs(words: Column) -> Column:
    """Neighbouring words, in their order, with single digits made equal."""
    even = F.transform(words, lambda w: F.when(w.rlike(r"^\d$"), "0").otherwise(w))
    return F.transform(
        F.arrays_zip(F.slice(even, 1, F.size(words) - 1).alias("a"), F.slice(even, 2, F.size(words)).alias("b")),
        lambda pair: F.concat(pair["a"], F.lit(" "), pair["b"]),
    )


def with_version(name: Column, words: Column) -> Column:
    text = F.array_join(words, " ")
    major, minor = F.regexp_extract(text, VERSION, 1), F.regexp_extract(text, VERSION, 2)
    return F.when(major == "", name).otherwise(
        F.concat(name, F.lit("-"), major, F.lit("."), F.when(minor == "", "0").otherwise(minor))
    )


def best_apart(finds: Column) -> Column:
    """Of finds that overlap, the most similar one, and the longer of equals."""

    def add(kept: Column, find: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = (find["dice"] > last["dice"]) | ((find["dice"] == last["dice"]) & (find["shared"] > last["shared"]))
        return (
            F.when((F.size(kept) == 0) | (find["start"] > last["end"]), F.concat(kept, F.array(find)))
            .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(find)))
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(finds), F.filter(finds, lambda _: F.lit(False)), add)


def match_licenses(docs: DataFrame, text: str = "text", least_dice: float = LEAST_DICE) -> DataFrame:
    """Add ``notices``: the licence notices of every whole text.

    Each is ``(license, dice)``, the most similar template of a line, of a paragraph or
    of a place within one, if the coefficient reaches ``least_dice``. Each licence is
    listed once, with its largest coefficient. A notice that names no version gives the
    licence's bare name, unless the text has one with a version. Null and empty texts
    have none. An input column named ``notices`` is replaced.
    """
    known = [(name, template_pairs(body)) for name, body in TEMPLATES]
    templates = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(bool(VERSIONED.match(name))).alias("versioned"),
                F.array(*map(F.lit, pairs)).alias("pairs"),
                F.lit(len(re.findall(r"[^\W_]+", body)) - 1).alias("length"),
            )
            for (name, pairs), (_, body) in zip(known, TEMPLATES)
        ]
    )
    # 2 * shared / (a + b) reaches the limit only with this share of the template's pairs.
    least_share = least_dice / (2 - least_dice)

    def finds(unit: Column) -> Column:
        """Places of a unit that are near a template."""
        pairs, size = unit["pairs"], F.size(unit["pairs"])

        def places(template: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(1), size), lambda i: F.array_contains(template["pairs"], F.get(pairs, i - 1)))
            windows = F.transform(starts, lambda i: F.struct(i.alias("start"), template["length"].alias("length")))
            whole = F.array(F.struct(F.lit(1).alias("start"), size.alias("length")))
            tried = F.when(size > template["length"], F.concat(whole, windows)).otherwise(whole)

            def compare(place: Column) -> Column:
                part = F.array_distinct(F.slice(pairs, place["start"], place["length"]))
                counts = F.array(F.struct(F.size(part).alias("n"), F.size(F.array_intersect(part, template["pairs"])).alias("shared")))
                return F.transform(
                    counts,
                    lambda c: F.struct(
                        place["start"].alias("start"),
                        (place["start"] + place["length"]).alias("end"),
                        (2.0 * c["shared"] / (c["n"] + F.size(template["pairs"]))).alias("dice"),
                        c["shared"].alias("shared"),
                        template["name"].alias("name"),
                        template["versioned"].alias("versioned"),
                    ),
                )[0]

            return F.filter(F.transform(tried, compare), lambda find: find["dice"] >= least_dice)

        likely = F.filter(
            templates, lambda t: F.size(F.array_intersect(pairs, t["pairs"])) >= least_share * F.size(t["pairs"]) - 1e-9
        )
        return F.transform(
            best_apart(F.flatten(F.transform(likely, places))),
            lambda find: F.struct(
                F.when(
                    find["versioned"],
                    with_version(find["name"], F.slice(unit["words"], find["start"], find["end"] - find["start"] + 1)),
                )
                .otherwise(find["name"])
                .alias("license"),
                find["dice"].alias("dice"),
                find["name"].alias("name"),
                find["versioned"].alias("versioned"),
            ),
        )

    def settle(found: Column) -> Column:
        """Each licence once, and bare names only where no version is known."""
        return F.transform(
            F.filter(
                found,
                lambda f: ~F.exists(
                    found,
                    lambda g: ((g["license"] == f["license"]) & (g["dice"] > f["dice"]))
                    | (f["versioned"] & (f["license"] == f["name"]) & (g["name"] == f["name"]) & (g["license"] != g["name"])),
                ),
            ),
            lambda f: F.struct(f["license"].alias("license"), f["dice"].alias("dice")),
        )

    pattern = telling_pattern([pairs for _, pairs in known], least_dice)
    body = F.coalesce(F.col(text), F.lit(""))
    units = F.array_distinct(F.concat(F.split(body, "\n"), F.split(body, r"\n[ \t\r]*\n")))
    worded = F.transform(F.filter(units, lambda u: F.lower(u).rlike(pattern)), split_words)
    paired = F.transform(worded, lambda words: F.struct(words.alias("words"), word_pairs(words).alias("pairs")))
    found = F.array_distinct(F.flatten(F.transform(paired, finds)))
    notices = F.transform(F.array(found), settle)[0]
    none = F.array().cast("array<struct<license:string,dice:double>>")
    return docs.withColumn("notices", F.when(F.lower(body).rlike(pattern), notices).otherwise(none))
