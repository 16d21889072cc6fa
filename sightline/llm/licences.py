"""Find licence notices: passages compared with licence templates by the Dice coefficient of their word bigrams.

A passage is a line of a text, the whole text, or a run of words as long as a template. Both sides are normalised: lower-case ASCII letters and digits, one space
between words. If two passages are as alike as ``LEAST_DICE`` asks, their numbers of bigrams can't differ by more than a factor, so a
passage's size alone leaves few templates to compare. What tells licences apart, their names and versions, must be the same on both sides. A few marker words rule out most other passages. Runs start where a template
would, going by the place of its marker words.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

LEAST_DICE = 0.8
#: Words of templates that are too frequent elsewhere to mark a notice, if others do.
FREQUENT = {"by", "following", "general", "notice", "source", "subject", "this", "under", "version", "with", "without", "work"}

#: Words that tell licences apart, or deny them.
TELLING = {*"0123456789", "affero", "apache", "bsd", "cc", "cc0", "gpl", "isc", "lesser", "library", "mit", "mozilla", "nc", "nd", "noderivatives",
           "noncommercial", "not", "sa", "sharealike"}

#: The wording of common licence notices.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ),
    "GPL-2.0-only": ("Licensed under the GNU General Public License, version 2.",),
    "GPL-3.0-only": ("Licensed under the GNU General Public License, version 3.",),
    "LGPL-2.1-only": ("Licensed under the GNU Lesser General Public License, version 2.1.",),
    "LGPL-3.0-only": ("Licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0-only": ("Licensed under the GNU Affero General Public License, version 3.",),
    "LGPL-2.1-or-later": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "AGPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0-or-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is marked with CC0 1.0 Universal.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon "
        'the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or a database (each, a "Work").',
    ),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEMPLATES |= {
    f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {long} {version} {reach} License.",
    ) for short, long in CREATIVE_COMMONS.items() for version, reach in (("3.0", "Unported"), ("4.0", "International"))
}
for _short, _long in CREATIVE_COMMONS.items():
    TEMPLATES[f"CC-{_short}-4.0"] += (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative "
        f'Commons {_long} 4.0 International Public License ("Public License").',)


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def _template_bigrams() -> list[tuple[str, list[str]]]:
    found = []
    for licence, notices in TEMPLATES.items():
        for notice in notices:
            terms = re.sub("[^a-z0-9]+", " ", notice.lower()).split()
            found.append((licence, [f"{a} {b}" for a, b in zip(terms, terms[1:])]))
    return found


def telling(grams: list[str]) -> list[str]:
    """The telling words of a template, in order."""
    return sorted({w for gram in grams for w in gram.split()} & TELLING)


def _telling(terms: Column) -> Column:
    return F.array_sort(F.array_intersect(terms, F.array(*map(F.lit, sorted(TELLING)))))


def _terms_of(grams: Column) -> Column:
    return F.flatten(F.transform(grams, lambda gram: F.split(gram, " ")))


def marker_words(grams: list[str], least: float) -> set[str]:
    """Words of a template of which every passage that is alike enough holds one.

    Such a passage shares ``least / (2 - least)`` of the bigrams or more. Once the markers' bigrams are more than the rest that may be
    missing, a passage without any marker is out. Long words come first: they are rare in other texts.
    """
    left, markers = list(grams), set()
    while len(left) >= len(grams) * least / (2 - least):
        candidates = {w for gram in left for w in gram.split()}
        best = max(sorted(candidates), key=lambda w: (w not in FREQUENT, min(len(w), 6), sum(w in gram.split() for gram in left)))
        markers.add(best)
        left = [gram for gram in left if best not in gram.split()]
    return markers


def _computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with further columns that later conditions read instead of working them out again for each mention."""
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _best_match(least: float) -> Column:
    """The most alike template of those whose size fits, as a struct of ``dice`` and ``licence``; null if none does."""
    matches = []
    for licence, grams in _template_bigrams():
        low, high = len(grams) * least / (2 - least), len(grams) * (2 - least) / least
        shared = F.size(F.array_intersect("bigrams", F.array(*map(F.lit, sorted(set(grams))))))
        alike = F.struct((2 * shared / (F.col("size") + len(grams))).alias("dice"), F.lit(licence).alias("licence"))
        same = F.col("telling") == F.array(*map(F.lit, telling(grams))).cast("array<string>")
        matches.append(F.when(F.col("size").between(low, high) & same, alike))
    return F.greatest(*matches)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] <= b["start"] + b["size"]) & (b["start"] <= a["start"] + a["size"])


def _notices_within(documents: DataFrame, least: float) -> DataFrame:
    """``(doc_id, line, licence, dice)``: runs of words that are notices, in texts that are none as a whole.

    ``line`` is where the run begins; a line that is a notice by itself begins no run. Of runs that overlap, the one that shares most with
    its template counts.
    """
    templates, anchors, markers = [], [], set()
    for k, (licence, grams) in enumerate(_template_bigrams()):
        own = marker_words(grams, least)
        markers |= own
        templates.append({"licence": licence, "size": len(grams), "grams": sorted(set(grams)), "telling": telling(grams)})
        anchors += [{"gram": gram, "template": k, "offset": at} for at, gram in enumerate(grams) if own & set(gram.split())]
    known = F.from_json(F.lit(json.dumps(templates)), "array<struct<licence string, size int, grams array<string>, telling array<string>>>")
    places = F.from_json(F.lit(json.dumps(anchors)), "array<struct<gram string, template int, offset int>>")
    anchor_grams = F.array(*map(F.lit, sorted({a["gram"] for a in anchors})))

    def is_notice(grams: Column) -> Column:
        size = F.size(grams)
        fitting = F.filter(known, lambda t: size.between(t["size"] * least / (2 - least), t["size"] * (2 - least) / least))
        return F.exists(fitting, lambda t: (2 * F.size(F.array_intersect(grams, t["grams"])) / (size + t["size"]) >= least)
                        & (_telling(_terms_of(grams)) == t["telling"]))

    def run(place: Column) -> Column:
        template = F.get(known, place["template"])
        grams = F.slice("bigrams", place["start"] + 1, template["size"])
        shared = F.size(F.array_intersect(grams, template["grams"]))
        denied = F.coalesce(F.get("bigrams", place["start"] - 1).startswith("not "), F.lit(False))
        return F.struct(((_telling(_terms_of(grams)) == template["telling"]) & ~denied).alias("same"), shared.alias("shared"), (2 * shared / (F.size(grams) + template["size"])).alias("dice"), F.size(grams).alias("size"), template["licence"].alias("licence"), place["start"].alias("start"))

    marked = documents.where(F.lower("text").rlike(f"(?<![a-z0-9])(?:{'|'.join(sorted(markers))})(?![a-z0-9])"))
    split = _computed_once(marked.select("doc_id", "text"), lines=F.transform(
        F.split("text", "\n"), lambda x: F.filter(F.split(normalised(x), " "), lambda word: word != ""))).drop("text")
    flat = _computed_once(split, terms=F.flatten("lines")).where(F.size("terms") > 1)
    paired = _computed_once(flat, bigrams=F.zip_with(
        F.slice("terms", 1, F.size("terms") - 1), F.slice("terms", 2, F.size("terms") - 1), lambda a, b: F.concat_ws(" ", a, b)))
    likely = paired.where(F.arrays_overlap("bigrams", anchor_grams)).drop("terms")
    hits = _computed_once(likely, hits=F.filter(F.transform("bigrams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))),
                                                lambda hit: F.array_contains(anchor_grams, hit["gram"])))
    starts = _computed_once(hits, starts=F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.transform(
        F.filter(places, lambda a: a["gram"] == hit["gram"]),
        lambda a: F.struct(a["template"].alias("template"), F.greatest(hit["at"] - a["offset"], F.lit(0)).alias("start"))))))).drop("hits")
    alike = _computed_once(starts, runs=F.filter(F.transform("starts", run), lambda x: (x["dice"] >= least) & x["same"])).drop("starts")
    alike = alike.where((F.size("runs") > 0) & ~is_notice(F.col("bigrams")))
    none = F.slice("runs", 1, 0)
    best = _computed_once(alike, best=F.aggregate(F.sort_array("runs", asc=False), none, lambda kept, x: F.when(
        F.exists(kept, lambda other: _overlap(other, x)), kept).otherwise(F.concat(kept, F.array(x)))),
        line_of=F.flatten(F.transform("lines", lambda terms, k: F.array_repeat(k, F.size(terms)))))
    found = best.select("doc_id", "lines", "bigrams", "line_of", F.explode("best").alias("run"))
    found = _computed_once(found, line=F.get("line_of", F.col("run.start")))
    whole_line = F.slice("bigrams", F.array_position("line_of", F.col("line")).cast("int"), F.size(F.get("lines", F.col("line"))) - 1)
    return found.where(~is_notice(whole_line)).select("doc_id", "line", "run.licence", "run.dice")


def find_licences(documents: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """``(doc_id, line, licence, dice)``: every licence notice in ``documents`` (``doc_id``, ``text``).

    ``line`` is where the notice begins, counted from 0; it is -1 where the whole text of several lines is a notice. A repeated bigram counts once among those shared and each
    time in the sizes. Each passage gets its most alike licence (of equals, the last by name). Null and blank texts have none, and
    repeated rows give repeated results. Other columns are ignored.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "passage"))
    whole = documents.where(F.instr("text", "\n") > 0).select("doc_id", F.lit(-1).alias("line"), F.col("text").alias("passage"))
    counts = [len(grams) for _, grams in _template_bigrams()]
    fewest, most = min(counts) * least / (2 - least), max(counts) * (2 - least) / least
    # n bigrams are n + 1 words with a character and a gap each at least: shorter passages need no normalising.
    passages = lines.union(whole).where(F.length("passage") > 2 * fewest)
    passages = _computed_once(passages, plain=normalised(F.col("passage"))).drop("passage")
    sized = _computed_once(passages, size=F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))))
    fitting = sized.where(F.col("size").between(fewest, most))
    split = _computed_once(fitting, terms=F.split("plain", " "))
    markers = set().union(*(marker_words(grams, least) for _, grams in _template_bigrams()))
    likely = split.where(F.arrays_overlap("terms", F.array(*map(F.lit, sorted(markers)))))
    paired = _computed_once(likely, bigrams=F.zip_with(
        F.slice("terms", 1, F.col("size")), F.slice("terms", 2, F.col("size")), lambda a, b: F.concat_ws(" ", a, b)))
    paired = _computed_once(paired, telling=_telling(F.col("terms")))
    return (_computed_once(paired, best=_best_match(least)).where(F.col("best.dice") >= least)
            .select("doc_id", "line", "best.licence", "best.dice").union(_notices_within(documents, least)))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents: see ``find_licences``."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
