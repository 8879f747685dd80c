"""Find licence notices in documents with a positional index of rare words.

Each notice is looked up by its rarest words, those with the highest inverse
document frequency in the corpus. An index leads from such a word to the notices
it stands in and its place there. Every occurrence in a document so votes for the
places those notices would start at; votes that agree mean the words stand in the
notice's order and distance. Only then is the notice's key phrase looked for,
without which a match does not count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.llm.contamination import once, plain_words


@dataclass(frozen=True)
class Notice:
    """The wording of a licence notice, and a phrase without which it does not count."""

    label: str
    text: str
    key: str

    def words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.text.lower())


#: Phrases that name a licence by themselves.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Creative Commons licences by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons() -> list[Notice]:
    """The short and the long name of each licence; the version keeps BY apart from BY-SA."""
    names = [(f"cc-{short.lower()}", f"{name} {version}") for short, long in CREATIVE_COMMONS.items() for name in (f"CC {short}", f"Commons {long}") for version in ("4.0", "3.0", "2.5", "2.0")]
    return [Notice(label, name, " ".join(re.findall("[a-z0-9]+", name.lower()))) for label, name in names]


NOTICES = (
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public license"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted"),
    Notice("mit", "Released under the MIT License", "mit license"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    Notice("agpl", "GNU Affero General Public License", "affero general public license"),
    Notice("artistic", "Licensed under the Artistic License", "the artistic license"),
    Notice("boost", "Distributed under the Boost Software License, Version 1.0", "boost software license"),
    Notice("bsd", "Licensed under the BSD License", "bsd license"),
    Notice("bsd", "BSD 2-Clause", "bsd 2 clause"),
    Notice("bsd", "BSD 3-Clause", "bsd 3 clause"),
    Notice("cc0", "CC0 1.0", "cc0 1 0"),
    Notice("cc0", "Licensed under CC0", "under cc0"),
    Notice("cc0", "Creative Commons Zero", "creative commons zero"),
    Notice("cddl", "Common Development and Distribution License", "common development and distribution license"),
    Notice("epl", "Eclipse Public License", "eclipse public license"),
    Notice("eupl", "European Union Public Licence", "european union public licence"),
    Notice("gfdl", "GNU Free Documentation License", "gnu free documentation license"),
    Notice("isc", "ISC License", "isc license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Notice("lgpl", "GNU Lesser General Public License", "lesser general public license"),
    Notice("mpl", "Mozilla Public License", "mozilla public license"),
    Notice("ofl", "SIL Open Font License", "open font license"),
    Notice("zlib", "zlib License", "zlib license"),
    Notice("zlib", "This software is provided 'as-is', without any express or implied warranty", "provided as is without any express or implied warranty"),
    *_creative_commons(),
)


def rare_words(docs: DataFrame, notices: Sequence[Notice], most: int) -> list[list[tuple[str, int, float]]]:
    """For each notice, up to ``most`` of its words that are rarest in ``docs``, with place and weight.

    Words that no document holds find nothing and are left out. Only one count
    for each word of the notices reaches the driver.
    """
    words = sorted({w for n in notices for w in n.words()})
    held = F.array_intersect(plain_words(F.col("text")), F.array(*map(F.lit, words)))
    rows = docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    count = {r["word"]: r["count"] for r in rows}
    every = count.get("", 0)
    weight = {w: math.log((every + 1) / n) for w, n in count.items() if w}
    found = []
    for notice in notices:
        place = {w: i for i, w in reversed(list(enumerate(notice.words()))) if w in weight}
        ranked = sorted(place, key=lambda w: (-weight[w], place[w]))[:most]
        found.append([(w, place[w], weight[w]) for w in ranked])
    return found


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    rare: int = 4,
    agreement: float = 0.7,
    id_column: str = "doc_id",
) -> DataFrame:
    """Licence phrases and notices in every document.

    Returns one row for each row of ``docs``: the id, ``n_words``, ``places``
    (where a phrase of ``phrases`` starts, in words from 0, ascending),
    ``phrase_labels`` and ``labels`` (with those of matching notices; both
    sorted arrays) and ``score``: 1 for a phrase, else the highest share of a
    matching notice's rare-word weight that stands in place, else 0. A notice
    matches from a share of ``agreement``. Null texts have no words. Other
    columns are ignored, and an empty table gives an empty result.
    """
    index = rare_words(docs, notices, rare)
    firsts = {p.split()[0] for p in phrases.values()}
    postings = _postings(index)
    wanted = sorted(firsts | set(postings))
    keys = F.array(*[F.lit(f" {n.key} ") for n in notices])
    names = F.array(*[F.lit(n.label) for n in notices])

    def scan(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.when(w.isin(wanted), F.struct(i.alias("at"), w.alias("word"))))
        return once(F.array_compact(placed), lambda hits: judge(words, hits))

    def judge(words: Column, hits: Column) -> Column:
        places = {label: F.transform(F.filter(hits, _starts(words, phrase.split())), lambda h: h["at"]) for label, phrase in phrases.items()}
        named = F.array(*[F.when(F.size(at) > 0, F.lit(label)) for label, at in places.items()])

        def has_key(match: Column) -> Column:
            return F.contains(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), F.get(keys, match["notice"]))

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(F.concat(*places.values())).alias("places"),
            F.array_compact(named).alias("named"),
            F.filter(_matches(hits, postings, agreement), has_key).alias("matches"),
        )

    rows = docs.select(F.col(id_column).alias("id"), once(plain_words(F.col("text")), scan).alias("x")).select("id", "x.*")
    matched = F.transform("matches", lambda m: F.get(names, m["notice"]))
    return rows.select(
        F.col("id").alias(id_column),
        "n_words",
        "places",
        F.array_sort("named").alias("phrase_labels"),
        F.array_sort(F.array_distinct(F.concat("named", matched))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least(F.coalesce(F.array_max("matches.share"), F.lit(0.0)), F.lit(1.0))).alias("score"),
    )


def _postings(index: list[list[tuple[str, int, float]]]) -> dict[str, list[tuple[int, int, float]]]:
    """For each rare word the notices it stands in, with its place and its share of the notice's weight."""
    postings: dict[str, list[tuple[int, int, float]]] = {}
    for notice, words in enumerate(index):
        total = sum(weight for _, _, weight in words)
        for word, place, weight in words:
            postings.setdefault(word, []).append((notice, place, weight / total))
    return postings


def _matches(hits: Column, postings: dict[str, list[tuple[int, int, float]]], agreement: float) -> Column:
    """Notices (notice, share) of whose weight at least ``agreement`` stands in place around one start.

    Every hit votes for the starts that its postings imply. Sorted votes bring
    those for one start of one notice together, where their shares add up.
    """
    if not postings:
        return F.array().cast("array<struct<notice: int, share: double>>")
    lists = [F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place"), F.lit(s).alias("share")) for n, p, s in found]) for found in postings.values()]
    index = F.map_from_arrays(F.array(*map(F.lit, postings)), F.array(*lists))

    def vote(hit: Column) -> Column:
        return F.transform(index[hit["word"]], lambda p: F.struct(p["notice"], (hit["at"] - p["place"]).alias("at"), p["share"]))

    votes = F.array_sort(F.flatten(F.transform(F.filter(hits, lambda h: h["word"].isin(list(postings))), vote)))
    none = F.lit(None).cast("int")
    start = F.struct(none.alias("notice"), none.alias("at"), F.lit(0.0).alias("sum"), F.array().cast("array<struct<notice: int, share: double>>").alias("found"))

    def add(done: Column, v: Column) -> Column:
        same = (v["notice"] == done["notice"]) & (v["at"] == done["at"])
        total = v["share"] + F.when(same, done["sum"]).otherwise(0.0)
        match = F.struct(v["notice"], total.alias("share"))
        found = F.when(total >= agreement, F.array_append(done["found"], match)).otherwise(done["found"])
        return F.struct(v["notice"], v["at"], total.alias("sum"), found.alias("found"))

    return F.aggregate(votes, start, add, lambda done: done["found"])


def _starts(words: Column, phrase: list[str]):
    rest = F.array(*map(F.lit, phrase))
    return lambda hit: (hit["word"] == phrase[0]) & (F.slice(words, hit["at"] + 1, F.lit(len(phrase))) == rest)
