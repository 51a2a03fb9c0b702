"""Finding license notices in text.

Two ways are combined. Short fixed phrases are found wherever their words stand in a row. Whole
notices are found by an exact set-similarity join between the blocks of all texts and a list
of templates: a block matches if it holds a share ``containment`` of a template's distinct
words, in any order and among any others. A block is a line or, as notices are often wrapped,
a short line with the next few.

The join avoids comparing every block with every template. Words are ordered by how many
blocks hold them, rarest first. A block that matches must hold one of a template's first
few words (its prefix); it must be long enough; and at the word they share, both must have
enough words left. Only blocks that pass are compared in full, so nothing is missed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

#: Label: the phrase whose words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Label: notices that carry it, as words in lower case.
TEMPLATES = {
    "apache": ["licensed under the apache license version 2 0",
               "you may not use this file except in compliance with the license",
               "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl": ["this work is licensed under the gnu general public license",
            "this program is free software you can redistribute it under the terms of the gnu general public license"],
    "mozilla": ["this source code form is subject to the terms of the mozilla public license"],
    "cc-by-nc": ["licensed under cc by nc"],
    "cc-by": ["this work is licensed under a creative commons attribution license"],
    "public-domain": ["this work is released into the public domain"],
}
#: Everything that is no letter, digit or character beyond ASCII (texts are in lower case).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A line of at most so many characters may be a part of wrapped text, ...
WRAPPED = 120
#: ... whose notices stand on up to so many lines.
LINES = 4


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def phrase_places(words: Column, phrase: str) -> Column:
    """The places in ``words`` (from 0) where the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def at(i: Column) -> Column:
        return reduce(Column.__and__, [F.get(words, i + k) == p for k, p in enumerate(parts)])

    return F.filter(F.transform(words, lambda w, i: F.when((w == parts[0]) & at(i), i)), lambda i: i.isNotNull())


def scan_licenses(spark: SparkSession, docs: DataFrame, containment: float = 0.9,
                  phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_words, places, notices``.

    ``places`` maps each label of ``phrases`` to the word positions where its phrase starts.
    ``notices`` lists the matching blocks: ``line`` (the first, from 0), ``label``, ``share`` of the
    template's words. A notice on several lines is listed where it starts. Null and empty texts have no words, no places and no notices. Rows alike in doc_id
    and text get the same answer; further columns are ignored whatever their names.
    """
    notices = [(label, i, sorted(set(t.split()))) for label, ts in templates.items() for i, t in enumerate(ts)]
    vocabulary = sorted({w for _, _, ws in notices for w in ws})
    fewest = min(math.ceil(containment * len(ws)) for _, _, ws in notices)

    # Beyond ASCII, lower() changes no word that could equal a word of a phrase or template.
    low = F.lower(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), low.alias("low"))
    known = lambda line: F.array_distinct(F.filter(_words(line), lambda w: w.isin(vocabulary)))
    none = F.array().cast("array<string>")
    per_line = F.transform(F.split("low", "\n"), lambda line: F.struct(known(line).alias("known"), (F.length(line) <= WRAPPED).alias("short")))

    def block(lines: Column, line: Column, i: Column) -> Column:
        """The known words of a line, and those of the lines that it may go on in."""
        more, goes_on = none, line["short"]
        for by in range(1, LINES):
            following = F.get(lines, i + by)
            goes_on = goes_on & F.coalesce(following["short"], F.lit(False))
            more = F.concat(more, F.when(goes_on, following["known"]).otherwise(none))
        more = F.when(F.size(line["known"]) > 0, F.array_distinct(more)).otherwise(none)
        return F.struct(i.alias("line"), line["known"].alias("first"), more.alias("more"))

    blocks_of = lambda lines: F.filter(F.transform(lines, lambda line, i: block(lines, line, i)),
                                       lambda x: F.size(F.array_union(x["first"], x["more"])) >= fewest)
    lines = _let(per_line, blocks_of)
    joined = _let(_words(F.col("low")), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), *[
        F.when(F.col("low").contains(max(p.split(), key=len)), phrase_places(w, p)).otherwise(F.array().cast("array<int>")).alias(label)
        for label, p in phrases.items()]))
    scanned = stored(spark, texts.select("doc_id", "text_hash", joined.alias("found"), lines.alias("lines")), "license-words")

    # How many blocks start with a line that holds each word; there are no more than the templates' words.
    counts = (scanned.select(F.explode(F.flatten("lines.first")).alias("word")).groupBy("word").count().collect())
    held = {r["word"]: r["count"] for r in counts}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (held.get(w, 0), w)))}
    index = []
    for label, i, words in notices:
        ranks, need = sorted(rank[w] for w in words), math.ceil(containment * len(words))
        index += [(r, at, label, i, ranks, need) for at, r in enumerate(ranks[: len(ranks) - need + 1])]
    prefixes = spark.createDataFrame(index, "word int, at int, label string, notice int, ranks array<int>, need int")

    ranks = F.create_map(*[F.lit(x) for w, i in rank.items() for x in (w, i)])
    ranked = lambda words: F.transform(words, lambda w: F.element_at(ranks, w))
    blocks = scanned.select("doc_id", "text_hash", F.explode("lines").alias("x")).select(
        "doc_id", "text_hash", "x.line", ranked("x.first").alias("first"), ranked("x.more").alias("more"),
        F.array_sort(ranked(F.array_union("x.first", "x.more"))).alias("own"))
    firsts = sorted({r for r, *_ in index})
    probes = F.filter(F.transform("own", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda x: x["word"].isin(firsts))
    probed = blocks.select("*", F.explode(probes).alias("probe")).select("*", "probe.word", "probe.place")
    long_enough = F.size("own") >= F.col("need")
    enough_left = 1 + F.least(F.size("ranks") - F.col("at") - 1, F.size("own") - F.col("place") - 1) + F.least("at", "place") >= F.col("need")
    share = F.size(F.array_intersect("own", "ranks"))
    # A notice starts on the first line of a block if that line holds it, or if the others alone do not.
    held_by = lambda words: F.size(F.array_intersect(words, "ranks")) >= F.col("need")
    matches = (probed.join(F.broadcast(prefixes), "word").where(long_enough & enough_left).where(share >= F.col("need"))
               .where(held_by("first") | ~held_by("more"))
               .select("doc_id", "text_hash", "line", "label", (share / F.size("ranks")).alias("share")))
    notice = F.struct("line", "label", "share")
    per_doc = (matches.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
               .agg(F.array_sort(F.collect_set(notice)).alias("notices")))
    return (scanned.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_hash").eqNullSafe(F.col("h")), "left")
            .select("doc_id", "found.n_words",
                    F.create_map(*[x for k in phrases for x in (F.lit(k), F.col("found")[k])]).alias("places"),
                    F.coalesce("notices", F.expr("cast(array() as array<struct<line: int, label: string, share: double>>)")).alias("notices")))
