"""License and copyright notices in documents, in built-in expressions only.

Fixed phrases are located word by word.  Full notices are found by an exact
set-similarity join: every stretch of text whose words contain enough of a
notice's words is found, without comparing each stretch with each notice.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from optiscore.session import materialize

# Words are runs of letters, digits and non-ASCII characters, in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Notices that projects print in their files and pages, by label.  Licenses whose
# notices differ in a word or two are told apart by their names.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License"
               " is distributed on an \"AS IS\" BASIS"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
            " promote products derived from this software without specific prior written permission"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Attribution-ShareAlike 4.0 International"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public"
            " License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the"
            " GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)

CONTAINMENT = 0.9
# A notice's words stand within twice as many words of text, or within a sentence.
SPREAD = 2
SENTENCE = 20
# The notices are a parameter held in every task; a table of millions is not one.
MAX_NOTICES = 10_000


def lowered(text: Column) -> Column:
    """Text with A-Z in lower case and its non-ASCII characters still non-ASCII.

    Only the Kelvin sign and the dotted capital I would become ASCII letters.
    """
    return F.lower(F.regexp_replace(text, "[\\u212A\\u0130]", "é"))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(lowered(text), F.lit(WORD), F.lit(0))


def notice_words(spark, notices) -> list[tuple[int, str, list[str], int]]:
    """Number, label, distinct words and reach of each notice, split as documents are.

    The reach is how many consecutive words of a text may hold the notice.
    """
    if len(notices) > MAX_NOTICES:
        raise ValueError(f"more than {MAX_NOTICES} notices")
    table = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(notices)],
                                  "notice int, label string, text string")
    rows = table.select("notice", "label", words_of(F.col("text")).alias("words")).collect()
    return [(r.notice, r.label, list(dict.fromkeys(r.words)), max(SPREAD * len(r.words), SENTENCE))
            for r in rows if r.words]


def overlapping_blocks(text: Column, vocabulary: list[str], step: int) -> Column:
    """A text's words in blocks of twice ``step``, one starting every ``step`` words.

    Words outside the vocabulary are null.  Any ``step`` consecutive words stand
    together in the block in whose first half they start; line ends do not count.
    """
    known = F.transform(words_of(text), lambda w: F.when(w.isin(vocabulary), w))
    # An array of one element names the words, so that they are split once.
    return F.transform(F.array(known), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(step)),
        lambda start: F.slice(words, start, F.lit(2 * step))))[0]


def find_notices(docs: DataFrame, notices=NOTICES, containment: float = CONTAINMENT,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place where at least ``containment`` of a notice's words stand close together.

    Close means within the notice's reach, a number of consecutive words that
    grows with the notice; line ends do not matter.  Returns key, word (where the
    place starts, counted from 0), notice (its position in ``notices``), label and
    share, the part of the notice's distinct words found there.  Texts are read in
    blocks as long as the longest reach; each gives its best place for a notice.

    Words are ordered by how many blocks hold them, rarest first.  A block that
    meets the threshold must hold one of a notice's first
    ``size - needed + 1`` words, so only blocks with such a word are candidates
    (prefix filter); they need enough words (length filter), and enough of them in
    the order from the first shared one on (positional filter).  What is left is
    checked word by word.
    """
    spark = docs.sparkSession
    known = notice_words(spark, notices)
    vocabulary = sorted({w for _, _, words, _ in known for w in words})
    fewest = min(math.ceil(containment * len(words) - 1e-9) for _, _, words, _ in known)
    step = max(reach for _, _, _, reach in known)
    blocks = docs.select(F.col(key).alias("key"), F.posexplode(
        overlapping_blocks(F.col(text), vocabulary, step)).alias("block", "words_there"))
    # Saved, as it is read twice: blocks with too few words for every notice are gone by then.
    held = materialize(
        blocks.withColumn("held", F.array_distinct(F.array_compact("words_there")))
        .where(F.size("held") >= fewest), "notice-words")

    counts = held.select(F.explode("held").alias("word")).groupBy("word").count()
    frequency = {r.word: r["count"] for r in counts.collect()}  # at most one row per notice word
    by_rank = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(by_rank)}

    prefixes = []
    for number, label, words, reach in known:
        needed = math.ceil(containment * len(words) - 1e-9)
        ordered = sorted(words, key=rank.get)
        prefixes += [(w, rank[w], number, label, ordered, needed, at, reach)
                     for at, w in enumerate(ordered[:len(words) - needed + 1])]
    table = spark.createDataFrame(
        prefixes, "word string, rank int, notice int, label string, words array<string>, needed int, at int, reach int")

    starts = F.array(*[F.lit(w) for w in sorted({p[0] for p in prefixes})])
    order = F.array(*[F.lit(w) for w in by_rank])
    candidates = (held.where(F.arrays_overlap("held", starts))
                  .withColumn("word", F.explode(F.array_intersect("held", starts)))
                  .join(F.broadcast(table), "word")
                  .where(F.size("held") >= F.col("needed"))
                  # The earliest shared word alone stands for the pair, and only
                  # words from it onward can be shared.
                  .where(~F.arrays_overlap("held", F.slice("words", F.lit(1), F.col("at"))))
                  .where(F.size(F.filter("held", lambda w: F.array_position(order, w) > F.col("rank"))) >= F.col("needed"))
                  .where(F.size(F.array_intersect("held", "words")) >= F.col("needed")))
    # Places start at a word of the notice, in the half that no earlier block has.
    first_words = F.filter(F.sequence(F.lit(1), F.least(F.size("words_there"), F.lit(step))),
                           lambda i: F.array_contains("words", F.get("words_there", i - 1)))
    places = F.transform(first_words, lambda i: F.struct(
        F.size(F.array_intersect(F.slice("words_there", i, F.col("reach")), F.col("words"))).alias("shared"),
        (-i).alias("before")))
    best = F.filter(F.array(F.array_max(places)), lambda p: p["shared"] >= F.col("needed"))
    return (candidates.select("key", "block", "notice", "label", "words", F.explode(best).alias("best"))
            .select(F.col("key").alias(key),
                    (F.col("block").cast("long") * step - F.col("best.before") - 1).alias("word"), "notice", "label",
                    (F.col("best.shared") / F.size("words")).alias("share")))


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Where the words of fixed phrases stand consecutively in each document.

    Returns key, n_words and places: one struct (at, label) per place, ``at``
    counting words from 0.  Line ends do not interrupt a phrase.
    """
    split = docs.select(F.col(key), words_of(F.coalesce(F.col(text), F.lit(""))).alias("_words"))

    def found(label: str, phrase: str) -> Column:
        first, *rest = phrase.split()
        hits = F.filter(
            F.transform("_words", lambda w, i: F.when(w == first, i)),
            lambda i: i.isNotNull())
        if rest:
            hits = F.filter(hits, lambda i: reduce(Column.__and__, [
                F.get(F.col("_words"), i + k) == word for k, word in enumerate(rest, 1)]))
        places = F.transform(hits, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
        whole = reduce(Column.__and__, [F.array_contains("_words", word) for word in phrase.split()])
        return F.when(whole, places).otherwise(
            F.array().cast("array<struct<at:bigint,label:string>>"))

    return split.select(key, F.size("_words").cast("long").alias("n_words"),
                        F.concat(*[found(label, phrase) for label, phrase in phrases.items()]).alias("places"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices=NOTICES,
                  containment: float = CONTAINMENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License labels of every document.

    Returns key, n_words, n_base (places of phrases), first_word and last_word
    (their smallest and largest start, else null), base_labels and labels
    (distinct, sorted, comma-joined) and score: 1 where a phrase stands, else the
    best share of a notice, else 0.  A null text counts as empty.  ``key`` must
    identify documents: rows that repeat a key share the notices found in any.
    """
    notes = (find_notices(docs, notices, containment, key, text)
             .groupBy(key).agg(F.collect_set("label").alias("_found"), F.max("share").alias("_share")))
    labels = F.transform("places", lambda p: p["label"])
    starts = F.transform("places", lambda p: p["at"])
    based = find_phrases(docs, phrases, key, text).select(
        key, "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("_base"))
    none = F.array().cast("array<string>")
    return based.join(notes, key, "left").select(
        key, "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", F.coalesce("_found", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
