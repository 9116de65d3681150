"""License notices in texts: phrases that name a license, and lines that hold a known notice.

The lines that hold at least a given share of a notice's different words are found by an exact
set-similarity join.  All words are ordered by the number of documents that hold them, rarest
first.  A line with enough of a notice's words must hold one of the notice's first words in that
order (prefix filter), must have enough words that notices use at all (length filter), and the
words after the first common one must suffice on both sides (positional filter).  Only lines that
pass all three are compared in full.

Notices are few, so they travel with the query as constants, and no document leaves its row.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.9

# Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The opening or customary line of each license's notice.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def notice_words(notice: str) -> set[str]:
    return set(re.split(BETWEEN_WORDS, notice.lower())) - {""}


def document_counts(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """Number of documents that hold each of ``words``, over all documents."""
    held = F.array_intersect(_strings(sorted(words)), _words(_lowered(F.col("text"))))
    counted = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return dict.fromkeys(words, 0) | {r["word"]: r["n"] for r in counted.collect()}  # at most one row a word


def phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Where the words of a phrase stand one after another: ``start`` (from 0) and ``label``."""
    def places(phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")

        def stands(i: Column) -> Column:
            same = F.get(words, i) == first
            for k, word in enumerate(rest, start=1):
                same = same & F.coalesce(F.get(words, i + k) == word, F.lit(False))
            return same

        found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands)
        return F.when(F.array_contains(words, first), F.transform(
            found, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))).otherwise(F.array())

    return F.array_sort(F.concat(*[places(p, label) for p, label in phrases.items()]))


def _joined(lowered: Column, ordered: Sequence[str], notices: Column) -> Column:
    """Lines joined with the notices they hold: ``line`` (from 0), ``label`` and ``share``."""
    def prefix(tokens: Column, least: Column) -> Column:
        return F.slice(tokens, 1, F.size(tokens) - least + 1)

    def held(tokens: Column, notice: Column) -> Column:
        least, own = notice["least"], notice["tokens"]

        def enough(first: Column) -> Column:  # the first common word, if any
            left = F.least(F.size(tokens) - F.array_position(tokens, first), F.size(own) - F.array_position(own, first))
            return F.when(left + 1 >= least, F.size(F.array_intersect(tokens, own)) >= least).otherwise(False)

        common = F.get(F.array_intersect(prefix(tokens, least), prefix(own, least)), F.lit(0))
        return F.when(F.size(tokens) >= least, F.coalesce(_once(common, enough), F.lit(False))).otherwise(False)

    def matches(line: Column, number: Column) -> Column:
        # An intersection keeps the order of its first side: the line's words come rarest first.
        tokens = F.array_intersect(_strings(ordered), _words(line))
        return _once(tokens, lambda t: F.transform(F.filter(notices, lambda n: held(t, n)), lambda n: F.struct(
            number.alias("line"), n["label"].alias("label"),
            (F.size(F.array_intersect(t, n["tokens"])) / F.size(n["tokens"])).alias("share"))))

    return F.flatten(F.transform(F.split(lowered, "\n", -1), matches))


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """License phrases and notices of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``places`` (``start``, ``label``: where phrases stand) and
    ``lines`` (``line``, ``label``, ``share``: lines with at least ``least_share`` of a notice's
    different words, each with every notice it holds).  Words are stretches of digits, letters
    and characters beyond ASCII; capitals A-Z do not matter.  A null or empty text has none,
    repeated rows are answered as often as they occur, and an empty table gives no rows.
    """
    sets = [(label, notice_words(notice)) for label, notice in notices]
    counts = document_counts(docs, set().union(*[words for _, words in sets]))
    ordered = sorted(counts, key=lambda w: (counts[w], w))
    rows, first = [], set()
    for label, words in sets:
        tokens, least = [w for w in ordered if w in words], math.ceil(least_share * len(words) - 1e-9)
        rows.append(F.struct(F.lit(label).alias("label"), _strings(tokens).alias("tokens"), F.lit(least).alias("least")))
        first.update(tokens[:len(tokens) - least + 1])

    def measures(text: Column) -> Column:
        return _once(_words(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), phrase_places(words, phrases).alias("places"),
            F.when(F.arrays_overlap(words, _strings(sorted(first))), _joined(text, ordered, F.array(*rows)))
            .otherwise(F.array()).alias("lines")))

    return docs.select("doc_id", _once(_lowered(F.col("text")), measures).alias("found")).select("doc_id", "found.*")
