"""License scans with a positional index of rare words.

Licence notices are templates of words. Of each template, the words that the
corpus has in the fewest texts are indexed with their positions. A text looks
its words up there; each find says where the template would have to start, and
where enough finds agree on a start, the template's key phrase must stand in
its place word for word. What else of the template is found there gives the
score. All of it happens within the row, so no text is shuffled.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower
case. Null and empty texts have no words, no labels and score 0. Repeated rows
give repeated results. Overlapping notices are all reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many of a template's rarest words are indexed.
RAREST = 4


@dataclass(frozen=True)
class Template:
    """A notice's words; `key` is the part that must be there exactly. A plain name is a template that is all key."""

    label: str
    text: str
    key: str
    plain: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        words, key = self.words, self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def name(label: str, text: str) -> Template:
    return Template(label, text, text, plain=True)


#: The licences' names, and the opening words of the usual notices with the phrase that tells them apart.
TEMPLATES = (
    name("mit", "mit license"),
    name("apache", "apache license"),
    name("gpl", "general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "copy modify and or distribute this software for any purpose"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by", "licensed under cc by", "cc by"),
    Template("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
    Template("proprietary", "all rights reserved", "all rights reserved"),
)


def words_of(text: Column) -> Column:
    """The words in order. `lower` changes no letter into one of the templates' but A-Z, and no word's bounds."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def document_frequencies(words: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, int]:
    """In how many texts each of the templates' words occurs, over the column `words` of all texts."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r.word: r.n for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def rare_postings(frequencies: dict[str, int], templates: tuple[Template, ...] = TEMPLATES) -> dict[str, list[tuple[int, int]]]:
    """The index: each rare word's templates and positions there."""
    index: dict[str, list[tuple[int, int]]] = {}
    for k, t in enumerate(templates):
        rarest = sorted(set(t.words), key=lambda w: (not frequencies[w], frequencies[w], w))[:RAREST]  # those that occur first
        for at, word in enumerate(t.words):
            if word in rarest:
                index.setdefault(word, []).append((k, at))
    return index


def notices(words: Column, index: dict[str, list[tuple[int, int]]], templates: tuple[Template, ...] = TEMPLATES) -> Column:
    """Array of the notices in a text: template number, start (words from 0) and share of the template's words there."""
    rare = F.array(*map(F.lit, sorted(index)))
    postings = F.create_map(*[x for w, p in sorted(index.items()) for x in (
        F.lit(w), F.array(*[F.struct(F.lit(k).alias("template"), F.lit(at).alias("at")) for k, at in p]))])
    known = F.array(*[F.struct(
        F.array(*map(F.lit, t.words)).alias("words"), F.array(*map(F.lit, t.key.split())).alias("key"), F.lit(t.key_at).alias("key_at"),
        # At least half of the indexed words have to agree on the start.
        F.lit((sum(k == n for p in index.values() for n, _ in p) + 1) // 2).alias("least")) for k, t in enumerate(templates)])
    finds = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda x: F.array_contains(rare, x["word"]))
    starts = F.flatten(F.transform(finds, lambda x: F.transform(
        postings[x["word"]], lambda p: F.struct(p["template"].alias("template"), (x["i"] - p["at"]).alias("start")))))
    # A sorted list has equal starts side by side: the least-th of a run is where enough finds agree.
    agreed = _let(F.array_sort(starts), lambda all_starts: F.array_distinct(F.filter(
        all_starts, lambda s, i: F.get(all_starts, i + known[s["template"]]["least"] - 1) == s)))

    def piece(start: Column, length: Column) -> Column:
        return F.slice(words, F.greatest(start, F.lit(0)) + 1, length)

    there = F.filter(agreed, lambda s: piece(s["start"] + known[s["template"]]["key_at"], F.size(known[s["template"]]["key"])) == known[s["template"]]["key"])
    return F.transform(there, lambda s: F.struct(s["template"].alias("template"), s["start"].alias("start"), (
        F.size(F.filter(known[s["template"]]["words"], lambda w, i: F.get(words, s["start"] + i) == w)) / F.size(known[s["template"]]["words"])).alias("share")))


def scan(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES, into: str = "scan") -> DataFrame:
    """All rows with a struct `scan`, or another name, which replaces a column of that name: n_words and the array `notices`."""
    index = rare_postings(document_frequencies(docs.select(words_of(F.col(f"`{text}`")).alias("words")), templates), templates)
    words = F.col("_scanned.words")
    found = F.when(F.arrays_overlap(words, F.array(*map(F.lit, sorted(index)))), notices(words, index, templates))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(words_of(F.col(f"`{text}`")).alias("words")).alias("_scanned"))
    return rows.select(*[F.col(f"_row.`{c}`") for c in docs.columns if c != into], F.struct(
        F.size(words).cast("long").alias("n_words"), F.coalesce(found, F.expr("cast(array() as array<struct<template:int,start:int,share:double>>)")).alias("notices")).alias(into))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document, the names counted and placed on their own."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    label = F.array(*[F.lit(t.label) for t in TEMPLATES])
    named = F.array(*[F.lit(t.plain) for t in TEMPLATES])
    names = F.filter("scan.notices", lambda n: named[n["template"]])

    def labels(n: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(n, lambda x: label[x["template"]]))), ",")

    return found.select(
        "doc_id", "scan.n_words", F.size(names).cast("long").alias("n_base"), F.array_min(F.transform(names, lambda n: n["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(names, lambda n: n["start"])).cast("long").alias("last_word"), labels(names).alias("base_labels"),
        labels(F.col("scan.notices")).alias("labels"), F.coalesce(F.array_max(F.transform("scan.notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
