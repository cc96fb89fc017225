"""Licence notices in texts: known phrases, and an exact set-similarity join with notice templates.

A stretch of a text matches a template when it holds at least a given share of the template's words
and is not much longer than the template. Line ends don't matter, so wrapped notices match too.
The join is exact and looks at few stretches: with the words of all templates ordered by how rare
they are in the whole corpus, a stretch that reaches the share must hold one of a template's first
(rarest) words, have enough words, and have enough of them left after the first one in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table
from orderlens.llm.words import ALPHANUMERIC, split_words

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of common licence notices.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.9
#: A notice may be longer than its template by this share of the template's words, and by so many words at least.
SLACK_SHARE, SLACK_WORDS = 0.5, 8


def _hashes(phrase: str) -> np.ndarray:
    return next(split_words(pa.array([phrase]), ALPHANUMERIC)).hashes


def _vocabulary(templates: list[tuple[str, str]]) -> np.ndarray:
    return np.unique(np.concatenate([_hashes(text) for _, text in templates]))


def word_frequencies(documents: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in split_words(batch.column(0), ALPHANUMERIC):
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == words.hashes], minlength=len(vocabulary))
        yield pa.record_batch([np.arange(len(vocabulary)), total], ["word", "n"])

    sums = documents.select(text_col).mapInArrow(counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n"))
    out = np.zeros(len(vocabulary), np.int64)
    for word, n in sums.collect():
        out[word] = n
    return out


class TemplateIndex:
    """Templates as sets of words ordered from rare to common, found by the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], vocabulary: np.ndarray, frequencies: np.ndarray, containment: float):
        self.vocabulary = vocabulary
        self.order = np.argsort(np.argsort(frequencies, kind="stable"))
        self.templates = []
        self.widths: list[int] = []
        self.by_word: dict[int, list[int]] = {}
        for label, text in templates:
            hashes = _hashes(text)
            words = sorted({int(self.order[i]) for i in np.searchsorted(vocabulary, hashes)})
            needed = math.ceil(containment * len(words) - 1e-9)
            for word in words[: len(words) - needed + 1]:
                self.by_word.setdefault(word, []).append(len(self.templates))
            self.templates.append((label, {w: i for i, w in enumerate(words)}, needed))
            self.widths.append(len(hashes) + max(SLACK_WORDS, math.ceil(SLACK_SHARE * len(hashes))))
        self.prefix = np.zeros(len(vocabulary), bool)
        self.prefix[[i for i, o in enumerate(self.order) if int(o) in self.by_word]] = True

    def _reached(self, line: list[int]) -> Iterator[tuple[int, int]]:
        """(template, number of its words) for the templates that these known words reach, wherever they stand."""
        words = sorted(set(line))
        tried = set()
        for position, word in enumerate(words):
            for k in self.by_word.get(word, ()):
                _, places, needed = self.templates[k]
                if k in tried or len(words) < needed:
                    continue
                tried.add(k)
                if 1 + min(len(words) - position, len(places) - places[word]) - 1 < needed:
                    continue
                common = sum(w in places for w in words)
                if common >= needed:
                    yield k, common

    def matches(self, line: list[int]) -> Iterator[tuple[str, float]]:
        """(label, containment) of the templates that a line with these known words reaches."""
        for k, common in self._reached(line):
            label, places, _ = self.templates[k]
            yield label, common / len(places)

    def notices(self, known: list[int], at: list[int]) -> Iterator[tuple[int, str, float]]:
        """(place, label, containment) of the notices among known words that stand at the places ``at``.

        Of stretches that overlap and match the same template, the best one counts.
        """
        for k, _ in self._reached(known):
            label, words, needed = self.templates[k]
            own = [(place, word) for place, word in zip(at, known) if word in words]
            inside: dict[int, int] = {}
            first = 0
            best = (0, 0, -1)  # words in common, first and last place
            for place, word in own:
                inside[word] = inside.get(word, 0) + 1
                while place - own[first][0] >= self.widths[k] or inside[own[first][1]] > 1:
                    left = own[first][1]
                    inside[left] -= 1
                    if not inside[left]:
                        del inside[left]
                    first += 1
                if len(inside) < needed:
                    continue
                start = own[first][0]
                if best[0] and start > best[2]:
                    yield best[1], label, best[0] / len(words)
                    best = (0, 0, -1)
                if len(inside) > best[0]:
                    best = (len(inside), start, place)
            if best[0]:
                yield best[1], label, best[0] / len(words)


def _scan(index: TemplateIndex, phrases: dict[str, str]):
    known = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
    notice = pa.struct([("label", pa.string()), ("word", pa.int64()), ("phrase", pa.bool_()), ("score", pa.float64())])

    @F.arrow_udf("struct<n_words:bigint, notices:array<struct<label:string, word:bigint, phrase:boolean, score:double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        notices: list[list[dict]] = [[] for _ in range(len(texts))]
        for words in split_words(texts, ALPHANUMERIC):
            counts[words.first_row : words.first_row + len(words.offsets) - 1] = np.diff(words.offsets)

            def add(word: int, label: str, phrase: bool, score: float) -> None:
                row = int(np.searchsorted(words.offsets, word, "right")) - 1
                notices[words.first_row + row].append(
                    {"label": label, "word": int(word - words.offsets[row]), "phrase": phrase, "score": score}
                )

            for label, phrase in known:
                at = np.flatnonzero(words.hashes[: len(words.hashes) - len(phrase) + 1] == phrase[0])
                for k in range(1, len(phrase)):
                    at = at[words.hashes[at + k] == phrase[k]]
                text = np.searchsorted(words.offsets, at, "right")
                for word in at[text == np.searchsorted(words.offsets, at + len(phrase) - 1, "right")]:
                    add(word, label, True, 1.0)

            at = np.minimum(np.searchsorted(index.vocabulary, words.hashes), len(index.vocabulary) - 1)
            hits = index.vocabulary[at] == words.hashes
            rare = np.flatnonzero(hits & index.prefix[at])
            if not len(rare):
                continue
            # Every notice lies within reach of a rare word; what overlaps is looked at once.
            reach = max(index.widths)
            row = np.searchsorted(words.offsets, rare, "right") - 1
            apart = np.flatnonzero((np.diff(rare) >= 2 * reach) | (np.diff(row) > 0))
            opening, closing = np.append(0, apart + 1), np.append(apart, len(rare) - 1)
            firsts = np.maximum(rare[opening] - reach + 1, words.offsets[row[opening]])
            lasts = np.minimum(rare[closing] + reach, words.offsets[row[closing] + 1])
            places = np.flatnonzero(hits)
            for first, last in zip(np.searchsorted(places, firsts), np.searchsorted(places, lasts)):
                inside = places[first:last]
                for word, label, score in index.notices(index.order[at[inside]].tolist(), inside.tolist()):
                    add(word, label, False, score)
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(notices, pa.list_(notice))], ["n_words", "notices"])

    return scan


def find_licenses(
    documents: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT, output: str = "licenses",
) -> DataFrame:
    """``documents`` with a struct column of the number of words and the licence notices of each text.

    Each notice has its label, the word it starts at (from 0; for a template the first of its words
    there), whether a phrase or a template found it, and the share of the words found. Words are
    ASCII letters and digits, A-Z counting as a-z, and all characters beyond ASCII. Null and empty
    texts have no words and no notices. Templates are a small list that every task holds.
    """
    vocabulary = _vocabulary(templates)
    index = TemplateIndex(templates, vocabulary, word_frequencies(documents, text_col, vocabulary), containment)
    return documents.withColumn(output, _scan(index, phrases)(F.col(text_col)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document: counts, first and last place, labels and the best score."""
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["word"])
    labels = lambda notices: F.array_join(F.sort_array(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )
