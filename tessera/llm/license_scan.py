"""Finding licence texts in documents by an exact set-similarity join.

Documents are read in blocks of words, each half a block behind the last. A template is found
in a block if the block holds enough of its distinct words. The words of all templates are put in one
order, rarest in the corpus first, and only pairs of template and block that can still reach the
threshold are compared in full:

- prefix: a block with enough of the template's words holds one of its first few in that order;
- length: it has at least as many template words as are needed;
- position: the words behind the ones that met still suffice.

A short phrase must also stand word by word; a longer notice may be reworded a little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.decontamination import words_of
from tessera.llm.rows import map_batches, measure_texts, slices

#: Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: A sentence from each licence, or from the notice it asks for, and its label.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This work is licensed under a Creative Commons Attribution International License": "cc-by",
}
#: Words from the start of one block to the next; a block is twice as long, so it holds every template that starts in its first half.
STEP = 32
#: Share of a template's distinct words that a block must hold.
THRESHOLD = 0.9


class Template(NamedTuple):
    label: str
    words: list[bytes]
    phrase: bool
    #: Places of its distinct words in the global order, rarest first.
    order: list[int]
    needed: int


class Scanner:
    """The templates, indexed by their rarest words."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], counts: dict[bytes, int], threshold: float = THRESHOLD):
        texts = [(words_of(text), label, kind is phrases) for kind in (phrases, notices) for text, label in kind.items()]
        if any(not 0 < len(words) <= STEP for words, *_ in texts):
            raise ValueError(f"a template must have 1 to {STEP} words")
        every = {word for words, *_ in texts for word in words}
        self.place = {word: i for i, word in enumerate(sorted(every, key=lambda word: (counts.get(word, 0), word)))}
        self.templates = []
        #: Word -> templates that have it among their first words, with its place there.
        self.index: dict[int, list[tuple[int, int]]] = {}
        for words, label, phrase in texts:
            order = sorted({self.place[word] for word in words})
            needed = math.ceil(round((1 if phrase else threshold) * len(order), 9))
            for i, at in enumerate(order[:len(order) - needed + 1]):
                self.index.setdefault(at, []).append((len(self.templates), i))
            self.templates.append(Template(label, words, phrase, order, needed))
        self.rare = {word for word, at in self.place.items() if at in self.index}

    def matches(self, block: list[int]) -> Iterator[tuple[Template, float]]:
        """Templates that a block holds, and how much of each; the block is given as places in the global order, ascending."""
        met: dict[int, int] = {}
        for j, at in enumerate(block):
            for number, i in self.index.get(at, ()):
                template = self.templates[number]
                behind = min(len(template.order) - i, len(block) - j)
                if len(block) >= template.needed and met.get(number, 0) + behind >= template.needed:
                    met[number] = met.get(number, 0) + 1
        for number in met:
            template = self.templates[number]
            common = len(set(block).intersection(template.order))
            if common >= template.needed:
                yield template, common / len(template.order)

    def scan(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """(template, first word, containment) for every place of a phrase and every block with a notice."""
        if self.rare.isdisjoint(words):
            return
        known = [(i, self.place[word]) for i, word in enumerate(words) if word in self.place]
        blocks: dict[int, set[int]] = {}
        for i, at in known:
            for start in {i // STEP, max(i // STEP - 1, 0)}:
                blocks.setdefault(start, set()).add(at)
        for start, block in sorted(blocks.items()):
            for template, share in self.matches(sorted(block)):
                if not template.phrase:
                    yield template, start * STEP, share
                    continue
                size = len(template.words)
                for i in range(start * STEP, min((start + 1) * STEP, len(words))):
                    if words[i] == template.words[0] and words[i:i + size] == template.words:
                        yield template, i, 1.0

    def report(self, text: str) -> tuple:
        words = words_of(text)
        found = list(self.scan(words))
        places = [i for template, i, _ in found if template.phrase]
        named = ({template.label for template, *_ in found if template.phrase}, {template.label for template, *_ in found})
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                *(",".join(sorted(labels)) for labels in named), max((share for *_, share in found), default=0.0))


def word_counts(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the ``wanted`` words stands in the texts of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts: Counter[bytes] = Counter()
            for text in part["text"].to_pylist():
                counts.update(filter(wanted.__contains__, words_of(text)))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = map_batches(texts, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}  # at most one row per template word


def license_report(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                   threshold: float = THRESHOLD) -> DataFrame:
    """The licences that every document names or quotes.

    Columns: doc_id, n_words; n_base, the places where a phrase stands, with first_word and last_word (words
    from 0, null without any); base_labels of the phrases; labels of phrases and notices (sorted, joined
    by commas); score, the highest containment found, 0 without any. A null text is empty. Repeated rows are
    scanned one by one. Two passes over the texts, no shuffle of them: the first counts the templates' words.
    """
    wanted = {word for text in (*phrases, *notices) for word in words_of(text)}
    scanner = Scanner(phrases, notices, word_counts(docs, wanted), threshold)
    return measure_texts(docs, lambda texts: map(scanner.report, texts),
                         "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
