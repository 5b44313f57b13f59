"""Finds licence notices in texts with a suffix automaton of licence wordings.

One automaton holds every run of words that stands in any template.  A text is streamed through
it once: at each word the automaton knows the longest run ending there that some template also
has.  Long runs that cannot grow further are chained, in template order and with small gaps, into
the span of text that repeats a template; so notices are found with words changed, left out or
wrapped differently.  Short phrases such as "mit license" are templates too, found where all
their words stand in a row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.llm.texts import map_texts, read_documents

#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard notices of common licences, and the label each gives.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}

#: The Creative Commons licences differ in one part of their notice.
CREATIVE_COMMONS = {
    "cc-by": "Attribution", "cc-by-sa": "Attribution-ShareAlike", "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial", "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES |= {label: f"This work is licensed under a Creative Commons {name} 4.0 International License."
            for label, name in CREATIVE_COMMONS.items()}

#: Shortest run of words that counts as part of a notice.
MIN_RUN = 5
#: Most words of other text between two parts of one notice.
MAX_GAP = 12
#: Share of a notice's words that a span must repeat to count as that notice.
MIN_SHARE = 0.5

#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


@dataclass
class State:
    """All runs of words that end at the same places of the templates."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)


class TemplateAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.labels = [*phrases.values(), *notices]
        self.templates = [license_words(t.encode()) for t in (*phrases, *notices.values())]
        self.n_phrases = len(phrases)
        self.vocabulary: dict[bytes, int] = {}
        self.states = [State(0)]
        for number, words in enumerate(self.templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.states[last].ends.add((number, end))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends |= state.ends
        # phrases whose last word was just read: a state's own, and those that are suffixes of its runs
        self.complete: list[list[int]] = [[] for _ in self.states]
        for number, words in enumerate(self.templates[:self.n_phrases]):
            at = 0
            for word in words:
                at = self.states[at].next[self.vocabulary[word]]
            self.complete[at].append(number)
        for i in sorted(range(1, len(self.states)), key=lambda i: self.states[i].length):
            self.complete[i] += self.complete[self.states[i].link]
        self.complete[0] = []

    def _extend(self, last: int, word: int) -> int:
        """The state of everything read so far followed by ``word``."""
        states = self.states
        if word in states[last].next:
            return self._split(last, word)
        new = len(states)
        states.append(State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        states[new].link = 0 if at < 0 else self._split(at, word)
        return new

    def _split(self, at: int, word: int) -> int:
        """The state reached from ``at`` by ``word``, cut off from longer runs that end elsewhere too."""
        states, old = self.states, self.states[at].next[word]
        if states[old].length == states[at].length + 1:
            return old
        new = len(states)
        states.append(State(states[at].length + 1, states[old].link, dict(states[old].next), set()))
        states[old].link = new
        while at >= 0 and states[at].next.get(word) == old:
            states[at].next[word] = new
            at = states[at].link
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Complete phrases as (template, first word), and longest runs as (state, first word, end)."""
        states, complete = self.states, self.complete
        found, runs, at, length = [], [], 0, 0
        for i, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                if length >= MIN_RUN:
                    runs.append((at, i - length, i))
                at = length = 0
                continue
            if word not in states[at].next:
                if length >= MIN_RUN:
                    runs.append((at, i - length, i))
                while at and word not in states[at].next:
                    at = states[at].link
                length = states[at].length
            at = states[at].next[word]
            length += 1
            for t in complete[at]:
                if len(self.templates[t]) <= length:
                    found.append((t, i + 1 - len(self.templates[t])))
        if length >= MIN_RUN:
            runs.append((at, len(words) - length, len(words)))
        return found, runs

    def notices(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain runs into spans (label, first word, end, share of the notice repeated).

        Related licences share most of their words.  Of spans that overlap, the one that repeats most words counts,
        of equal ones the one with the larger share of its notice.
        """
        open_chains: dict[int, list[int]] = {}
        closed = []
        for state, start, end in runs:
            places: dict[int, list[int]] = {}
            for t, t_end in sorted(self.states[state].ends):
                if t >= self.n_phrases:
                    places.setdefault(t, []).append(t_end)
            for t, t_ends in places.items():
                chain = open_chains.get(t)
                # a notice may hold the run several times; it counts once, at the next place in order
                later = next((e for e in t_ends if e > chain[2]), None) if chain else None
                if chain and later is None and start < chain[1]:
                    continue
                if chain and (later is None or start - chain[1] > MAX_GAP):
                    closed.append((t, *open_chains.pop(t)))
                    chain = None
                if chain is None:
                    open_chains[t] = [start, end, t_ends[0], end - start]
                else:
                    chain[3] += max(min(end - max(start, chain[1]), later - chain[2]), 0)
                    chain[1:3] = max(end, chain[1]), later
        closed += [(t, *chain) for t, chain in open_chains.items()]
        spans = [(-covered, -covered / len(self.templates[t]), self.labels[t], start, end) for t, start, end, _, covered in closed]
        best: list[tuple[str, int, int, float]] = []
        for _, share, label, start, end in sorted(s for s in spans if -s[1] >= MIN_SHARE):
            if all(end <= other[1] or start >= other[2] for other in best):
                best.append((label, start, end, -share))
        return sorted(best)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` (label, first word) and ``notices`` (label, first word, end, share) to documents.

    Words count from 0.  Null and empty texts have no words and empty lists.
    """
    automaton = TemplateAutomaton(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    place = [T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType())]
    span = [*place, T.StructField("end_word", T.LongType()), T.StructField("share", T.DoubleType())]
    fields = [T.StructField("n_words", T.LongType()), T.StructField("phrases", T.ArrayType(T.StructType(place))),
              T.StructField("notices", T.ArrayType(T.StructType(span)))]

    def one(text: bytes) -> tuple:
        words = license_words(text)
        found, runs = automaton.scan(words)
        return (len(words), [{"label": automaton.labels[t], "first_word": i} for t, i in found],
                [dict(zip(("label", "first_word", "end_word", "share"), n)) for n in automaton.notices(runs)])

    return map_texts(documents, fields, lambda: one, keep_text=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences it names or repeats, where, and the best share of a template it holds."""
    found = scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
    named, repeated = F.col("phrases.label"), F.col("notices.label")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, repeated)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.least(F.coalesce(F.array_max("notices.share"), F.lit(0.0)), F.lit(1.0))).alias("score"))
