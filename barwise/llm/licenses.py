"""Licence scans: a generalised suffix automaton over licence texts.

The automaton holds every run of words of every template. A text is streamed
through it word by word, which gives at each place the longest run of words that
some template also holds. Long runs are chained into spans of the text, and the
share of a template that they cover decides its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.text import plain_words

# Phrases that name a licence outright, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Published notices and permission texts, with their labels.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to "
               "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
               "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation, either version 3 of "
            "the License, or (at your option) any later version. This program is distributed in the hope "
            "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met: Redistributions of source code must retain the "
            "above copyright notice, this list of conditions and the following disclaimer. Redistributions "
            "in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the "
            "distribution."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation; either version "
             "2.1 of the License, or (at your option) any later version. This library is distributed in the "
             "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
            "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software. Permission is "
             "granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to "
                  "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
                  "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
                  "any means."),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
              "the software and accompanying documentation covered by this license (the \"Software\") to use, "
              "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
              "works of the Software, and to permit third-parties to whom the Software is furnished to do so"),
)
MIN_RUN = 4
MAX_GAP = 8
MIN_COVER = 0.5

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label:string,first_word:long,n_words:long,covered:double>>")


class SuffixAutomaton:
    """All runs of words of several sequences, with one place where each run ends."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.place = [-1], [0], [(-1, -1)]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word, (number, at))

    def _state(self, moves: dict[bytes, int], link: int, length: int, place: tuple[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.place.append(place)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: bytes) -> int:
        """A state for the runs of ``target`` that ``state`` and ``word`` make."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1,
                           self.place[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes, place: tuple[int, int]) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state({}, 0, self.length[last] + 1, place)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def runs(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int, int]]:
        """(first word, words, template, first word there) of each longest run of ``least`` or more."""
        step, link, depth = self.next, self.link, self.length
        root, state, matched, before = self.next[0], 0, 0, 0
        for at, word in enumerate(words):
            if not state and word not in root:
                continue
            before, came = matched, state
            while state and word not in step[state]:
                state = link[state]
                matched = depth[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            if matched <= before and before >= least:
                number, end = self.place[came]
                yield at - before, before, number, end - before + 1
        if matched >= least:
            number, end = self.place[state]
            yield len(words) - matched, matched, number, end - matched + 1


class LicenseScanner:
    """Finds licence phrases and template texts in a sequence of words."""

    def __init__(self, templates: tuple = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 min_run: int = MIN_RUN, max_gap: int = MAX_GAP, min_cover: float = MIN_COVER):
        self.labels = [label for label, _ in templates]
        self.words = [plain_words(text) for _, text in templates]
        self.automaton = SuffixAutomaton(self.words)
        self.phrases = [(plain_words(phrase), label) for phrase, label in phrases.items()]
        self.min_run, self.max_gap, self.min_cover = min_run, max_gap, min_cover

    def base(self, words: list[bytes]) -> list[tuple[int, str]]:
        """(first word, label) of every place where a phrase stands."""
        found = []
        present = set(words)
        for phrase, label in self.phrases:
            if not present.issuperset(phrase):
                continue
            at = -1
            for _ in range(words.count(phrase[0])):
                at = words.index(phrase[0], at + 1)
                if words[at:at + len(phrase)] == phrase:
                    found.append((at, label))
        return found

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, words, covered share of the template) of each chain of runs.

        A run is credited to every template that holds it, and joins a chain of
        the same template when it follows within ``max_gap`` words.
        """
        chains: dict[int, list[list]] = {}
        for first, size, number, start in self.automaton.runs(words, self.min_run):
            run = self.words[number][start:start + size]
            for other, template in enumerate(self.words):
                at = start if other == number else self._find(template, run)
                if at < 0:
                    continue
                own = chains.setdefault(other, [])
                if not own or first - own[-1][1] > self.max_gap:
                    own.append([first, first, set()])
                own[-1][1] = first + size
                own[-1][2].update(range(at, at + size))
        return [(self.labels[n], first, end - first, len(covered) / len(self.words[n]))
                for n, own in chains.items() for first, end, covered in own]

    def best_labels(self, spans: list[tuple[str, int, int, float]]) -> set[str]:
        """Labels of well covered templates, where no other template covers the same words better.

        Licences share sentences, so a text can hold half of one that it isn't under.
        """
        well = [span for span in spans if span[3] >= self.min_cover]
        return {label for label, first, size, cover in well if not any(
            cover < other[3] and first < other[1] + other[2] and other[1] < first + size for other in well)}

    @staticmethod
    def _find(words: list[bytes], run: list[bytes]) -> int:
        return next((i for i in range(len(words) - len(run) + 1) if words[i:i + len(run)] == run), -1)

    def scan(self, text: str | None) -> tuple:
        """One row of SCHEMA; a text without words has no place, no label and a score of 0."""
        words = plain_words(text)
        base = self.base(words)
        spans = self.spans(words)
        named = {label for _, label in base}
        found = named | self.best_labels(spans)
        places = [at for at, _ in base]
        return (len(words), len(base), min(places, default=None), max(places, default=None),
                ",".join(sorted(named)), ",".join(sorted(found)),
                min(1.0, max((cover for *_, cover in spans), default=0.0)), sorted(spans, key=lambda s: s[1:3]))


@cache
def scanner() -> LicenseScanner:
    """The worker's scanner for the published templates."""
    return LicenseScanner()


def license_column(text: Column) -> Column:
    """A struct of counts, labels, score and matched spans for each text.

    A null or empty text has counts and a score of zero, no places, and empty labels and spans.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    @F.pandas_udf(SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner().scan(t) for t in texts], columns=names)
        found["spans"] = [[dict(zip(("label", "first_word", "n_words", "covered"), s, strict=True)) for s in own]
                          for own in found["spans"]]
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
