"""Licence phrases and notices in texts, found with a suffix automaton.

One automaton holds every phrase and notice below. Streaming a text's words
through it gives, at each word, the longest run of words up to there that
occurs in any of them (the matching statistics). A phrase is found where such
a run ends with it. Long runs of one notice, in order and close together, are
chained into a span, so a notice with altered or missing words is still found.
Where spans share words, as notices of related licences do, the one that covers
the most words stays.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plcgrid.llm.words import ALNUM, blocks, cut, hash_of, windows

# Phrases that name a licence, with their label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of common licence notices, in lower case and without punctuation.
# Version numbers are left out where a notice differs in nothing else.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1", "the contents of this file are subject to the mozilla public license version"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "creative commons cc0"),
    ("cc0", "creative commons zero"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-sa", "creative commons attribution share alike"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-nd", "creative commons attribution noderivs"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial share alike"),
    ("cc-by-nc-sa", "creative commons attribution non commercial share alike"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivs"),
)

# The shortest run of words that counts, the most words between runs of one span,
# and the share of a notice that a span has to cover.
MIN_RUN = 3
MAX_GAP = 8
MIN_COVER = 0.8

SPANS = "array<struct<label: string, first: long, last: long, cover: double>>"


class Automaton(NamedTuple):
    """By state: next states, where its words end in the joined wording, and phrases that end there."""

    steps: list[dict[int, int]]
    longest: list[int]
    link: list[int]
    ends: list[list[int]]
    phrases: list[list[int]]


def _suffix_automaton(words: list[int]) -> Automaton:
    steps, longest, link, ends, last = [{}], [0], [-1], [[]], 0
    for at, word in enumerate(words):
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        ends.append([at])
        state, last = last, new
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state < 0:
            continue
        known = steps[state][word]
        if longest[known] == longest[state] + 1:
            link[new] = known
            continue
        twin = len(steps)
        steps.append(dict(steps[known]))
        longest.append(longest[state] + 1)
        link.append(link[known])
        ends.append([])
        link[known] = link[new] = twin
        while state >= 0 and steps[state].get(word) == known:
            steps[state][word] = twin
            state = link[state]
    for state in sorted(range(1, len(steps)), key=longest.__getitem__, reverse=True):
        ends[link[state]] = ends[link[state]] + ends[state]
    return Automaton(steps, longest, link, ends, [[] for _ in steps])


@cache
def _wording() -> tuple[Automaton, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton; by word of the joined wording, its text and place; every run of MIN_RUN words."""
    texts = [[hash_of(w) for w in text.split()] for text in (*PHRASES, *(t for _, t in NOTICES))]
    joined = [w for i, text in enumerate(texts) for w in (*text, -1 - i)]  # a negative end mark never matches
    owner = np.concatenate([np.full(len(t) + 1, i) for i, t in enumerate(texts)])
    place = np.concatenate([np.arange(len(t) + 1) for t in texts])
    found = _suffix_automaton(joined)
    for i, text in enumerate(texts[: len(PHRASES)]):
        state = 0
        for word in text:
            state = found.steps[state][word]
        for other in range(len(found.steps)):
            above = other
            while above > 0 and above != state:
                above = found.link[above]
            if above == state:
                found.phrases[other].append(i)
    runs = np.unique(np.concatenate([windows(np.array(t, np.uint64), MIN_RUN) for t in texts]))
    return found, owner, place, runs


def _statistics(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """For each word: its index, the state reached and the length of the longest known run up to it."""
    found = _wording()[0]
    state = length = 0
    for at, word in enumerate(words):
        while state and word not in found.steps[state]:
            state = found.link[state]
            length = found.longest[state]
        if word in found.steps[state]:
            state, length = found.steps[state][word], length + 1
        yield at, state, length


def _chained(runs: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Spans from runs of (notice, place in it, first word, words): notice, first, last, words covered."""
    chains: dict[int, list[list[int]]] = {}
    for notice, place, first, n in runs:
        best = None
        for chain in reversed(chains.setdefault(notice, [])):
            if first - chain[2] > MAX_GAP + 1:
                break
            if chain[2] < first and chain[4] < place and (best is None or chain[3] > best[3]):
                best = chain
        start, covered = (best[1], best[3]) if best else (first, 0)
        chains[notice].append([notice, start, first + n - 1, covered + n, place + n - 1])
    # Of chains that share words, the one that covers most, then the one whose notice is covered best.
    size = [len(text.split()) for _, text in NOTICES]
    whole = [c for found in chains.values() for c in found if c[3] >= MIN_COVER * size[c[0]]]
    taken: list[tuple[int, int]] = []
    for notice, first, last, covered, _ in sorted(whole, key=lambda c: (-c[3], size[c[0]], c[1], c[2], c[0])):
        at = bisect(taken, (first, last))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or taken[at][0] > last):
            taken.insert(at, (first, last))
            yield notice, first, last, covered


def _scan(words: list[int], offset: int) -> tuple[list[tuple], list[tuple]]:
    """Phrases and notices in consecutive words of a text, which begin at its word ``offset``."""
    found, owner, place, _ = _wording()
    phrases, runs, before = [], [], (0, 0, 0)
    names = list(PHRASES.items())

    def end_run(at: int, state: int, length: int) -> None:
        for end in found.ends[state] if length >= MIN_RUN else ():
            if owner[end] >= len(names):
                runs.append((int(owner[end]) - len(names), int(place[end]) - length + 1, offset + at - length + 1, length))

    for at, state, length in _statistics(words):
        if length <= before[2]:
            end_run(*before)
        before = at, state, length
        for i in found.phrases[state]:
            if length >= (n := len(names[i][0].split())):
                phrases.append((names[i][1], offset + at - n + 1, offset + at, 1.0))
    end_run(*before)
    return phrases, runs


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _wording()[3]
    kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("cover", pa.float64())]))
    as_spans = lambda found: [dict(zip(("label", "first", "last", "cover"), x, strict=True)) for x in found]
    for batch in batches:
        n_words, phrases, notices = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
        for block in blocks(batch["text"]):
            words = cut(block, ALNUM)
            n_words.append(np.diff(words.first))
            runs = windows(words.hashes, MIN_RUN)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
            text = np.searchsorted(words.first, hits, "right") - 1
            inside = hits + MIN_RUN <= words.first[text + 1]
            hits, text = hits[inside], text[inside]
            begins = np.flatnonzero(np.diff(hits, prepend=-9) + 9 * np.diff(text, prepend=-1) > 1)
            matched: dict[int, list] = {}
            for lo, hi in zip(begins, np.append(begins, len(hits))[1:], strict=True):
                row, first = int(text[lo]), int(hits[lo])
                some, more = _scan(words.hashes[first : hits[hi - 1] + MIN_RUN].tolist(), first - int(words.first[row]))
                phrases[block.lo + row] += as_spans(some)
                matched.setdefault(row, []).extend(more)
            for row, more in matched.items():
                notices[block.lo + row] = as_spans((NOTICES[i][0], a, b, min(1.0, n / len(NOTICES[i][1].split()))) for i, a, b, n in _chained(more))
        counted = np.concatenate([np.zeros(0, np.int64), *n_words]).astype(np.int64)
        yield pa.record_batch([batch["doc_id"], pa.array(counted), pa.array(phrases, kind), pa.array(notices, kind)], ["doc_id", "n_words", "phrases", "notices"])


def license_spans(docs: DataFrame) -> DataFrame:
    """Licence wording in the whole ``text`` of each row of ``docs``.

    Returns ``doc_id``, ``n_words``, and two lists of ``label``, ``first``,
    ``last`` (words from 0) and ``cover``: ``phrases`` has every place of a
    phrase, ``notices`` the spans that cover enough of a notice. Words are
    runs of letters and digits after lower-casing A-Z. A null text is empty
    and has no spans; repeated rows and null ids stay as they are, and an empty
    table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scanned, f"doc_id long, n_words long, phrases {SPANS}, notices {SPANS}")
