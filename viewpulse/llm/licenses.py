"""Finding licence statements in texts, as set phrases and as near matches of known statements.

Near matches come from an exact set-similarity join of text blocks with templates.
The words of a template are ordered by how rare they are in the whole corpus. A block
can hold the share asked for only if it has one of the first, rarest words (prefix
filter), enough words at all (length filter), and enough left from its first shared
word on (positional filter). Only blocks that pass are compared in full, so that none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import LOWER_ASCII, blocks, spread, strings, utf8, words

#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of widely used public licence notices, by label.
TEMPLATES = {
    "apache": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "gpl": [
        "licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}


def tokenized(column: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """For blocks of texts: the range of rows, all their words in order, and how many each text has."""
    data, offsets = utf8(column)
    for a, b in blocks(offsets):
        letters, lengths, counts = words(LOWER_ASCII[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], IS_GAP)
        yield a, b, strings(letters, np.append(0, np.cumsum(lengths))), counts


def numbered(found: pa.Array, known: pa.Array) -> np.ndarray:
    """Each word's number in known, or -1."""
    return pc.fill_null(pc.index_in(found, value_set=known), -1).to_numpy()


def rarest_first(docs: DataFrame, text_col: str, known: list[str]) -> list[str]:
    """The known words by how often they stand in all texts; tasks send one count a word."""
    table = pa.array(known, pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for _, _, found, _ in tokenized(batch.column(0)):
                seen += np.bincount(numbered(found, table) + 1, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(seen[1:])], ["word", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = {r["word"]: r["n"] for r in counts.collect()}
    return [w for _, w in sorted((often.get(i, 0), w) for i, w in enumerate(known))]


def phrase_places(number: np.ndarray, text: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the phrase's words stand one after another in one text."""
    at = np.flatnonzero(number == phrase[0])
    at = at[at + len(phrase) <= len(number)]
    for i, word in enumerate(phrase[1:], 1):
        at = at[(number[at + i] == word) & (text[at + i] == text[at])]
    return at


def near_blocks(
    number: np.ndarray, text: np.ndarray, place: np.ndarray, counts: np.ndarray, template: np.ndarray, length: int, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks that hold this share of the template's distinct words: their text, first word and share.

    Blocks are twice as long as the template and begin at every multiple of its length, so
    that each passage of its length lies in one. number, text and place describe the known
    words only; template has the numbers of its words, rarest first.
    """
    n = len(template)
    needed = math.ceil(share * n - 1e-9)
    rank = np.full(max(int(number.max(initial=0)), int(template.max())) + 1, n)
    rank[template] = np.arange(n)
    own = np.flatnonzero(rank[number] < n)
    if not (rank[number[own]] <= n - needed).any():
        return (np.empty(0, np.int64),) * 2 + (np.empty(0),)
    held = (counts - 1) // length + 1
    base = np.cumsum(held) - held
    block = base[text[own]] + place[own] // length
    block, rank = np.append(block, (block - 1)[place[own] >= length]), np.append(rank[number[own]], rank[number[own]][place[own] >= length])
    owner, nth = spread(held)
    first = np.full(len(owner), n)
    np.minimum.at(first, block, rank)
    room = np.minimum(counts[owner] - nth * length, np.bincount(block, minlength=len(owner)))
    candidate = (first <= n - needed) & (room >= needed)
    cells = np.unique((block * n + rank)[candidate[block]])
    shared = np.bincount(cells // n, minlength=len(owner))
    found = np.flatnonzero(shared >= needed)
    return owner[found], nth[found] * length, shared[found] / n


def lists(text: np.ndarray, n: int, columns: dict[str, pa.Array]) -> pa.Array:
    """For each of n texts, the structs of the rows that name it, in order of their first column."""
    kinds = list(columns.values())
    order = np.lexsort((kinds[0].to_numpy(), text))
    offsets = np.searchsorted(text[order], np.arange(n + 1))
    rows = pa.StructArray.from_arrays([c.take(pa.array(order)) for c in kinds], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def license_statements(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
    templates: dict[str, list[str]] = TEMPLATES, share: float = 0.8,
) -> DataFrame:
    """One row (id, n_words, places, blocks) for each document.

    places lists where phrases stand, as (word, label) with words counted from 0. blocks lists
    the text blocks that hold at least this share of a template's distinct words, as (word,
    label, share); two neighbouring blocks may hold the same statement.

    A-Z are lower-cased, whole texts are read. Null and empty texts have no words and empty
    lists; repeated rows each get their own. Other columns are not read.
    """
    listed = [(label, t.split()) for label, texts in templates.items() for t in texts]
    known = sorted({w for t in phrases for w in t.split()} | {w for _, t in listed for w in t})
    ordered = rarest_first(docs, text_col, known)
    number_of = {w: i for i, w in enumerate(ordered)}
    sought = [(label, [number_of[w] for w in phrase.split()]) for phrase, label in phrases.items()]
    near = [(label, np.unique([number_of[w] for w in t]), len(t)) for label, t in listed]
    table = pa.array(ordered, pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, found, counts in tokenized(batch.column(1)):
                number, (text, place) = numbered(found, table), spread(counts)
                stands = [(phrase_places(number, text, words), label) for label, words in sought]
                at = np.concatenate([p for p, _ in stands] or [np.empty(0, np.int64)])
                labels = np.repeat([label for _, label in stands], [len(p) for p, _ in stands]).tolist()
                places = lists(text[at], b - a, {"word": pa.array(place[at]), "label": pa.array(labels, pa.string())})
                seen = np.flatnonzero(number >= 0)
                hits = [near_blocks(number[seen], text[seen], place[seen], counts, t, n, share) for _, t, n in near]
                owner, word, part = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (np.empty(0, np.int64),) * 3
                labels = np.repeat([label for label, _, _ in near], [len(h[0]) for h in hits]).tolist()
                held = {"word": pa.array(word), "label": pa.array(labels, pa.string()), "share": pa.array(part, pa.float64())}
                columns = [batch.column(0).slice(a, b - a), pa.array(counts), places, lists(owner, b - a, held)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "places", "blocks"])

    schema = "id long, n_words long, places array<struct<word: long, label: string>>, blocks array<struct<word: long, label: string, share: double>>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)
