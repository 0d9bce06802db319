"""Naming the language of texts by hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. A letter's vector is
permuted by its place in an n-gram, and the n-gram's vector is the product of its
letters'. The sum over a text's n-grams is its profile, the sum over a language's
texts that language's prototype, and the nearest prototype by cosine names a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import blocks, utf8

DIM, SEED = 512, 42
#: N-grams whose vectors are held at once.
GRAMS_AT_ONCE = 4096
UNKNOWN = "und"


class Profiler:
    """Counts letter trigrams, with one gap for whatever stands between words and at either end, and bundles their vectors."""

    def __init__(self) -> None:
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.letters: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.int8), DIM)
        return self.letters[code]

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct trigrams (rows of three letters), and of each occurrence its trigram and its text."""
        lower = pc.utf8_lower(texts.fill_null(""))
        codes = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = pc.utf8_length(lower).to_numpy()
        text = np.repeat(np.arange(len(texts)), lengths + 2)
        ends = np.cumsum(lengths)
        codes = np.insert(np.where(self.is_letter[codes], codes, 32), np.concatenate([ends - lengths, ends]), 32)
        kept = (codes != 32) | (np.append(32, codes[:-1]) != 32) | (np.append(-1, text[:-1]) != text)
        codes, text = codes[kept], text[kept]
        first, middle, last = codes[:-2], codes[1:-1], codes[2:]
        inside = text[:-2] == text[2:]
        found = pa.array((first << 42 | middle << 21 | last)[inside]).dictionary_encode()
        distinct = found.dictionary.to_numpy()
        letters = np.stack([distinct >> 42, distinct >> 21 & 0x1FFFFF, distinct & 0x1FFFFF], axis=1)
        return letters, found.indices.to_numpy().astype(np.int64), text[:-2][inside]

    def bundled(self, letters: np.ndarray, gram: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
        """The profile of each group of occurrences."""
        out = np.zeros((groups, DIM), np.float32)
        table, at = np.unique(letters, return_inverse=True)
        vectors, at = np.stack([self.letter(int(c)) for c in table] or [np.zeros(DIM, np.int8)]), at.reshape(letters.shape)
        for low in range(0, len(letters), GRAMS_AT_ONCE):
            part = at[low : low + GRAMS_AT_ONCE]
            bound = np.roll(vectors, 2, 1)[part[:, 0]] * np.roll(vectors, 1, 1)[part[:, 1]] * vectors[part[:, 2]]
            here = (gram >= low) & (gram < low + len(part))
            counts = np.bincount(group[here] * len(part) + gram[here] - low, minlength=groups * len(part))
            out += counts.reshape(groups, -1).astype(np.float32) @ bound.astype(np.float32)
        return out


def prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The unit prototype of every language, from all texts that have one.

    Each task sums up its texts' profiles and Spark adds the tasks' sums, so DIM
    numbers for each language reach the driver, whatever the size of the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            named = batch.column(1).dictionary_encode()
            names, lang = named.dictionary.to_pylist(), named.indices.to_numpy().astype(np.int64)
            _, offsets = utf8(batch.column(0))
            for a, b in blocks(offsets):
                letters, gram, text = profiler.grams(batch.column(0).slice(a, b - a))
                for name, profile in zip(names, profiler.bundled(letters, gram, lang[a:b][text], len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + profile.astype(np.int64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIM), pa.array(range(DIM)), pa.array(total)], ["lang", "place", "n"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    parts = known.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(run, "lang string, place long, n long")
    out: dict[str, np.ndarray] = {}
    for lang, place, n in parts.groupBy("lang", "place").agg(F.sum("n")).collect():
        out.setdefault(lang, np.zeros(DIM))[place] = n
    return {k: v / np.linalg.norm(v) for k, v in sorted(out.items()) if v.any()}


def languages(docs: DataFrame, known: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, lang, score) for each document: the nearest prototype's language and its cosine, 0 at least.

    A null text, one without letters, or any text where nothing was learnt, is "und"
    with score 0. Ties go to the first language by name. Repeated rows stay repeated.
    """
    names, table = [*known, UNKNOWN], np.stack([*known.values(), np.zeros(DIM)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            best, score = np.full(batch.num_rows, len(known)), np.zeros(batch.num_rows)
            _, offsets = utf8(batch.column(1))
            for a, b in blocks(offsets):
                letters, gram, text = profiler.grams(batch.column(1).slice(a, b - a))
                profile = profiler.bundled(letters, gram, text, b - a).astype(float)
                length = np.linalg.norm(profile, axis=1)
                cosine = profile @ table.T / np.maximum(length, 1e-9)[:, None]
                if known:
                    seen = np.bincount(text, minlength=b - a) > 0
                    best[a:b] = np.where(seen, cosine[:, :-1].argmax(axis=1), len(known))
                    score[a:b] = np.clip(cosine[np.arange(b - a), best[a:b]], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names).take(pa.array(best)), pa.array(score)], ["id", "lang", "score"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "id long, lang string, score double")
