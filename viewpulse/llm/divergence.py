"""How far the sources of a language differ in their choice of words.

A term's price in a source follows from its count there alone, so two sources can be
compared from a joint table: how many terms have this count in one and that count in the
other. All joint tables come from one matrix with a row for each term and an indicator
column for each source and count that occurs; multiplied by its transpose, in exact blocks,
it counts the terms of every pair of columns. Counts of zero follow from the margins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.arrow import LOWER_ASCII, blocks, sorted_runs, spread, strings, utf8, words
from viewpulse.session import stored

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
IS_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Texts are counted in blocks of about this many bytes; larger ones give fewer partial counts.
COUNT_BYTES = 4_000_000
#: A matrix product takes about this many columns at once.
WIDE = 1024
#: All of a source's terms together are worth about this much.
WORTH = 1_000_000_000


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """One row (lang, source, term, n, docs) for each term of a source; a null term stands for the source itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for a, b in blocks(offsets, COUNT_BYTES):
                part = batch.slice(a, b - a)
                lang, source = (part.column(c).dictionary_encode() for c in (0, 1))
                group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                letters, lengths, counts = words(LOWER_ASCII[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], IS_GAP)
                found = strings(letters, np.append(0, np.cumsum(lengths))).dictionary_encode()
                size = len(found.dictionary) + 1  # the last number stands for no term
                text, _ = spread(counts)
                pairs, n = np.unique(text * size + found.indices.to_numpy(), return_counts=True)
                keys = np.append(group[pairs // size] * size + pairs % size, np.unique(group) * size + size - 1)
                keys, at = np.unique(keys, return_inverse=True)
                n = np.append(n, np.zeros(len(at) - len(n), np.int64))
                totals = [np.bincount(at, n, len(keys)).astype(np.int64), np.bincount(at, n > 0, len(keys)).astype(np.int64)]
                group, term = keys // size, keys % size
                columns = [
                    lang.dictionary.take(pa.array(group // len(source.dictionary))),
                    source.dictionary.take(pa.array(group % len(source.dictionary))),
                    found.dictionary.take(pa.array(term, mask=term == size - 1)).cast(pa.string()),
                    *map(pa.array, totals),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col), text(source_col), text(text_col))
    parts = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def joint_counts(term: np.ndarray, column: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For terms and their columns: pairs of columns, and how many terms both hold.

    term ascends. Wide blocks are halved by terms, and products are taken for WIDE columns at once.
    """
    columns, own = np.unique(column, return_inverse=True)
    _, row = np.unique(term, return_inverse=True)
    if len(columns) > WIDE and row[-1] > 0:
        half = np.searchsorted(row, (row[-1] + 1) // 2)
        yield from joint_counts(term[:half], column[:half])
        yield from joint_counts(term[half:], column[half:])
        return
    one_hot = np.zeros((row[-1] + 1, len(columns)), np.float32)  # holds whole numbers up to 2^24 exactly
    one_hot[row, own] = 1
    for at in range(0, len(columns), WIDE):
        product = one_hot[:, at : at + WIDE].T @ one_hot
        left, right = np.nonzero(product)
        yield columns[left + at], columns[right], product[left, right].astype(np.int64)


def joint_tables(levels: DataFrame) -> DataFrame:
    """One row (lang, source, p, p0, item, q, q0, terms) for each pair of sources and prices that terms share.

    levels has a row (lang, total, term, source, p, p0) for each term of a source. Terms that
    occur about as often lie together, so that they have columns in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, keys=3):
            lang, source = (table.column(c).combine_chunks().dictionary_encode() for c in (0, 3))
            lang, source = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (lang, source))
            _, level = np.unique(table.column(4).to_numpy(), return_inverse=True)
            key = (lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()) * len(level) + level
            _, example, column = np.unique(key, return_index=True, return_inverse=True)
            term, _ = spread(np.diff(edges))
            for left, right, n in joint_counts(term, column):
                left, right = example[left], example[right]
                other = source.indices.to_numpy()[left] != source.indices.to_numpy()[right]
                left, right = (table.take(pa.array(side[other])) for side in (left, right))
                columns = [left.column(0), *(side.column(c) for side in (left, right) for c in (3, 4, 5)), pa.chunked_array([n[other]])]
                names = ["lang", "source", "p", "p0", "item", "q", "q0", "terms"]
                yield from pa.Table.from_arrays(columns, names).combine_chunks().to_batches()

    rows = levels.select("lang", "total", "term", "source", "p", "p0")
    rows = rows.repartition("lang", "term").sortWithinPartitions("lang", "total", "term")
    return rows.mapInArrow(run, "lang string, source string, p long, p0 long, item string, q long, q0 long, terms long")


def price(n: Column, all_words: Column, all_terms: Column) -> Column:
    """A term's share of a source's words, in parts of WORTH; each term counts once more than it occurs."""
    whole = F.greatest(all_words + all_terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.floor(F.call_function("div", F.lit(WORTH).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), whole)).cast("long")


def gap(p: Column | str, q: Column | str) -> Column:
    """How far price p is from price q: its squared difference over q, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least: int = 3, top: int = 200
) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): what sets each source of a language apart.

    Part 'pair' has every other source of the language, with the sum of gap() over all
    terms that at least `least` of the language's documents hold. Part 'term' has the `top` terms
    that the source prefers most, against the language as a whole. Ranks go by falling value,
    then by item.

    Only A-Z are lower-cased. Null texts, languages and sources count as empty ones, and a source
    without terms is compared like any other. Repeated rows each count; an empty table gives an
    empty one. Other columns are not read.
    """
    counts = stored(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
    terms = stored(terms.where(F.col("docs") >= least).select("lang", "term", "total"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_words"))
    levels = stored(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "total"), "term-levels")
    own = levels.groupBy("lang", "source").agg(F.sum("n").alias("n_words"))
    sources = counts.where("term is null").select("lang", "source").join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["n_words", "n_terms", "lang_words"])
    sources = stored(sources.withColumn("p0", price(F.lit(0), F.col("n_words"), F.col("n_terms"))), "sources")

    priced = levels.join(sources, ["lang", "source"]).withColumns({
        "p": price(F.col("n"), F.col("n_words"), F.col("n_terms")),
        "q": price(F.col("total"), F.col("lang_words"), F.col("n_terms")),
    })
    priced = stored(priced.select("lang", "source", "term", "total", "p", "p0", "q"), "priced-terms")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    preferred = priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    preferred = preferred.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Each sum starts as if no term occurred in either source, and is put right first for terms of
    # the one, then of the other, then for those of both.
    others = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = sources.join(others, "lang").where("source != item")
    worth = lambda terms, each: F.col(terms) * each.cast("decimal(20,0)")
    none = pairs.select("lang", "source", "item", worth("n_terms", gap("p0", "q0")).alias("value"))
    margins = priced.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("terms")).join(others, "lang").where("source != item")
    here = margins.select("lang", "source", "item", worth("terms", gap("p", "q0") - gap("p0", "q0")).alias("value"))
    there = margins.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), worth("terms", gap("q0", "p") - gap("q0", "p0")).alias("value"))
    both = joint_tables(priced).select("lang", "source", "item", worth("terms", gap("p", "q") - gap("p", "q0") - gap("p0", "q") + gap("p0", "q0")).alias("value"))
    whole = none.unionByName(here).unionByName(there).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    whole = whole.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return whole.unionByName(preferred)
