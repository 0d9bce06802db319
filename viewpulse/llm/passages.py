"""Finding passages that documents share, word for word or nearly so.

Texts are cut into short runs of words, of which some are kept as seeds by their hashes,
so that equal runs keep equal seeds; long ones besides short ones, as the parts of a
passage may each be frequent. A seed is matched with all its occurrences while they are
few. Where a seed is frequent, wider runs of words around it are matched too, up to
whole passages: of the documents that share one, the first stands for all.
Matches of two documents that lie in the same order are chained, with a cost for gaps,
and what a chain spans is aligned word by word. Every stretch of the alignment that is
long and similar enough is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import IS_SPACE, LOWER_ASCII, blocks, bytes_of, sorted_runs, spread, utf8, words
from viewpulse.session import stored

#: Words in a short seed, and of how many one is kept, by its hash alone: changed words around it do not matter.
K, ONE_OF = 4, 3
#: Words in a long seed, and neighbouring ones of which one is kept. They cross the borders of frequent lines, and so lead to documents that share what is around too.
LONG, LONG_STRETCH = 30, 11
#: A seed with more earlier occurrences than this is frequent: it is matched with the first and the previous one, and wider runs find the others.
FEW = 8
#: Words in the runs that begin or end with a frequent short seed.
WIDE = 8
#: Frequent seeds are marked in a table of 2^27 bits (16 MB), whatever their number. Two may share a bit, which only adds wider runs.
MARKS = 1 << 27
#: Each word of a gap between matches costs a chain this many matched words, in either text.
GAP_COST = 0.05
#: Matched words, gaps taken off, that start an alignment: two short seeds up to 30 words apart.
ENOUGH = 5
LEAST_WORDS, SIMILARITY = 40, 0.8
#: Bins by which the words of two texts are compared before they are aligned.
BINS = 1024
#: Words that may differ in a row before an alignment looks for a longer match to go on from.
REACH = 24
#: Bytes of each word's hash that the alignment gets: it takes two different words for equal once in 2^24 times.
WORD_BYTES = 3
#: A text is sent to the alignment once for so many of its chains, each of which takes about CHAIN_BYTES.
CHAINS_AT_ONCE, CHAIN_BYTES = 500, 1000

M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
M1_INVERSE = np.uint64(pow(int(M1), -1, 1 << 64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of values: a polynomial in M1 (modulo 2^64), from differences of its running sums."""
    sums = np.append(np.uint64(0), np.cumsum(values * np.cumprod(np.full(len(values), M1))))
    value = (sums[ends] - sums[starts]) * np.cumprod(np.full(len(values) + 1, M1_INVERSE))[starts]
    value = (value ^ value >> np.uint64(29)) * M2
    return value ^ value >> np.uint64(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, with A-Z lower-cased, and how many words each text has."""
    letters, lengths, counts = words(LOWER_ASCII[data], offsets, IS_SPACE)
    ends = np.cumsum(lengths)
    return span_hashes(letters.astype(np.uint64) + np.uint64(1), ends - lengths, ends), counts


def run_hashes(word: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k words that begin at each place."""
    starts = np.arange(max(len(word) - k + 1, 0))
    return span_hashes(word, starts, starts + k)


def over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value of every window, by joining windows of half the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def seeds_of(word: np.ndarray, counts: np.ndarray, k: int, stretch: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of kept seeds of k words, the text of each and its place there.

    Of each stretch of neighbours the one with the least hash is kept; without a
    stretch, every seed whose hash is among the lowest of all.
    """
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(word) - k + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    none = np.iinfo(np.uint64).max
    value = run_hashes(word, k)
    value[text[:n] != text[k - 1 :]] = none  # reaches into the next text
    if stretch:
        padded = np.concatenate([value, np.full(stretch - 1, none)])
        least = over_windows(np.minimum, padded, stretch)
        before = np.concatenate([np.zeros(stretch - 1, np.uint64), least])
        kept = (over_windows(np.maximum, before, stretch) == value) & (value < none)
    else:
        kept = value < none // np.uint64(ONE_OF)
    at = np.flatnonzero(kept)
    return value[at], text[at], at - (ends - counts)[text[at]]


def wider_runs(word: np.ndarray, counts: np.ndarray, seeds: np.ndarray, texts: np.ndarray, shifts: range, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same of all runs of size words that begin so many words before one of the seeds' places and lie in its text."""
    ends = np.cumsum(counts)
    starts = seeds[:, None] - np.array(shifts)
    inside = (starts >= 0) & (starts + size <= counts[texts][:, None])
    place = np.unique((starts + (ends - counts)[texts][:, None])[inside])
    text = np.searchsorted(ends, place, "right")
    return span_hashes(word, place, place + size), text, place - (ends - counts)[text]


def partners(batches: Iterator[pa.RecordBatch], sizes: tuple[int, int], few: int) -> Iterator[pa.RecordBatch]:
    """Match the occurrences (seed, id, at), in this order, with earlier documents': all if there are `few` or less, else the first and the previous one.

    Of a frequent seed the matches with the first one name it. Odd seeds have the second size, even ones the first.
    """
    held = np.empty((3, 0), np.int64)  # of the seed that may go on: its first occurrence and its last ones
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.hstack([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
        seed, doc, at = rows
        place = np.arange(len(seed))
        first = np.maximum.accumulate(np.where(np.append(True, seed[1:] != seed[:-1]), place, 0))
        earlier = place - first
        frequent = earlier > few
        count = np.where(frequent, 2, earlier)
        count[: held.shape[1]] = 0
        one, k = spread(count)
        other = np.where(frequent[one] & (k == 1), one - 1, first[one] + k)
        differ = doc[one] != doc[other]
        one, other, k = one[differ], other[differ], k[differ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc[one]), pa.array(doc[other]), pa.array(at[one].astype(np.int32)), pa.array(at[other].astype(np.int32)),
                pa.array(np.where(seed[one] & 1, sizes[1], sizes[0]).astype(np.int32)), pa.array(seed[one], mask=~frequent[one] | (k == 1)),
            ],
            ["id", "other", "at", "other_at", "words", "frequent"],
        )
        start = int(first[-1])
        held = rows[:, np.unique(np.append(start, place[max(start, len(seed) - few - 1) :]))]


def matches(docs: DataFrame, id_col: str, text_col: str, least: int = LEAST_WORDS) -> DataFrame:
    """Rows (id, other, at, other_at, words): a run of words in a document and in an earlier one.

    All documents are matched that share a seed which is not frequent. Those that share
    `least` words in a row (40 or more) are each matched with the first that has them.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    whole = max(least, LONG)

    def marked(value: np.ndarray, marks: np.ndarray) -> np.ndarray:
        bit = value >> np.uint64(1) & np.uint64(MARKS - 1)
        return (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)).astype(np.int64) & 1).astype(bool)

    def matched(sizes: tuple[int, int], marks: np.ndarray | None = None) -> DataFrame:
        def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = utf8(batch.column(1))
                for a, b in blocks(offsets):
                    word, counts = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    short, long = seeds_of(word, counts, K), seeds_of(word, counts, LONG, LONG_STRETCH)
                    if marks is not None:
                        (_, text, at), (_, long_text, long_at) = ([x[marked(seeds[0], marks)] for x in seeds] for seeds in (short, long))
                        short = wider_runs(word, counts, at, text, range(0, WIDE - K + 1, WIDE - K), WIDE)
                        long = wider_runs(word, counts, long_at, long_text, range(LONG_STRETCH), whole)
                    value, text, at = (np.concatenate(x) for x in zip(short, long, strict=True))
                    value = value >> np.uint64(1) << np.uint64(1) | (np.arange(len(value)) >= len(short[0])).astype(np.uint64)  # long ones are odd
                    ids = batch.column(0).take(pa.array(text + a))
                    yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), ids, pa.array(at.astype(np.int32))], ["seed", "id", "at"])

        rows = docs.mapInArrow(seed, "seed long, id long, at int").repartition("seed").sortWithinPartitions("seed", "id", "at")
        rows = rows.mapInArrow(lambda batches: partners(batches, sizes, FEW), "id long, other long, at int, other_at int, words int, frequent long")
        return stored(rows, "matches")

    found = matched((K, LONG))
    bit = F.shiftrightunsigned("frequent", 1).bitwiseAND(MARKS - 1)
    frequent = found.where("frequent is not null").select(F.shiftright(bit, 6).alias("cell"), F.expr("shiftleft(1L, int(frequent >> 1 & 63))").alias("bits"))
    frequent = frequent.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    if frequent.num_rows:
        marks = np.zeros(MARKS // 64, np.int64)
        marks[frequent["cell"].to_numpy()] = frequent["bits"].to_numpy()
        found = found.union(matched((WIDE, whole), marks))
    return found.drop("frequent")


class Fenwick:
    """The best score, and whose it is, among all places up to a given one."""

    def __init__(self, n: int):
        self.best = [(0.0, -1)] * (n + 1)

    def add(self, place: int, score: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (score, owner))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def runs_on_diagonals(at: np.ndarray, other: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Join matches that keep their distance, and have short gaps, to rows (start, other start, words)."""
    order = np.lexsort((at, other - at))
    at, other, end = at[order], other[order], (at + words)[order]
    diagonal = np.append(0, np.cumsum(np.diff(other - at) != 0)) * (int(end.max()) + 1)
    end = np.maximum.accumulate(end + diagonal) - diagonal
    new = np.append(True, (np.diff(diagonal) != 0) | (at[1:] - end[:-1] > LONG_STRETCH))
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1
    runs = np.stack([at[heads], other[heads], end[tails] - at[heads]], axis=1)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def chains(runs: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
    """Spans (start, end, other start, other end) of runs in the same order that match `least` words or more, gaps taken off."""
    places = np.unique(runs[:, 1] + runs[:, 2])
    rank = np.searchsorted(places, runs[:, 1], "right").tolist()
    own = np.searchsorted(places, runs[:, 1] + runs[:, 2]).tolist()
    tree, rows = Fenwick(len(places)), runs.tolist()
    waiting = sorted(range(len(rows)), key=lambda i: rows[i][0] + rows[i][2])
    score, back, done = [0.0] * len(rows), [-1] * len(rows), 0
    offset = GAP_COST * (rows[-1][0] + int(places[-1]) + 1)  # keeps the tree's scores positive
    for i, (a, b, n) in enumerate(rows):
        while done < len(waiting) and rows[waiting[done]][0] + rows[waiting[done]][2] <= a:
            j = waiting[done]
            tree.add(own[j], score[j] + GAP_COST * (sum(rows[j][:2]) + 2 * rows[j][2]) + offset, j)
            done += 1
        best, j = tree.up_to(rank[i])
        gain = best - offset - GAP_COST * (a + b)
        score[i], back[i] = (n + gain, j) if j >= 0 and gain > 0 else (float(n), -1)
    found, used = [], set()
    for i in sorted(range(len(rows)), key=lambda i: -score[i]):
        if score[i] < least:
            break
        if i in used:
            continue
        last, first = i, i
        while i >= 0 and i not in used:
            used.add(i)
            first, i = i, back[i]
        if score[last] - score[first] + rows[first][2] >= least:  # without what it gained from another chain's runs
            found.append((rows[first][0], rows[last][0] + rows[last][2], rows[first][1], rows[last][1] + rows[last][2]))
    return found


def next_match(a: np.ndarray, b: np.ndarray, far: bool) -> tuple[int, int] | None:
    """The nearest places where two words match again, up to REACH words ahead; further on, if far is set, where K words do."""
    x, y = a[: REACH + 1], b[: REACH + 1]
    if min(len(x), len(y)) < 2:
        return None
    p, q = np.nonzero((x[:-1, None] == y[None, :-1]) & (x[1:, None] == y[None, 1:]))
    reach = REACH
    while far and not len(p) and reach < max(len(a), len(b)):
        reach *= 4
        _, p, q = np.intersect1d(run_hashes(a[:reach], K), run_hashes(b[:reach], K), return_indices=True)
    if not len(p):
        return None
    k = np.lexsort((p + q, np.maximum(p, q)))[0]
    return int(p[k]), int(q[k])


def aligned(a: np.ndarray, b: np.ndarray, matched: int = 0) -> list[tuple[int, int, int]]:
    """Align two stretches of words from their starts: (place, other place, words) of all that is equal, in order.

    Matches are known to follow for the first `matched` words of a; beyond them a long gap is the end.
    """
    i, j, equal = 0, 0, []
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        same = int(differ[0]) if len(differ) else n
        if same:
            equal.append((i, j, same))
        i, j = i + same, j + same
        ahead = next_match(a[i:], b[j:], i < matched)
        if ahead is None:
            break
        p, q = ahead
        if p == q:  # single words between changed ones
            equal += [(i + k, j + k, 1) for k in np.flatnonzero(a[i : i + p] == b[j : j + q]).tolist()]
        i, j = i + p, j + q
    return equal


def common_words(word: np.ndarray, offsets: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For pairs of texts, how many words of one the other may have too: never too few, as words are told apart by BINS alone."""
    def cells(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair, place = spread(offsets[texts + 1] - offsets[texts])
        return pair, pair * BINS + word[offsets[texts][pair] + place] % BINS

    held = np.zeros(len(one) * BINS, bool)
    held[cells(other)[1]] = True
    pair, at = cells(one)
    return np.bincount(pair[held[at]], minlength=len(one))


def similar_stretches(equal: list[tuple[int, int, int]], least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Rows (start, words, other start, other words, similarity): the longest stretch of an alignment that is
    long and similar enough, then the longest ones before and after it, and so on."""
    matched = sum(n for _, _, n in equal)
    if matched < similarity * least:
        return []
    (start, other_start, _), (last, other_last, n) = equal[0], equal[-1]
    words, others = last + n - start, other_last + n - other_start
    if min(words, others) >= least and matched / max(words, others) >= similarity:  # most alignments are one passage
        return [(start, words, other_start, others, matched / max(words, others))]
    a, b, n = np.array(equal, np.int64).T
    total = np.cumsum(n)
    waiting, out = [(0, len(n))], []
    while waiting:
        low, high = waiting.pop()
        longest, found = 0, None
        for s in range(low, high):
            words, others = (x[s:high] + n[s:high] - x[s] for x in (a, b))
            if max(words[-1], others[-1]) <= longest or total[high - 1] - total[s] + n[s] < similarity * least:
                break
            size = np.maximum(words, others)
            share = (total[s:high] - total[s] + n[s]) / size
            good = np.flatnonzero((np.minimum(words, others) >= least) & (share >= similarity))
            if len(good) and size[good[-1]] > longest:
                e = good[-1]
                longest, found = size[e], (s, s + int(e) + 1)
                row = (int(a[s]), int(words[e]), int(b[s]), int(others[e]), float(share[e]))
        if found:
            out.append(row)
            waiting += [(low, found[0]), (found[1], high)]
    return sorted(out)


def shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """One row (id, start, words, other, other_start, other_words, similarity) for each passage that an earlier document has too.

    Places and lengths count words between ASCII white space. The other documents are all
    that have the passage while they are few; of many, the first and some others, so that
    all documents that share it are linked without listing their pairs. Passages have `least` words or more, of which the
    given share is equal and in order. Repeats inside a document are not reported. Null
    texts have no words; documents without an id are left out, and rows that share an id
    are one document whose texts start at the same place.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, keys=2):
            ids, other, at, other_at, n = (c.to_numpy().astype(np.int64) for c in table.columns)
            out = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if n[a:b].sum() >= ENOUGH:
                    out += [(int(ids[a]), int(other[a]), *c) for c in chains(runs_on_diagonals(at[a:b], other_at[a:b], n[a:b]), ENOUGH)]
            columns = np.array(out, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "start", "end", "other_start", "other_end"])

    found = matches(docs, id_col, text_col, least).repartition("id", "other").sortWithinPartitions("id", "other", "at")
    found = found.mapInArrow(chain, "id long, other long, start long, end long, other_start long, other_end long")
    found = stored(found.withColumn("chain", F.xxhash64(*found.columns)), "chains")

    # both sides of each chain, with what may belong to it on either end, fetch their words
    margin = LONG + LONG_STRETCH
    sides = found.select("chain", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("id").alias("doc"), F.col("start").alias("low"), F.col("end").alias("high")),
        F.struct(F.lit(1).alias("side"), F.col("other").alias("doc"), F.col("other_start").alias("low"), F.col("other_end").alias("high")),
    )).alias("s")).select("chain", "s.*")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            upto = np.append(0, np.cumsum(batch.column(1).value_lengths().to_numpy()))
            for x, y in blocks(offsets + CHAIN_BYTES * upto):
                value, counts = word_hashes(data[offsets[x] : offsets[y]], offsets[x : y + 1] - offsets[x])
                spans = batch.column(1).slice(x, y - x)
                which = np.repeat(np.arange(y - x), spans.value_lengths().to_numpy())
                begins, counts = (np.cumsum(counts) - counts)[which], counts[which]
                value = value.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :WORD_BYTES]
                chain, side, low, high = spans.flatten().flatten()
                ahead = np.minimum(margin, low.to_numpy())
                ends = np.minimum(high.to_numpy() + margin, counts) + begins
                cut = [value[i:j].tobytes() for i, j in zip((begins + low.to_numpy() - ahead).tolist(), ends.tolist(), strict=True)]
                length = pa.array(high.to_numpy() - low.to_numpy())
                yield pa.RecordBatch.from_arrays([chain, side, low, length, pa.array(ahead), pa.array(cut, pa.binary())], ["chain", "side", "low", "length", "ahead", "words"])

    # a common passage has very many chains to the first document that holds it, so they come in slices
    slices = stored(sides.groupBy("doc").agg(F.ceil(F.count("*") / CHAINS_AT_ONCE).alias("slices")), "chain-slices")
    sides = sides.join(slices, "doc").withColumn("slice", F.pmod("chain", "slices")).repartition("doc", "slice")
    sides = sides.groupBy("doc", "slice").agg(F.collect_list(F.struct("chain", "side", "low", "high")).alias("spans"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    fetched = sides.join(texts, "doc").select("text", "spans").mapInArrow(
        fetch, "chain long, side int, low long, length long, ahead long, words binary"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches):
            out = []
            chain_id, side, lows, lengths, aheads = (table.column(k).to_numpy() for k in range(5))
            data, offsets = bytes_of(table.column(5))
            word = (data.reshape(-1, WORD_BYTES) @ (1 << 8 * np.arange(WORD_BYTES))).astype(np.uint32)
            offsets = offsets // WORD_BYTES
            one = edges[:-1]
            other = one + np.add.reduceat(1 - side, one)
            both = (other > one) & (other < edges[1:])
            one, other = one[both], other[both]
            # most chains are chance matches, whose texts have too few words in common for a passage
            enough = common_words(word, offsets, one, other) >= similarity * least
            for a, c in zip(one[enough].tolist(), other[enough].tolist(), strict=True):
                x, y = word[offsets[a] : offsets[a + 1]], word[offsets[c] : offsets[c + 1]]
                low, length, ahead, other_low, other_ahead = (int(v) for v in (lows[a], lengths[a], aheads[a], lows[c], aheads[c]))
                before = [(-i - n, -j - n, n) for i, j, n in reversed(aligned(x[:ahead][::-1], y[:other_ahead][::-1]))]
                for start, n, other_start, other_n, share in similar_stretches(before + aligned(x[ahead:], y[other_ahead:], length), least, similarity):
                    out.append((int(chain_id[a]), low + start, n, other_low + other_start, other_n, share))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], ["chain", "start", "words", "other_start", "other_words", "similarity"])

    fetched = fetched.repartition("chain").sortWithinPartitions("chain", "side")
    passages = fetched.mapInArrow(align, "chain long, start long, words long, other_start long, other_words long, similarity double")
    return passages.join(found.select("chain", "id", "other"), "chain").select(
        "id", "start", "words", "other", "other_start", "other_words", "similarity"
    ).distinct()
