"""Scoring texts for toxicity with a small convolutional classifier.

Words become sums of hashed embeddings: of the word and of its beginnings, so that
new forms of a known stem are known too. Filters of several widths slide over them,
each text keeps every filter's strongest answer, and a logistic layer weighs those.
The network learns from all labelled texts: it takes its first steps on a few of them,
then every task goes on from there with its share of all, and the results are averaged.
Its threshold is calibrated for each language, which is guessed from the text's own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import blocks, strings, utf8, words
from viewpulse.session import stored

#: All bytes but ASCII letters and the bytes of other characters part words.
NOT_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
BUCKETS = 1 << 16
PREFIXES = (3, 4, 5, 6)
WIDTHS = (1, 2, 3)
DIM, FILTERS = 16, 16
#: The first steps, before all texts are learnt, take at most this many texts of each label, and this many characters of each.
FIRST_TEXTS, FIRST_CHARS = 3000, 12_000
STEPS, TEXTS_A_STEP, RATE = 1500, 32, 0.05
#: Of how many labelled texts one is kept from learning, to calibrate the thresholds on, and into how many parts a unit of their logits is divided.
KEPT_OF, LOGIT_PARTS = 5, 100


def tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: first, last, the features of distinct words, each word's number, words of each text."""
    data, offsets = utf8(pc.utf8_lower(column))
    for a, b in blocks(offsets):
        letters, lengths, counts = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], NOT_LETTER)
        coded = strings(letters, np.append(0, np.cumsum(lengths))).dictionary_encode()
        yield a, b, features(coded.dictionary), coded.indices.to_numpy().astype(np.int64), counts


def features(distinct: pa.Array) -> np.ndarray:
    """Buckets of each word and of its beginnings; 0 stands for a beginning that is the whole word."""
    if not len(distinct):
        return np.zeros((0, 1 + len(PREFIXES)), np.int64)
    bucket = lambda a, kind: 1 + (pd.util.hash_array(a.to_numpy(zero_copy_only=False), hash_key=f"{kind:016d}", categorize=False) % (BUCKETS - 1)).astype(np.int64)
    length = pc.utf8_length(distinct).to_numpy()
    columns = [bucket(distinct, 0)]
    for n in PREFIXES:
        coded = pc.utf8_slice_codeunits(distinct, 0, n).dictionary_encode()
        columns.append(np.where(length > n, bucket(coded.dictionary, n)[coded.indices.to_numpy()], 0))
    return np.stack(columns, axis=1)


@dataclass
class Network:
    """The classifier's weights, and what it has learnt about languages."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x DIM x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def dense(self) -> np.ndarray:
        """All weights but the embeddings, in rows as wide as those."""
        flat = np.concatenate([*(f.ravel() for f in self.filters), self.bias, self.weights, [self.constant]])
        return np.pad(flat, (0, -len(flat) % DIM)).reshape(-1, DIM)

    def set_dense(self, rows: np.ndarray) -> None:
        """The inverse of dense."""
        sizes = [f.size for f in self.filters] + [self.bias.size, self.weights.size, 1]
        *banks, self.bias, self.weights, constant = np.split(rows.ravel().astype(np.float32), np.cumsum(sizes))[:-1]
        self.filters = [b.reshape(f.shape) for b, f in zip(banks, self.filters, strict=True)]
        self.constant = float(constant[0])

    @staticmethod
    def fresh(seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32)
        embeddings[0] = 0
        filters = [rng.normal(0, (w * DIM) ** -0.5, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return Network(embeddings, filters, np.zeros(n, np.float32), rng.normal(0, n**-0.5, n).astype(np.float32))

    def pooled(self, of_words: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each text's strongest answer of every filter; texts without words answer 0."""
        out = np.zeros((len(counts), FILTERS * len(WIDTHS)), np.float32)
        vectors = self.embeddings[of_words].sum(axis=1)
        texts = np.flatnonzero(counts)
        ends = np.cumsum(counts)[texts]
        heads = ends - counts[texts]
        for k, (width, bank) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            answers = [vectors @ part for part in bank]
            total = answers[0][word]
            for j in range(1, width):
                total[:-j] += answers[j][word[j:]]
                over = (ends[:, None] - 1 - np.arange(j)).ravel()  # spans that reach into the next text
                over = over[(over >= np.repeat(heads, j)) & (over + j < len(word))]
                total[over] -= answers[j][word[over + j]]
            if len(heads):
                out[texts, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(total, heads, axis=0)
        return np.maximum(out + self.bias, 0)

    def logits(self, of_words: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.pooled(of_words, word, counts) @ self.weights + self.constant

    def language(self, of_words: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The number of each text's likeliest language, by its whole words."""
        out = np.zeros((len(counts), self.languages.shape[1]))
        texts = np.flatnonzero(counts)
        if len(texts):
            out[texts] = np.add.reduceat(self.languages[of_words[:, 0]][word], (np.cumsum(counts) - counts)[texts], axis=0)
        return out.argmax(axis=1)

    def scores(self, of_words: np.ndarray, word: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """From 0 to 1; the calibrated threshold of the text's language lies at 0.5."""
        logit = self.logits(of_words, word, counts) - self.shifts[self.language(of_words, word, counts)]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class Trainer:
    """Stochastic gradient descent with steps that shrink with each weight's past gradients (Adagrad)."""

    def __init__(self, net: Network):
        self.net = net
        parts = {"embeddings": net.embeddings, "bias": net.bias, "weights": net.weights}
        self.past = {k: np.full_like(v, 1e-6) for k, v in parts.items()} | {"filters": [np.full_like(f, 1e-6) for f in net.filters]}
        self.past_constant = 1e-6
        self.uses = np.zeros(BUCKETS)  # steps that changed each embedding

    @staticmethod
    def descend(value: np.ndarray, past: np.ndarray, gradient: np.ndarray) -> None:
        past += gradient * gradient
        value -= RATE * gradient / np.sqrt(past)

    def step(self, of_words: np.ndarray, word: np.ndarray, counts: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None) -> None:
        """One step on a few texts, each of one word at least; all weigh the same if no weights are given."""
        net, ends = self.net, np.cumsum(counts)
        heads = ends - counts
        vectors = np.vstack([net.embeddings[of_words].sum(axis=1)[word], np.zeros((max(WIDTHS), DIM), np.float32)])
        reach = np.arange(max(WIDTHS))
        best, pooled = [], []
        for width, bank in zip(WIDTHS, net.filters, strict=True):
            total = vectors[: len(word)] @ bank[0]
            for j in range(1, width):
                answer = vectors[j : j + len(word)] @ bank[j]
                over = (ends[:, None] - 1 - reach[:j]).ravel()
                answer[over[over >= np.repeat(heads, j)]] = 0
                total += answer
            best.append(np.stack([h + total[h:e].argmax(axis=0) for h, e in zip(heads, ends, strict=True)]))
            pooled.append(np.take_along_axis(total, best[-1], axis=0))
        pooled = np.hstack(pooled) + net.bias
        logit = np.maximum(pooled, 0) @ net.weights + net.constant
        share = 1 / len(label) if weight is None else weight / len(label)
        error = (((1 / (1 + np.exp(-np.clip(logit, -30, 30)))) - label) * share).astype(np.float32)
        back = error[:, None] * net.weights * (pooled > 0)
        self.descend(net.weights, self.past["weights"], np.maximum(pooled, 0).T @ error)
        self.descend(net.bias, self.past["bias"], back.sum(axis=0))
        self.past_constant += float(error.sum()) ** 2
        net.constant -= RATE * float(error.sum()) / self.past_constant**0.5
        to_words = np.zeros((len(of_words), DIM), np.float32)
        for k, (width, bank) in enumerate(zip(WIDTHS, net.filters, strict=True)):
            pull, gradient = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(bank)
            for j in range(width):
                at = best[k] + j
                own = np.where(at < ends[:, None], pull, 0)
                gradient[j] = np.einsum("tf,tfd->df", own, vectors[at])
                np.add.at(to_words, word[np.minimum(at, len(word) - 1)], own[:, :, None] * bank[j].T)
            self.descend(bank, self.past["filters"][k], gradient)
        touched = np.flatnonzero(np.abs(to_words).sum(axis=1))
        rows = of_words[touched]
        bucket, place = np.unique(rows.ravel(), return_inverse=True)
        summed = np.zeros((len(bucket), DIM), np.float32)
        np.add.at(summed, place.ravel(), np.repeat(to_words[touched], rows.shape[1], axis=0))
        summed[bucket == 0] = 0
        past = self.past["embeddings"][bucket] + summed * summed
        self.past["embeddings"][bucket] = past
        net.embeddings[bucket] -= RATE * summed / np.sqrt(past)
        self.uses[bucket[bucket > 0]] += 1


def first_steps(texts: pa.Array, label: np.ndarray) -> Trainer:
    """A trainer that has taken STEPS steps on these few texts; none if they don't have both labels."""
    trainer, samples = Trainer(Network.fresh()), []
    for a, b, of_words, word, n in tokens(texts):
        ends = np.cumsum(n)
        samples += [(of_words, *np.unique(word[ends[i] - n[i] : ends[i]], return_inverse=True), label[a + i]) for i in range(b - a) if n[i]]
    if len({s[3] for s in samples}) < 2:
        return trainer
    rng, waiting = np.random.default_rng(11), np.empty(0, np.int64)
    for _ in range(STEPS):
        if len(waiting) < TEXTS_A_STEP:
            waiting = np.append(waiting, rng.permutation(len(samples)))
        at, waiting = [samples[i] for i in waiting[:TEXTS_A_STEP]], waiting[TEXTS_A_STEP:]
        before = np.cumsum([0] + [len(distinct) for _, distinct, *_ in at])
        word = np.concatenate([w + b for (_, _, w, _), b in zip(at, before[:-1], strict=True)])
        of_words = np.concatenate([features[distinct] for features, distinct, *_ in at])
        trainer.step(of_words, word, np.array([len(w) for _, _, w, _ in at]), np.array([s[3] for s in at]))
    trainer.uses[:] = 0
    return trainer


VALUES = [f"v{i}" for i in range(DIM)]


def learnt(rows: DataFrame, start: Trainer, weights: np.ndarray) -> DataFrame:
    """What each task learns when it goes on from start with all its rows (text, lang, label).

    Rows (lang, row, n, values): for a language, how often a word's bucket occurs; without
    one, the sums over n steps of an embedding or, from BUCKETS on, of the other weights.
    Rows -1 and -2 count the texts of label 0 and 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, steps, texts, seen = deepcopy(start), 0, np.zeros(2), {}
        for batch in batches:
            labels, langs = batch.column(2).to_numpy(), batch.column(1).dictionary_encode()
            names, lang = langs.dictionary.to_pylist(), langs.indices.fill_null(-1).to_numpy()
            for a, b, of_words, word, counts in tokens(batch.column(0)):
                own = np.repeat(lang[a:b], counts)
                for k in np.unique(own[own >= 0]).tolist():
                    buckets = np.bincount(word[own == k], minlength=len(of_words))
                    seen[names[k]] = seen.get(names[k], 0) + np.bincount(of_words[:, 0], buckets, BUCKETS)
                label, counts = labels[a:b][counts > 0], counts[counts > 0]
                texts += np.bincount(label, minlength=2)
                ends = np.append(0, np.cumsum(counts))
                for i in range(0, len(counts), TEXTS_A_STEP):
                    j = min(i + TEXTS_A_STEP, len(counts))
                    distinct, place = np.unique(word[ends[i] : ends[j]], return_inverse=True)
                    trainer.step(of_words[distinct], place, counts[i:j], label[i:j], weights[label[i:j]])
                    steps += 1
        if not steps:
            return
        dense, used = trainer.net.dense(), np.flatnonzero(trainer.uses)
        row = np.concatenate([[-1, -2], used, BUCKETS + np.arange(len(dense))])
        n = np.concatenate([texts, trainer.uses[used], np.full(len(dense), steps)])
        values = np.vstack([np.zeros((2, DIM)), trainer.net.embeddings[used], dense]) * n[:, None]
        columns = [pa.nulls(len(row), pa.string()), pa.array(row.astype(np.int32)), pa.array(n), *map(pa.array, values.T.astype(np.float32))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "row", "n", *VALUES])
        for name, found in seen.items():
            row = np.flatnonzero(found)
            columns = [pa.array([name] * len(row), pa.string()), pa.array(row.astype(np.int32)), pa.array(found[row])]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(row), pa.float32())] * DIM], ["lang", "row", "n", *VALUES])

    schema = ", ".join(["lang string, row int, n double", *(f"{v} float" for v in VALUES)])
    return rows.select("text", "lang", "label").mapInArrow(run, schema)


def calibrated(rows: DataFrame, net: Network, toxic_share: float) -> np.ndarray:
    """The threshold of each language, from all rows (text, label), which the network has not learnt from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *block in tokens(batch.column(0)):
                some = block[-1] > 0
                part = np.round(net.logits(*block) * LOGIT_PARTS).astype(np.int64)
                columns = [net.language(*block)[some], part[some], batch.column(1).to_numpy()[a:b][some]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["guess", "part", "label"])

    found = rows.select("text", "label").mapInArrow(run, "guess long, part long, label long")
    found = found.groupBy("guess", "part").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).orderBy("part", "guess").toArrow()
    guess, part, clean, toxic = (c.to_numpy() for c in found.columns)
    overall = threshold(part / LOGIT_PARTS, clean, toxic, toxic_share)
    own = [guess == k for k in range(net.languages.shape[1])]
    return np.array([threshold(part[k] / LOGIT_PARTS, clean[k], toxic[k], toxic_share, overall) for k in own])


def threshold(logit: np.ndarray, clean: np.ndarray, toxic: np.ndarray, toxic_share: float, default: float = 0.0, least: int = 10) -> float:
    """The cut with the fewest errors if toxic texts are as frequent as toxic_share; default if too few texts say.

    Logits ascend; clean and toxic count the texts at each.
    """
    if min(clean.sum(), toxic.sum()) < least:
        return default
    logit, first = np.unique(logit, return_index=True)
    clean, toxic = np.add.reduceat(clean, first), np.add.reduceat(toxic, first)
    missed = np.append(0, np.cumsum(toxic)) / toxic.sum() * toxic_share
    wrong = (1 - np.append(0, np.cumsum(clean)) / clean.sum()) * (1 - toxic_share)
    best = np.flatnonzero(missed + wrong <= (missed + wrong).min() + 1e-12)
    cuts = np.concatenate([[logit[0] - 1], (logit[1:] + logit[:-1]) / 2, [logit[-1] + 1]])
    return float(cuts[best].mean())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic") -> Network:
    """Fit the network to all labelled texts, whatever their number and length.

    Every fifth text is kept from learning, to calibrate the thresholds on. If all other
    texts have one label, every score is that of this label; without texts it is 0.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marks = marks.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    kept = F.pmod(F.xxhash64(F.lit("kept"), "id"), F.lit(KEPT_OF)) == 0
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))

    # the first steps take short texts as far as there are enough, and only the start of others; later on all are read whole
    usable = marks.where(~kept).join(rows.select("id", (F.length("text") > FIRST_CHARS).alias("long")).distinct(), "id")
    chosen = [usable.where(F.col("label") == k).orderBy("long", F.xxhash64("id"), "id").limit(FIRST_TEXTS) for k in (0, 1)]
    first = rows.select("id", F.left("text", F.lit(FIRST_CHARS)).alias("text")).join(F.broadcast(chosen[0].union(chosen[1]).select("id", "label").distinct()), "id")
    first = first.orderBy("id", "text", "label").toArrow()
    start = first_steps(first["text"].combine_chunks(), first["label"].to_numpy())

    # there may be as many labels as texts, so they are not broadcast
    known = marks.hint("merge")
    # both labels weigh the same, however rare one is
    weights = np.array([0.5 / max(1 - share, 1e-9), 0.5 / max(share, 1e-9)])
    found = stored(learnt(rows.where(~kept).join(known, "id"), start, weights), "learnt")
    sums = found.where("lang is null").groupBy("row").agg(F.sum("n").alias("n"), *(F.sum(v).alias(v) for v in VALUES)).toArrow()
    row, n, *values = (c.to_numpy() for c in sums.columns)
    net, texts = start.net, [n[row == k].sum() for k in (-1, -2)]
    if not all(texts):
        net.weights[:], net.constant = 0, 30.0 if texts[1] else -30.0
        return net
    mean = np.stack(values, axis=1) / np.maximum(n, 1)[:, None]
    words_, others = (row > 0) & (row < BUCKETS), np.flatnonzero(row >= BUCKETS)
    net.embeddings[row[words_]] = mean[words_]
    net.set_dense(mean[others[np.argsort(row[others])]])

    spoken = found.where("lang is not null").groupBy("lang", "row").agg(F.sum("n").alias("n")).toArrow()
    coded = spoken["lang"].combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    seen = np.full((BUCKETS, max(len(names), 1)), 0.1)
    place = np.argsort(np.argsort(names))  # languages are numbered by name
    seen[spoken["row"].to_numpy(), place[coded.indices.to_numpy()] if names else 0] += spoken["n"].to_numpy()
    net.languages = np.log(seen / seen.sum(axis=0)).astype(np.float32)
    net.shifts = calibrated(rows.where(kept).join(known, "id"), net, share)
    return net


def toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) for each document: from 0 to 1, and toxic from 0.5 on.

    Only the text is read, and all of it. Null, empty and wordless texts get the score
    of a text in which nothing was found. Rows that repeat are scored each for itself.
    The network, about 5 MB whatever it was trained on, goes to every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for a, b, *block in tokens(batch.column(1)):
                scores[a:b] = network.scores(*block)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "id long, score double")


def without_toxic(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below 0.5; rows stay where they are."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for a, b, *block in tokens(batch.column(at).cast(pa.string())):
                clean[a:b] = network.scores(*block) < 0.5
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
