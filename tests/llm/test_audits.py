"""Clusters, licence statements and source divergence against plain brute-force versions, on made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from viewpulse.llm import clusters, divergence, licenses, queries


def plain_clusters(rows, count, rounds, dims):
    kept = []
    for i, v in rows:
        if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v):
            kept.append((i, [int(np.floor(1024 * x)) for x in v]))
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in drawn[:count]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    find = lambda v: min(range(len(centres)), key=lambda c: (away(v, centres[c]), c))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in kept:
            own[find(v)].append(v)
        for c, vectors in own.items():
            centres[c] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    return Counter((i, find(v), away(v, centres[find(v)]), tuple(centres[find(v)])) for i, v in kept)


@pytest.mark.parametrize("count", [1, 8, 40])
def test_clusters(spark, count):
    rng = np.random.default_rng(count)
    vectors = [(rng.integers(-3, 4, 6) / 4 + rng.normal(size=6) * (i % 2) * 0.1).tolist() for i in range(300)]
    vectors += [vectors[0], None, [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [], [0.0] * 6, [0.0] * 6]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5, vectors[5]), (5, vectors[6])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, v int")
    found = clusters.clusters(frame.repartition(5), count=count, rounds=4, dims=6).collect()
    expected = plain_clusters(rows, count, 4, 6)
    assert Counter((r.id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == expected
    inertia = Counter()
    for r in found:
        inertia[r.cluster] += r.distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in found)
    assert clusters.clusters(frame.where("vec_id < 0"), dims=6).count() == 0


def test_search_in_a_deep_tree():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-9, 10, (150, 3)), 2, axis=0)  # every centroid twice: ties everywhere
    x = rng.integers(-12, 13, (2000, 3))
    label, best = clusters.nearest(clusters.vantage_tree(points), x)
    away = ((x[:, None] - points) ** 2).sum(axis=2)
    assert (best == away.min(axis=1)).all() and (label == away.argmin(axis=1)).all()


def test_license_statements_on_random_texts(spark):
    rng = np.random.default_rng(3)
    templates = {"one": ["a b c d e f"], "two": ["c a x y", "é g h i j k l m n"]}
    texts = [" ".join(rng.choice(list("abcdefghijklmnxyzé"), rng.integers(0, 60))) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = licenses.license_statements(frame, phrases={"a b": "ab", "a b a": "aba"}, templates=templates, share=0.7).collect()
    assert len(found) == len(texts) and sum(len(r.blocks) for r in found) > 50
    for r in found:
        words = texts[r.id].split()
        assert r.n_words == len(words)
        places = [(i, "".join(p)) for i in range(len(words)) for p in (["a", "b"], ["a", "b", "a"]) if words[i : i + len(p)] == p]
        assert sorted(map(tuple, r.places)) == places
        blocks = []
        for label, listed in templates.items():
            for t in (set(t.split()) for t in listed):
                for i in range(0, len(words), len(t)):
                    part = len(t & set(words[i : i + 2 * len(t)])) / len(t)
                    blocks += [(i, label, part)] * (part >= 0.7)
        assert sorted(map(tuple, r.blocks)) == sorted(blocks)


def test_license_labels(spark):
    texts = [
        "Some words.\nReleased under the MIT License.", "LICENSED under CC BY-NC 4.0; cc-by!", "This work is licensed under the GNU General Public License, version 3.",
        None, "", "All rights\treserved, all rights reserved", "The work of the people is free and under the sun. " * 50,
        "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and its documentation files",
    ]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in queries.labelled(frame).collect()}
    assert [found[i].labels for i in range(8)] == ["mit", "cc-by,cc-by-nc", "gpl", "", "", "reserved", "", "mit"]
    assert [found[i].base_labels for i in range(8)] == ["", "cc-by", "gpl", "", "", "reserved", "", ""]
    assert (found[5].n_base, found[5].first_word, found[5].last_word, found[5].n_words) == (2, 0, 3, 6)
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 2, 7)
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].score) == (0, 0, None, 0.0)
    assert found[0].score == found[2].score == 1.0 and 0.8 <= found[7].score < 1
    assert queries.labelled(frame.limit(0)).count() == 0


def plain_divergence(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        lower = text.translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def prices(source):
            own = counts[lang, source]
            whole = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // whole for t in kept}

        p, q = prices(source), prices(None)
        f = lambda p, q: (p - q) ** 2 // q
        others = {s: prices(s) for a, s in groups if a == lang and s != source}
        pairs = [(-sum(f(p[t], o[t]) for t in kept), s) for s, o in others.items()]
        own = [(-f(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", own, top)):
            ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:limit]
            out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def test_divergence(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in "abcdeéü" for b in "mnop"] + ["Éa", "日本"]
    rows = []
    for i in range(240):
        words = rng.choice(vocabulary[: 10 + i % 20], rng.integers(0, 80))
        rows.append((" ".join(words).title() if i % 7 else "a1b_C-d" * (i % 3), ["en", "de", None][i % 3], f"s{rng.integers(0, 5) ** 2}"))
    rows += [(None, "en", None), (None, "fr", "s1"), ("only once", "fr", "s2"), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    expected = plain_divergence(rows, 3, 7)
    assert {tuple(r) for r in divergence.source_divergence(frame, top=7).collect()} == expected
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_blocks_of_the_product_add_up(monkeypatch):
    monkeypatch.setattr(divergence, "WIDE", 5)
    rng = np.random.default_rng(5)
    one_hot = rng.random((30, 24)) < 0.2
    term, column = np.nonzero(one_hot)
    found = np.zeros((24, 24), int)
    for left, right, n in divergence.joint_counts(term, column):
        np.add.at(found, (left, right), n)
    assert (found == one_hot.astype(int).T @ one_hot.astype(int)).all()
