"""Document operators against brute force, on small invented texts with odd rows among them."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from viewpulse.llm import language, lines, mixing, packing, passages, prefixes, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, key string, n_lines int"
WORDS = [a + b for a in "ba ke mi lo tu ra se di fo gu".split() for b in "na po ri ve ta lu so ki".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    texts = {
        1: prose(2, 300), 2: prose(2, 300) + " end", 3: None, 4: "", 5: " \n\t\n", 6: "One\nA line that repeats\n\ntwo",
        7: "  a LINE that repeats \na line that repeats\nthree", 8: f"{prose(3, 40)}\n{shared}\n{prose(4, 90)}",
        9: f"{prose(5, 200)} {shared.upper()} {prose(6, 9)}", 10: "é" * 5000, 11: "short", 12: "short", 13: prose(7, 6000),
    }
    return [(i, t, "x", None if i % 5 == 0 else f"s{i % 3}", "k", 1) for i, t in texts.items()] + [(13, texts[13], None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, rows, empty):
    def mark(text):
        found = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).split()]
        spans = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
        votes = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in spans) for b in range(64)]
        return sum(1 << b for b in range(64) if 2 * votes[b] > len(spans))

    marks = {r[0]: mark(r[1]) for r in rows}
    groups = {i: i for i in marks}
    for _ in marks:
        groups = {i: min(groups[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.id: r.fingerprint % (1 << 64) for r in found} == marks
    assert {r.id: r.component for r in found} == groups
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_lines(docs, empty):
    found = {r.doc_id: r for r in lines.without_repeated_lines(docs.drop("n_lines")).collect()}
    assert found[7].text == "three" and (found[7].n_lines, found[7].n_dropped) == (3, 2)
    assert found[6].text == "One\nA line that repeats\n\ntwo"
    assert found[3].text is None and found[3].n_lines == 1 and found[4].text == ""
    assert lines.without_repeated_lines(docs, counts=False).columns == docs.columns
    assert lines.without_repeated_lines(empty.drop("n_lines")).count() == 0


def test_lines_against_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lines, "SLICES", 5)
    rng = np.random.default_rng(8)
    known = [f"{prose(i, 3)}{' ' * (i % 3)}" for i in range(30)] + ["short", "", " A line of all "]
    rows = [(int(i), "\n".join(rng.choice(known, rng.integers(0, 90), p=[0.5 / 32] * 32 + [0.5])), 0, "x") for i in rng.integers(0, 150, 200)]
    rows += [(None, known[0], 0, "x"), (3, None, 0, "x"), rows[0], (rows[0][0], "first line of its own\n a line OF all", 0, "x")]
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").lower()
    first = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), 1e9), 1e9 if i is None else i)
    expected = []
    for i, text, *_ in rows:
        found = (text or "").split("\n")
        kept = [x for x in found if len(key(x)) < 10 or i is None or first[key(x)] == i]
        expected.append((i, None if text is None else "\n".join(kept), len(found), len(found) - len(kept)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, N_lines int, key string").repartition(4)
    kept = lines.without_repeated_lines(frame)
    assert kept.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted(map(tuple, kept.drop("key").collect()), key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in expected) > 1000


def test_mix_meets_targets(spark, docs, empty):
    found = mixing.mixing_plan(docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.size == len((docs_text(docs)[r.id] or "").split()) and 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert [c.position for c in r.copies] == sorted(c.position for c in r.copies)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in size)
    assert sorted(map(str, mixing.mixing_plan(docs).collect())) == sorted(map(str, found))
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(empty).count() == 0


def docs_text(docs, cache={}):
    return cache.setdefault(id(docs), {r.doc_id: r.text for r in docs.collect()})


def test_packing_holds_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = packing.packed(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = {r[0]: np.array([*reference.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    assert sum(r.length for r in found) == sum(len(ids[r[0]]) for r in rows)
    sequences = defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.id])
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW
    assert packing.packed(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_packing_knows_added_tokens(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|>\n\n b<|endoftext|><|endoftext|", "<|endoftext |>"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.packed(frame, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect():
        ids = np.array([*reference.encode(texts[r.id], add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids))


def test_packing_of_long_white_space_and_short_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", *(["one two three four five six seven eight"] * 5000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.packed(frame, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = np.array([*reference.encode(texts[0], add_special_tokens=False).ids, 1], "<u4")
    own = sorted((r.start, r.length, r.ids_crc32) for r in found if r.id == 0)
    assert own == [(at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048])) for at in range(0, len(ids), 2048)]
    used, sequences = sum(r.length for r in found), len({r.sequence_id for r in found})
    assert next(r.doc_tokens for r in found if r.id == 1) == 9 and used > 0.95 * 2048 * sequences


def test_shared_passages(docs, empty):
    found = passages.shared_passages(docs).collect()
    pairs = {(r.id, r.other) for r in found}
    assert pairs == {(2, 1), (9, 8)}
    fuzzy = next(r for r in found if r.id == 9)
    assert fuzzy.words >= 60 and abs(fuzzy.start - 200) <= 2 and abs(fuzzy.other_start - 40) <= 2
    assert passages.shared_passages(empty).count() == 0


def passages_between(spark, *texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r.id, r.start, r.words, r.other, r.other_start, r.other_words) for r in passages.shared_passages(frame).collect())


def test_passages_on_both_sides_of_a_gap(spark):
    one, two, phrase = prose(20, 60), prose(21, 60), prose(22, 30)
    both = passages_between(spark, f"{one} {prose(23, 40)} {two}", f"{one} {prose(24, 40)} {two}")
    assert [(i, o) for i, _, _, o, _, _ in both] == [(1, 0), (1, 0)]
    assert all(abs(start - at) <= 3 and 60 <= n <= 66 for (_, start, n, *_), at in zip(both, (0, 100), strict=True))
    after = passages_between(spark, f"{phrase} {prose(25, 40)} {two}", f"{phrase} {prose(26, 40)} {two}")
    assert len(after) == 1 and abs(after[0][1] - 70) <= 3 and after[0][2] >= 60


def test_passage_of_frequent_lines(spark):
    lines = [prose(30 + k, 20) for k in range(3)]
    alone = [f"{prose(100 + 10 * k + i, 30)} {lines[k]} {prose(200 + 10 * k + i, 30)}" for i in range(4) for k in range(3)]
    passage = " ".join(lines)
    # each line's first and previous occurrence lie in documents that do not hold the other lines
    found = passages_between(spark, *alone[:6], f"{prose(40, 50)} {passage}", *alone[6:], f"{passage} {prose(41, 50)}")
    assert [(i, o) for i, _, _, o, _, _ in found] == [(13, 6)] and found[0][2] >= 60


def test_matches_lead_to_a_document_with_the_whole_passage(spark):
    rng = np.random.default_rng(50)
    lines = [prose(300 + k, 10).split() for k in range(3)]  # so few that runs of 30 words are frequent too
    texts = [[w for k in rng.integers(0, 3, 7) for w in lines[k]] for _ in range(80)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    runs = [[tuple(t[k : k + 40]) for k in range(len(t) - 39)] for t in texts]
    found = {(r.id, k) for r in passages.matches(docs, "doc_id", "text").collect() if r.words >= 30
             for k in range(max(r.at + r.words - 40, 0), min(r.at + 1, 31)) if 0 <= k - r.at + r.other_at < 31
             if runs[r.id][k] == runs[r.other][k - r.at + r.other_at]}
    assert found >= {(i, k) for i in range(80) for k, run in enumerate(runs[i]) if any(run in runs[j] for j in range(i))}


def test_passage_around_a_frequent_paragraph(spark):
    paragraph, after = prose(70, 34), prose(71, 8)
    alone = [f"{prose(600 + i, 30)} {paragraph} {prose(700 + i, 30)}" for i in range(40)]
    found = passages_between(spark, *alone[:20], f"{prose(72, 50)} {paragraph} {after}", *alone[20:], f"{paragraph} {after} {prose(73, 50)}")
    assert (41, 20) in {(i, o) for i, _, _, o, _, _ in found}


def test_changed_passage_meets_every_document_that_has_it(spark):
    line, passage = prose(60, 12), prose(61, 50).split()
    changed = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(passage))
    # parts of the passage stand alone in the first documents and in those between the two that share it
    part = [f"{prose(400 + i, 30)} {' '.join(passage[i % 5 * 10 : i % 5 * 10 + 10])} {prose(500 + i, 30)} {line}" for i in range(30)]
    found = passages_between(spark, *part[:15], f"{prose(62, 50)} {' '.join(passage)}", *part[15:], f"{changed} {prose(63, 50)}")
    assert [(i, o) for i, _, _, o, _, _ in found] == [(31, 15)]


@pytest.mark.parametrize(("every", "recall"), [(10, 0.95), (5, 0.8)])
def test_passages_with_changed_words(spark, every, recall):
    texts = []
    for i in range(100):
        passage = [f"{w}{k % 7}" for k, w in enumerate(prose(1000 + i, 50).split())]
        changed = [f"new{k}" if k % every == every // 2 else w for k, w in enumerate(passage)]
        texts += [f"{prose(2000 + i, 40)} {' '.join(passage)} {prose(3000 + i, 40)}", f"{prose(4000 + i, 60)} {' '.join(changed)} {prose(5000 + i, 9)}"]
    found = {(i, o) for i, _, _, o, _, _ in passages_between(spark, *texts)}
    assert len(found & {(2 * i + 1, 2 * i) for i in range(100)}) >= 100 * recall


def test_chains_take_matches_in_order():
    runs = np.array([[0, 100, 20], [25, 127, 20], [50, 10, 30], [60, 160, 20]])
    assert passages.chains(runs, 30) == [(0, 80, 100, 180), (50, 80, 10, 40)]


def test_fingerprints_of_edited_texts(docs, rows, empty):
    found = {r.id: r for r in prefixes.edit_resistance(docs).collect()}
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    after = {a[0]: b[1] for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    for key, text in order[1:]:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[key][:cut]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key].same_start == len(os.path.commonprefix([text, edited]))
        assert (found[key].fingerprint == found[key].edited_fingerprint) >= (text == edited)
    assert found[1].near_edited > 0.4 > 0.2 > found[8].near_next
    assert prefixes.edit_resistance(empty).count() == 0


def test_common_extension_by_brute_force():
    work, a, b = prefixes.Prefixes(), "abcabcabd", "xabcabce"
    x, y = work.of(a), work.of(b)
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            assert work.common_extension(x, i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))


def test_languages(spark, empty):
    stems = {"p": ["schein", "ung", "keit", "ver"], "q": ["ción", "mente", "los", "que"]}
    rng = np.random.default_rng(3)
    known = [(i, " ".join(rng.choice(stems[k], 30)), k, None, None, None) for i, k in enumerate("pq" * 20)]
    odd = [(90, None, "p", None, None, None), (91, "12 !?", "p", None, None, None), (92, "mente que", None, None, None, None)]
    docs = spark.createDataFrame(known + odd, SCHEMA)
    found = {r.id: r for r in language.languages(docs, language.prototypes(docs.where("doc_id < 20"))).collect()}
    assert all(found[i].lang == k for i, _, k, *_ in known) and found[92].lang == "q"
    assert (found[90].lang, found[91].lang, found[91].score) == ("und", "und", 0.0)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.prototypes(empty) == {} and {r.lang for r in language.languages(docs, {}).collect()} == {"und"}


def test_single_letters_have_a_language(spark):
    known = spark.createDataFrame([(1, "x y z", "p"), (2, "a b \u4e2d", "q")], "doc_id long, text string, lang string")
    texts = ["x", "5 a", "\u4e2d", "7", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.lang for r in language.languages(docs, language.prototypes(known)).collect()}
    assert [found[i] for i in range(5)] == ["p", "q", "q", "und", "und"]


def test_toxicity_learns_marked_words(spark, empty, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 150)
    bad = ["vorgle", "snarkish", "plomf"]  # made up for the test
    texts = [(i, prose(i, 30) + (f" {bad[i % 3]} {prose(i + 500, 5)}" if i % 2 else ""), "x", None, None, None) for i in range(240)]
    docs = spark.createDataFrame([*texts, (900, None, None, None, None, None), (901, "", None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(900, None)], "doc_id long, toxic int")
    network = toxicity.train(docs, labels)
    found = {r.id: r.score for r in toxicity.toxicity(docs, network).collect()}
    right = np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(160, 240)])
    assert right >= 0.95 and len(found) == 242 and found[900] == found[901] < 0.5
    kept = toxicity.without_toxic(docs, network)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in found.items() if s < 0.5}
    none = toxicity.train(empty, labels)
    assert {r.score for r in toxicity.toxicity(docs, none).collect()} == {toxicity.toxicity(docs, none).first().score}


def test_toxicity_learns_from_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 20)
    docs = spark.range(10_000).selectExpr("id doc_id", "concat(translate(id, '0123456789', 'abcdefghij'), 'x word') text", "'x' lang")
    network = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) toxic"))
    known = (network.languages[:, 0] > network.languages.min()).sum()
    assert known > 7000  # a fifth of the texts is kept from learning, and some words share a bucket


def test_toxicity_learns_from_long_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 100)
    # the marked word is made up for the test
    texts = [(i, " ".join(f"{prose(10 * i + k, 300)} {'vorgle' if i % 2 else 'lami'}" for k in range(10)), "x") for i in range(160)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert min(len(t) for _, t, _ in texts) > 12_000
    network = toxicity.train(docs, docs.where("doc_id < 120").selectExpr("doc_id", "int(doc_id % 2) toxic"))
    found = {r.id: r.score for r in toxicity.toxicity(docs, network).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(120, 160)]) >= 0.95
