"""Embeddings and quoted messages, on rows made up for the tests."""

import random

import numpy as np

from viewpulse.llm import embeddings, quotes


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.12 * (i % 4)).tolist() for i in range(240)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, key int")
    unit = np.array(vectors[:241])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.id: r for r in embeddings.near_vectors(frame).collect()}
    assert len(found) == len(vectors) and all(found[i].n_links == 0 and found[i].component == i for i in range(241, 246))
    assert sum(found[i].n_links for i in range(241)) >= 0.9 * (near.sum() - 241)
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(241))
    assert found[0].component == found[240].component == 0
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_forest_joins_all():
    near = np.zeros((6, 6), bool)
    for a, b in ((0, 3), (3, 5), (1, 2)):
        near[a, b] = near[b, a] = True
    left, right = embeddings.forest(near)
    assert {frozenset(x) for x in zip(left.tolist(), right.tolist(), strict=True)} == {frozenset(x) for x in ((0, 3), (3, 5), (1, 2))}


def test_conversations_from_quotes(spark):
    messages = [
        (1, "Shall we meet?"),
        (2, "On Monday, A wrote:\n> shall  we meet?\n\nYes.\nWhere?"),
        (3, "> > Shall we meet?\n> Yes.\n> Where?\nHere."),
        (4, ">Where?\nThere, rather."),
        (5, "Yes.\nWhere?"),
        (6, "> never said\nHm."),
        (7, None), (None, "> Shall we meet?\nNo."),
    ]
    frame = spark.createDataFrame(messages, "message_id long, text string")
    found = {r.id: r for r in quotes.conversations(frame).collect()}
    assert {i: (r.conversation, r.place, r.parent) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None),
        None: (None, None, None),
    }
    assert [found[i].text for i in (2, 3, 4, 7)] == ["Yes.\nWhere?", "Here.", "There, rather.", ""]
    assert quotes.conversations(frame.limit(0)).count() == 0


def test_nearest_known_ancestor_and_parts_of_messages(spark):
    # messages made up for the test; the second of the first thread is missing
    messages = [
        (1, "Who brings the tent?"),
        (3, "> > Who brings the tent?\n> I lost that mail.\nI do."),
        (4, "> > > Who brings the tent?\n> > I lost that mail.\n> \nFine."),
        (5, "First point.\nSecond point.\nThird point.\nFourth point.\nFifth point."),
        (6, "> Second point.\n> Third point.\nAgreed."),
        (7, "> Second point.\n> Third point.\n> Fourth point.\nNo."),
        (8, "> First point.\n> Nobody said this.\n> Nor this.\nWhat?"),
    ]
    frame = spark.createDataFrame(messages, "message_id long, text string")
    found = {r.id: r.parent for r in quotes.conversations(frame).collect()}
    assert found == {1: None, 3: 1, 4: 1, 5: None, 6: 5, 7: 5, 8: None}


def test_equal_messages_lead_to_the_latest_before_the_reply(spark):
    messages = [(1, "Hi"), (2, "> Hi\nHello"), (10, "Hi"), (11, "> Hi\nHello"), (12, "> > Hi\n> Hello\nHow are you?"), (20, "Hi")]
    frame = spark.createDataFrame(messages, "message_id long, text string")
    found = {r.id: (r.conversation, r.parent) for r in quotes.conversations(frame).collect()}
    assert found == {1: (1, None), 2: (1, 1), 10: (10, None), 11: (10, 10), 12: (10, 11), 20: (20, None)}


def test_replies_against_a_search_of_all_earlier_messages(spark):
    # made-up messages of few different texts, so that most are said many times, one of them by a third of all
    rng = random.Random(4)
    said, parents = {}, {}
    for i in range(0, 3000, 3):
        text = "Hi" if rng.random() < 0.33 else f"word {rng.randrange(40)}"
        quoted = said[rng.choice(sorted(said)[-30:])][0] if said and rng.random() < 0.7 else None
        said[i] = (text, quoted)
    for i, (_, quoted) in said.items():
        earlier = [j for j in said if j < i and said[j][0] == quoted]
        plain = [j for j in earlier if said[j][1] is None]
        parents[i] = max(plain or earlier, default=None)
    frame = spark.createDataFrame([(i, t if q is None else f"> {q}\n{t}") for i, (t, q) in said.items()], "message_id long, text string")
    assert {r.id: r.parent for r in quotes.conversations(frame).collect()} == parents
