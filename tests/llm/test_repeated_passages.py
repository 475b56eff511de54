import random

import numpy as np

from ledgerlake.llm.repeated_passages import Passages, chain, repeated_passages, without_copies

SCHEMA = "doc_id long, text string, cuts string, is_copy int"


def made_up(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_chains_run_forward_in_both_texts():
    rng = random.Random(1)
    for _ in range(50):
        n = rng.randrange(1, 12)
        a, b, size = (np.array([rng.randrange(60) for _ in range(n)]), np.array([rng.randrange(60) for _ in range(n)]), np.array([rng.randrange(5, 9) for _ in range(n)]))
        paths = chain(a, b, size, 40)
        assert sorted(i for p in paths for i in p) == list(range(n))
        for p in paths:
            assert all(a[i] + size[i] <= a[j] and b[i] + size[i] <= b[j] for i, j in zip(p, p[1:]))
    straight = chain(np.array([0, 10, 20, 12]), np.array([100, 110, 121, 30]), np.full(4, 8), 40)
    assert [0, 1, 2] in straight


def test_chains_score_as_well_as_any():
    """The best chain equals the best of all orders, found by trying every predecessor."""
    rng = random.Random(9)
    for _ in range(300):
        n, gap = rng.randrange(1, 14), rng.choice([5, 40])
        a, b = ([rng.randrange(80) for _ in range(n)] for _ in range(2))
        size = [rng.randrange(5, 9) for _ in range(n)]
        cost = lambda i, j: 0.1 * (a[j] - a[i] - size[i] + b[j] - b[i] - size[i])
        near = lambda i, j: 0 <= a[j] - a[i] - size[i] <= gap and 0 <= b[j] - b[i] - size[i] <= gap
        score = {}
        for j in sorted(range(n), key=lambda j: a[j]):
            score[j] = size[j] + max([0, *(score[i] - cost(i, j) for i in score if near(i, j))])
        path = chain(np.array(a), np.array(b), np.array(size), gap)[0]
        assert all(near(i, j) for i, j in zip(path, path[1:]))
        assert abs(sum(size[i] for i in path) - sum(cost(i, j) for i, j in zip(path, path[1:])) - max(score.values())) < 1e-9


def test_different_texts_under_one_id_are_apart(spark):
    rng = random.Random(10)
    passage, other = made_up(rng, 80), made_up(rng, 120)
    rows = [(1, " ".join(passage)), (2, " ".join(passage + ["end"])), (2, " ".join(other)), (3, " ".join(made_up(rng, 90)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.linked_id) for r in found.collect()} == {(1, 2), (2, 1)}
    left = sorted(r.text for r in without_copies(docs, found).collect())
    assert rows[2][1] in left and rows[3][1] in left and sum(map(len, map(str.split, left))) in (80 + 1 + 120 + 90, 81 + 120 + 90)


def test_passages_are_found_with_their_ends_and_cut(spark):
    rng = random.Random(2)
    passage, short = made_up(rng, 70), made_up(rng, 30)
    edited = list(passage)
    edited[20], edited[45] = "other", "more words"
    rows, want = [], {}
    for i in range(60):
        before, after = made_up(rng, rng.randrange(1, 200)), made_up(rng, rng.randrange(1, 200))
        middle = [passage, edited, short, []][i % 4]
        rows.append((i, " ".join(before + middle + after), "x", 1))
        if i % 4 < 2:
            want[i] = len(before)
    rows += [(100, None, "x", 1), (101, "", "x", 1), (None, " ".join(passage), "x", 1), (102, "y " * 3000, "x", 1), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = repeated_passages(docs)
    got = found.collect()
    assert {r.doc_id for r in got} == set(want)
    for r in got:
        assert abs(r.start_word - want[r.doc_id]) <= 1 and r.n_words in range(68, 74) and r.similarity > 0.9
    assert {r.doc_id for r in got if r.is_copy} == set(want) - {0}
    left = {r.doc_id: r.text for r in without_copies(docs, found).collect()}
    assert left[0] == rows[0][1] and left[2] == rows[2][1] and left[100] is None
    assert len(left[4].split()) == len(rows[4][1].split()) - 70
    assert " ".join(passage[:5]) not in left[4]


def test_a_partial_copy_between_does_not_hide_a_passage(spark):
    rng = random.Random(3)
    passage = made_up(rng, 60)
    parts = {1: passage, 2: passage[:30], 3: passage, 4: passage[30:], 5: passage}
    docs = spark.createDataFrame([(i, " ".join(made_up(rng, 40) + p + made_up(rng, 40))) for i, p in parts.items()], "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages(docs).collect()} == {1, 3, 5}


def spans(spark, *texts):
    """(document, start, end, is copy) of all passages in texts numbered from 0."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {(r.doc_id, r.start_word, r.end_word, r.is_copy) for r in repeated_passages(docs).collect()}


def test_unlike_text_between_two_passages_hides_neither(spark):
    rng = random.Random(4)
    header, footer = made_up(rng, 55), made_up(rng, 25)
    assert spans(spark, header + made_up(rng, 24) + footer, header + made_up(rng, 24) + footer) == {(0, 0, 55, False), (1, 0, 55, True)}


def test_edits_near_the_ends_do_not_shorten_a_passage(spark):
    rng = random.Random(5)
    passage = made_up(rng, 52)
    edited = passage[:3] + ["other"] + passage[4:]
    assert spans(spark, passage + made_up(rng, 60), edited + made_up(rng, 60)) == {(0, 0, 52, False), (1, 0, 52, True)}
    edited = passage[:47] + ["one", "more"] + passage[47:]
    assert spans(spark, made_up(rng, 60) + passage, made_up(rng, 60) + edited) == {(0, 60, 112, False), (1, 60, 114, True)}


def test_a_long_passage_far_away_does_not_part_a_near_one(spark):
    rng = random.Random(6)
    long, passage = made_up(rng, 300), made_up(rng, 80)
    edited = passage[:40] + ["inserted"] + passage[40:]
    far = (np.array([0, 400, 440]), np.array([0, 400, 441]), np.array([300, 40, 40]))
    assert sorted(chain(*far, 40)) == [[0], [1, 2]]
    assert spans(spark, long + made_up(rng, 100) + passage, long + made_up(rng, 100) + edited) == {(0, 0, 300, False), (0, 400, 480, False), (1, 0, 300, True), (1, 400, 481, True)}


def test_short_phrases_between_two_copies_do_not_hide_them(spark):
    rng = random.Random(7)
    passage = made_up(rng, 60)
    phrases = [made_up(rng, 30) + passage[k : k + 12] + made_up(rng, 30) for k in range(0, 49, 3)]
    last = len(phrases) + 1
    assert spans(spark, passage + made_up(rng, 30), *phrases, passage + made_up(rng, 30)) == {(0, 0, 60, False), (last, 0, 60, True)}


def test_every_copy_within_a_document_is_found(spark):
    rng = random.Random(8)
    passage = made_up(rng, 60)
    twice = passage + made_up(rng, 100) + passage
    assert spans(spark, passage, twice, made_up(rng, 90)) == {(0, 0, 60, False), (1, 0, 60, True), (1, 160, 220, True)}


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs, Passages(words=20)).count() == 0
    assert without_copies(docs, repeated_passages(docs)).count() == 0
