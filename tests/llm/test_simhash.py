import random

import numpy as np
import pytest
import xxhash

from ledgerlake.llm.simhash import GolayCode, link_fingerprints, near_duplicates, one_of_each, search_keys, xxh64


def brute_fingerprint(text, n=3):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))] if w else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_components(ids, prints, bits=3):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                root[find(i)] = find(j)
    members = {}
    for i in range(len(ids)):
        members.setdefault(find(i), []).append(ids[i])
    return [min((x for x in members[find(i)] if x is not None), default=None) for i in range(len(ids))]


def test_xxh64_equals_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    start, length = rng.integers(0, 4000, 400), rng.integers(0, 150, 400)
    want = [xxhash.xxh64_intdigest(data[s : s + n].tobytes(), 42) for s, n in zip(start, length)]
    assert xxh64(data, start, length).tolist() == want


def test_fingerprints_within_three_bits_always_share_a_key():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    code = GolayCode()
    keys = [set(zip(*(x.tolist() for x in search_keys(code, side)))) for side in (a, b)]
    shared = {row for row, _ in keys[0] & keys[1]}
    assert shared == set(range(len(a)))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One two", "one TWO", "é", "x " * 3000]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 60, 300]))]
        for _ in range(8):
            near = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(near))
    ids = list(range(5, 5 + len(texts)))
    rng.shuffle(ids)
    ids[7] = None
    ids[9] = ids[8]
    prints = [brute_fingerprint(t) for t in texts]
    want = sorted(zip(ids, (f"{p:016x}" for p in prints), brute_components(ids, prints)), key=str)
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, fp int").repartition(5)
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == want


def test_a_dense_group_is_linked_without_all_pairs(spark):
    rng = np.random.default_rng(4)
    prints = np.unique(np.uint64(0x123456789ABCDEF0) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)))
    df = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fp long")
    links = link_fingerprints(df).count()
    assert len(prints) - 1 <= links < 60 * len(prints)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_table(spark, kind):
    assert near_duplicates(spark.createDataFrame([], f"doc_id {kind}, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(3, long, "a"), (1, long.upper(), "b"), (1, "other text entirely", "c"), (2, long, "d"), (2, long, "d"), (None, "no id here", "e"), (None, "no id here", "e"), (9, None, "f"), (8, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_fp string")
    kept = one_of_each(docs, near_duplicates(docs)).collect()
    assert sorted(r.component_fp for r in kept) == ["b", "c", "e", "g"]
