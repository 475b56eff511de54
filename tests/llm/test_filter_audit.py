import random
import re
from itertools import permutations

from ledgerlake.llm.filter_audit import audit, interactions

LONG = " ".join(f"w{i}" for i in range(210))


def failing(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        bad = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and i > first[t]}
        yield i, source or "", {k for k, v in bad.items() if v}


def expected(rows, labels):
    good, toxic = ({i for i, *v in labels if v[k] == 1 and i is not None} for k in (0, 1))
    fails = list(failing(rows))
    out = {}
    for part in {p for _, p, _ in fails}:
        mine = [(i, f) for i, p, f in fails if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in x for _, x in mine) - len(gone), sum(x == {f} for _, x in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_counts_equal_applying_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", LONG, LONG + " #", LONG + " É", "A " + LONG, "same " * 300, "SAME " * 300, LONG.upper(), "short"]
    rows = [(i if i % 11 else None, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(120)]
    rows += [(7, LONG, "web"), (7, LONG, "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, source string, part string, fails int")
    got = audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected(rows, labels)
    assert len(got) == 3 * 600


def test_an_empty_table_has_no_rows(spark):
    assert interactions(spark.createDataFrame([], "part string, fails int, good boolean, toxic boolean")).count() == 0
