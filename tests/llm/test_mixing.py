import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.mixing import document_sizes, take, water_filled


def filled(sources, total, epochs):
    """Clamps the fullest source first, one at a time."""
    target, free = {}, dict(sources)
    while free:
        level = (total - sum(target.values())) / sum(w for w, _ in free.values())
        over = [s for s, (w, size) in free.items() if w * level > epochs * size]
        if not over:
            return target | {s: w * level for s, (w, _) in free.items()}
        s = min(over, key=lambda s: free[s][1] / free[s][0])
        target[s] = epochs * free.pop(s)[1]
    return target


@pytest.mark.parametrize("total", [0, 40, 900, 1500, 1e6])
def test_targets_equal_clamping_one_by_one(spark, total):
    rng = random.Random(total)
    sources = {f"s{i}": (rng.choice([5, 2, 1]), rng.choice([0, 1, 10, 100, 400])) for i in range(12)}
    table = spark.createDataFrame([(s, w, n) for s, (w, n) in sources.items()], "source string, weight int, source_size long")
    got = {r.source: r.target for r in water_filled(table, total, 2).collect()}
    assert got == pytest.approx(filled(sources, total, 2))


def test_documents_fill_their_sources_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.choice([0, 1, 30, 2000 if i % 50 == 0 else 5])), rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    rows += [(None, None, "a"), (None, "x y", "a"), (5, "x y z", "c"), (5, "x y z", "c"), (6, "", "empty")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    sizes = document_sizes(docs)
    assert sizes.agg(F.sum("size")).first()[0] == sum(len((t or "").split()) for _, t, _ in rows)
    factor = {"a": 1.37, "b": 0.25, None: 2.0, "c": 0.5, "empty": 2.0}
    targets = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    targets = spark.createDataFrame([(r.source, r.source_size, factor[r.source] * r.source_size) for r in targets], "source string, source_size long, target double")
    got = take(sizes, targets).collect()
    assert len(got) == len(rows)
    for s in factor:
        mine = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5
        assert all(r.taken <= 2 * r.size for r in mine)
        parts = [r for r in mine if r.size and r.taken % r.size]
        assert len(parts) <= 1
    assert sorted(map(str, take(document_sizes(docs.repartition(7)), targets).collect())) == sorted(map(str, got))


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    targets = water_filled(spark.createDataFrame([], "source string, weight int, source_size long"), 0, 2)
    assert take(document_sizes(docs), targets).count() == 0
