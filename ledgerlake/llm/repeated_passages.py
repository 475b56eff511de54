"""Passages that documents share, exactly or with small edits.

1. Seeds: of every few consecutive five-word windows the one with the smallest
   hash is a seed, so two documents that share a stretch of words share seeds.
   Windows of fifteen words give seeds of their own.
2. Seeds are sorted by hash and document; each place of a seed is matched with
   the document before it that has the same seed.  Matches grow with the number
   of seeds, never with its square, even if a third of all documents holds the
   passage.  Documents between two copies may hold short phrases of them and
   draw the short seeds away; a document that draws a long seed away shares a
   piece long enough to count.
3. The matches of a pair of documents are chained: a chain runs forward in both
   documents and pays for gaps and shifts.  Each match continues the best chain
   that ends shortly before it, found through a Fenwick tree.
4. Chains are aligned word by word and extended at both ends, across small
   edits too.  Of each chain the longest parts are kept in which at least 0.8 of the
   words agree, so unlike text between two passages takes neither away.

Neighbours in the sorted order may change within a passage, when some document
holds a part of it; so the chains of a document are joined where they touch,
whatever document they lead to, before the shortest length is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.tokenizer_files import binary_column
from ledgerlake.llm.words import WordReader, inside, shingles


@dataclass(frozen=True)
class Passages:
    """``words`` is the shortest passage, ``similarity`` the least part of aligned words that agree.

    A seed is chosen among eight windows of ``seed`` words, a long one among
    eight of ``piece`` words.  A gap between chained seeds spans up to ``gap``
    words.  Chains under ``piece`` words say nothing.
    """

    words: int = 50
    similarity: float = 0.8
    seed: int = 5
    gap: int = 40
    piece: int = 15


def seeds_of(reader: WordReader, texts: pa.Array, how: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block and length of window: hash, row and word number of each seed.

    Every eight consecutive windows within a text have their smallest among the
    seeds, so texts that share 12 words in a row share a seed, and those that
    share 22 a long one.  The last bit of a hash tells long seeds from short.
    """
    for b, long in ((b, long) for b in reader.blocks(texts) for long in (0, 1)):
        words = how.piece if long else how.seed
        h = shingles(reader.hashes(b), words)
        if len(h) < 8:
            continue
        least = np.minimum(h[:-1], h[1:])
        least = np.minimum(least[:-2], least[2:])
        least = np.minimum(least[:-4], least[4:])
        fresh = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])) & inside(b.first, words + 7))
        chosen = np.unique(np.concatenate([fresh[h[fresh + k] == least[fresh]] + k for k in range(8)]))
        text = np.searchsorted(b.first, chosen, side="right") - 1
        yield h[chosen] & ~np.uint64(1) | np.uint64(long), b.row + text, chosen - b.first[text]


class Fenwick:
    """The largest value over any range of places, counted from 1; values can be taken back."""

    NONE = (0.0, -1)

    def __init__(self, places: int):
        self.own, self.tree = [self.NONE] * (places + 1), [self.NONE] * (places + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        self.own[at] = value
        while at < len(self.tree):
            best, step = self.own[at], 1
            while step < at & -at:
                best = max(best, self.tree[at - step])
                step *= 2
            self.tree[at] = best
            at += at & -at

    def best(self, first: int, last: int) -> tuple[float, int]:
        best = self.NONE
        while last >= first:
            below = last - (last & -last)
            if below + 1 >= first:
                best, last = max(best, self.tree[last]), below
            else:
                best, last = max(best, self.own[last]), last - 1
        return best


#: Cost of a word between two stretches of a chain, in words of its score.
GAP_COST = 0.1


def chain(a: np.ndarray, b: np.ndarray, size: np.ndarray, gap: int) -> list[list[int]]:
    """Chains of matched stretches (a, b, size), each rising in both documents.

    A stretch adds its words; joining it to an earlier one costs a tenth of a
    word for each word between them in either document.  Stretches are taken in
    the order of a.  A Fenwick tree over their ends in b holds those that end at
    most ``gap`` words before the present one in a, so a far one, however good,
    never hides a near one.
    """
    n = len(a)
    to_a, to_b = a + size, b + size
    by_b, by_end = np.argsort(to_b, kind="stable"), np.argsort(to_a, kind="stable").tolist()
    place = np.empty(n, np.int64)
    place[by_b] = np.arange(1, n + 1)
    first, last = np.searchsorted(to_b[by_b], b - gap) + 1, np.searchsorted(to_b[by_b], b, side="right")
    a, b, size, to_a, to_b, place, first, last = (x.tolist() for x in (a, b, size, to_a, to_b, place, first, last))
    tree, score, back, added, gone = Fenwick(n), [0.0] * n, [-1] * n, 0, 0
    for i in sorted(range(n), key=a.__getitem__):
        while added < n and to_a[by_end[added]] <= a[i]:
            j = by_end[added]
            tree.put(place[j], (score[j] + GAP_COST * (to_a[j] + to_b[j]), j))
            added += 1
        while gone < added and to_a[by_end[gone]] < a[i] - gap:
            tree.put(place[by_end[gone]], Fenwick.NONE)
            gone += 1
        value, j = tree.best(first[i], last[i])
        more = value - GAP_COST * (a[i] + b[i])
        score[i] = size[i] + max(0.0, more) if j >= 0 else size[i]
        back[i] = j if more > 0 else -1
    out, used = [], set()
    for i in sorted(range(n), key=lambda i: -score[i]):
        path = []
        while i >= 0 and i not in used:
            used.add(i)
            path.append(i)
            i = back[i]
        if path:
            out.append(path[::-1])
    return out


def agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """Words that two short stretches have in common in the same order."""
    row = np.zeros(len(y) + 1, np.int64)
    for word in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == word)))
    return int(row[-1])


def alike(x: np.ndarray, y: np.ndarray) -> int:
    """``agreeing``, by a plain comparison where that is as good."""
    if len(x) == len(y):
        same = int((x == y).sum())
        if same >= len(x) - 2:
            return same
    return agreeing(x, y) if len(x) and len(y) else 0


def equal_runs(x: np.ndarray, y: np.ndarray, anchors: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parts of a chain's stretches in which every word agrees, and those that follow at both ends."""
    runs = []
    for i, j, size in anchors:
        edge = np.flatnonzero(np.diff(np.concatenate(([False], x[i : i + size] == y[j : j + size], [False]))))
        runs += [(i + int(k), j + int(k), int(end - k)) for k, end in zip(edge[::2], edge[1::2], strict=True)]
    for k in range(len(runs) - 1):
        (i, j, size), (p, q, n) = runs[k : k + 2]
        size += agreeing_start(x[i + size : p], y[j + size : q])
        ahead = agreeing_start(x[i + size : p][::-1], y[j + size : q][::-1])
        runs[k : k + 2] = [(i, j, size), (p - ahead, q - ahead, n + ahead)]
    if runs:
        i, j, _ = runs[0]
        ahead = [(i - p - n, j - q - n, n) for p, q, n in onward(x[:i][::-1], y[:j][::-1])]
        i, j, size = runs[-1]
        runs = ahead[::-1] + runs + [(i + size + p, j + size + q, n) for p, q, n in onward(x[i + size :], y[j + size :])]
    return runs


#: Words that an edit at the end of a passage takes up in both texts.
EDITS = sorted(((p, q) for p in range(4) for q in range(4) if p or q), key=max)


def onward(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (place in x, place in y, words) in which two texts go on to agree.

    An edit is crossed if at least as many words agree behind it as it takes up.
    """
    n = agreeing_start(x, y)
    runs, i, j = [(0, 0, n)] if n else [], n, n
    while True:
        best = (-1, 0, 0, 0)
        for p, q in EDITS:
            if i + p < len(x) and j + q < len(y) and x[i + p] == y[j + q]:
                n = agreeing_start(x[i + p :], y[j + q :])
                if n - max(p, q) > best[0]:
                    best = n - max(p, q), i + p, j + q, n
        if best[0] < 0:
            return runs
        runs.append(best[1:])
        i, j = best[1] + best[3], best[2] + best[3]


def agreeing_start(x: np.ndarray, y: np.ndarray) -> int:
    """Number of words up to the first that differs."""
    n, at, step = min(len(x), len(y)), 0, 32
    while at < n:
        other = np.flatnonzero(x[at : min(n, at + step)] != y[at : min(n, at + step)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return n


def aligned(x: np.ndarray, y: np.ndarray, anchors: list[tuple[int, int, int]], similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages along one chain: their ends in both documents and the part of their words that agrees.

    ``anchors`` are the stretches of the chain.  A passage reaches from one run
    of equal words to another; all that agree well enough and lie in no longer
    one are given.  So a chain that fails as a whole still gives its good parts.
    """
    runs = equal_runs(x, y, anchors)
    if not runs:
        return []
    i, j, size = np.array(runs).T
    to_i, to_j = i + size, j + size
    between = [alike(x[a:b], y[c:d]) for a, b, c, d in zip(to_i[:-1], i[1:], to_j[:-1], j[1:], strict=True)]
    before = np.concatenate(([0], np.cumsum(size[:-1] + np.array(between, np.int64))))
    out, reached = [], -1
    for k in range(len(runs)):
        share = (before[k:] + size[k:] - before[k]) / np.maximum(to_i[k:] - i[k], to_j[k:] - j[k])
        last = int(np.flatnonzero(share >= similarity)[-1])
        if k + last > reached:
            reached = k + last
            out.append((int(i[k]), int(to_i[reached]), int(j[k]), int(to_j[reached]), float(share[last])))
        if reached == len(runs) - 1:
            break
    return out


def by_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Joins sorted batches so that no run of equal first ``keys`` columns is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch), bool)
        for k in range(keys):
            column = batch.column(k).to_numpy()
            changed[1:] |= column[1:] != column[:-1]
            if held:
                changed[0] |= held[-1].column(k)[-1].as_py() != column[0]
        cut = np.flatnonzero(changed)
        if len(cut):
            last = int(cut[-1])
            whole = [*held, batch.slice(0, last)]
            whole = [x for x in whole if len(x)]
            if whole:
                yield pa.Table.from_batches(whole)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def matches(docs: DataFrame, how: Passages) -> DataFrame:
    """``a, b, at_a, at_b, words``: each place of a seed in document b with the same seed in the document before it.

    The seeds are sorted over all partitions, so a seed that a third of the
    documents hold fills many of them.  The first document and the last row of
    each partition are matched in a second, small step.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for h, row, at in seeds_of(reader, batch.column(1), how):
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(ids[row]), pa.array(at.astype(np.int32))], ["seed", "doc", "at"])

    def rows(a, b, at_a, at_b, seed, edge=False):
        words = np.where(seed & 1, how.piece, how.seed)
        columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(at_a, pa.int32()), pa.array(at_b, pa.int32()), pa.array(words, pa.int32()), pa.array(seed, pa.int64(), mask=np.full(len(seed), not edge))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "at_a", "at_b", "words", "seed"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for table in by_runs(batches, 2):
            columns = [c.to_numpy() for c in table.columns]
            if before is not None:
                columns = [np.concatenate((x, y)) for x, y in zip(before, columns, strict=True)]
            seed, doc, at = columns
            opens = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))))
            size = np.diff(np.append(opens, len(seed)))
            if before is None:
                # Edges have 0 for the first document's places and 1 for the last row in at_b.
                n = size[0]
                yield rows(doc[:n], [None] * n, at[:n], np.zeros(n, np.int32), seed[:n], True)
            i = np.arange(size[0], len(seed))
            j = np.repeat(opens[1:] - 1, size[1:])
            same = seed[i] == seed[j]
            i, j = i[same], j[same]
            yield rows(doc[j], doc[i], at[j], at[i], seed[i])
            before = seed[-1:], doc[-1:], at[-1:]
        if before is not None:
            yield rows(before[1], [None], before[2], [1], before[0], True)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.mapInArrow(seeds, "seed long, doc long, at int").repartitionByRange(partitions, "seed", "doc").sortWithinPartitions("seed", "doc", "at")
    found = written(placed.mapInArrow(neighbours, "a long, b long, at_a int, at_b int, words int, seed long"))
    before = Window.partitionBy("seed").orderBy("a", "at_b", "at_a").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("at_b") == 1, F.struct("a", "at_a")), ignorenulls=True).over(before)
    edges = found.where("seed is not null").withColumn("last", last).where("at_b = 0 and last.a <> a")
    return found.where("seed is null").drop("seed").union(edges.select("last.a", F.col("a").alias("b"), "last.at_a", F.col("at_a").alias("at_b"), "words"))


def chains(found: DataFrame, how: Passages) -> DataFrame:
    """``a, b, anchors``: chains of at least ``how.piece`` words; anchors are triples (place in a, place in b, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_runs(batches, 2):
            a, b, at_a, at_b, words = (c.to_numpy().astype(np.int64) for c in table.columns)
            pair = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            # Matches on one diagonal, close together, are one stretch.
            line = pair | np.concatenate(([True], np.diff(at_b - at_a) != 0))
            offset = np.cumsum(line) << 32
            ends = np.maximum.accumulate(offset + at_a + words) - offset
            cut = np.flatnonzero(line | np.concatenate(([True], at_a[1:] > ends[:-1] + 8)))
            last = np.concatenate((cut[1:], [len(a)])) - 1
            size = ends[last] - at_a[cut]
            group = np.flatnonzero(pair[cut])
            alone = np.diff(np.append(group, len(cut))) == 1
            out = [(int(cut[g]), [g]) for g in group[alone & (size[group] >= how.piece)]]
            for g, h in zip(group[~alone], np.append(group, len(cut))[1:][~alone], strict=True):
                if size[g:h].sum() >= min(how.piece, 2 * how.seed):
                    part = slice(g, h)
                    out += [(int(cut[g]), [g + i for i in path]) for path in chain(at_a[cut[part]], at_b[cut[part]], size[part], how.gap)]
            out = [(i, path) for i, path in out if at_a[cut[path[-1]]] + size[path[-1]] - at_a[cut[path[0]]] >= how.piece]
            anchors = [[x for i in path for x in (int(at_a[cut[i]]), int(at_b[cut[i]]), int(size[i]))] for _, path in out]
            first = np.array([i for i, _ in out], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(anchors, pa.list_(pa.int32()))], ["a", "b", "anchors"])

    return found.repartition("a", "b").sortWithinPartitions("a", "b", F.col("at_b") - F.col("at_a"), "at_a").mapInArrow(run, "a long, b long, anchors array<int>")


#: Size of the bitmap that keeps documents without any chain out of the joins.
BITMAP = 1 << 22


def hashed_words(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """``doc, words``: 32-bit hashes of the words of the documents that chains lead to (and a few others)."""
    bit = F.xxhash64("doc").bitwiseAND(BITMAP - 1).cast("int")
    ends = linked.select(F.explode(F.array("a", "b")).alias("doc"))
    # At most BITMAP numbers reach the driver, however many documents there are.
    held = np.zeros(BITMAP, bool)
    held[ends.select(bit.alias("bit")).distinct().toPandas()["bit"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bits = WordReader(), np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch.column(2).to_numpy()]))
            for b in reader.blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(b.row, b.texts), binary_column((reader.hashes(b) >> np.uint64(32)).astype("<u4"), b.first)], ["doc", "words"])

    return docs.select("doc", "text", bit.alias("bit")).mapInArrow(run, "doc long, words binary").dropDuplicates(["doc"])


def numbered_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` (id, text) as ``doc, text``, and ``doc, id, text_hash`` of texts that share their id with another text.

    Texts go by their id; those that share one get numbers of their own.
    """
    digest = F.xxhash64("text")
    shared = written(docs.groupBy("id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least <> most").select("id"))
    own = F.xxhash64("id", "text")
    others = written(docs.join(shared, "id", "left_semi").select(own.alias("doc"), "id", digest.alias("text_hash")).distinct())
    marked = docs.join(shared.withColumn("shared", F.lit(True)), "id", "left")
    return marked.select(F.when(F.col("shared"), own).otherwise(F.col("id")).alias("doc"), "text"), others


def repeated_passages(docs: DataFrame, how: Passages | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and repeated passage: ``id_col, text_hash, start_word, end_word, n_words, is_copy, linked_id, similarity``.

    ``is_copy`` tells passages that an earlier document (smaller id) holds from
    first occurrences, which later documents repeat; ``linked_id`` is one such
    document.  Words are what white space separates, compared in lower case.
    Rows without an id or text have no passages; equal rows count as one
    document.  Different texts under one id are documents of their own, told
    apart by ``text_hash`` (null for all others), in no set order.
    """
    how = how or Passages()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    docs, others = numbered_texts(docs)
    linked = written(chains(matches(docs, how), how))
    words = hashed_words(docs, linked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b, anchors, x, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                steps = list(zip(anchors[::3], anchors[1::3], anchors[2::3], strict=True))
                for from_a, to_a, from_b, to_b, similarity in aligned(x, y, steps, how.similarity):
                    if max(to_a - from_a, to_b - from_b) < how.piece:
                        continue
                    out += [(a, from_a, to_a, False, b, similarity), (b, from_b, to_b, True, a, similarity)]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc", "start", "end", "is_copy", "other", "similarity"])

    both = linked.join(words.select(F.col("doc").alias("a"), F.col("words").alias("x")), "a").join(words.select(F.col("doc").alias("b"), F.col("words").alias("y")), "b")
    spans = both.select("a", "b", "anchors", "x", "y").mapInArrow(run, "doc long, start int, end int, is_copy boolean, other long, similarity double")
    order = Window.partitionBy("doc", "is_copy").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    parts = opens.withColumn("part", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = parts.groupBy("doc", "is_copy", "part").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("linked_id"), F.min("similarity").alias("similarity"))
    size = F.col("end_word") - F.col("start_word")
    found = joined.where(size >= how.words).join(others, "doc", "left").join(others.select(F.col("doc").alias("linked_id"), F.col("id").alias("linked")), "linked_id", "left")
    return found.select(F.coalesce("id", "doc").alias(id_col), "text_hash", "start_word", "end_word", size.alias("n_words"), "is_copy", F.coalesce("linked", "linked_id").alias("linked_id"), "similarity")


def without_copies(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the copied passages of ``found`` cut out of the texts; documents left without a word go."""
    columns = docs.columns
    cuts = found.where("is_copy").groupBy(F.col(id_col).alias("cut_id"), "text_hash").agg(F.flatten(F.collect_list(F.array("start_word", "end_word"))).alias("cuts"))
    place = columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=False)
        for batch in batches:
            texts, cuts = batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist()
            for i, cut in enumerate(cuts):
                if cut:
                    b = reader.block(pa.array([texts[i]], pa.large_string()))
                    begin = np.append(b.start, len(b.data) - 1)
                    keep = np.ones(len(b.data), bool)
                    keep[-1] = False
                    for start, end in zip(cut[::2], cut[1::2], strict=True):
                        keep[begin[min(start, len(begin) - 1)] : begin[min(end, len(begin) - 1)]] = False
                    texts[i] = b.data[keep].tobytes().decode()
            out = batch.select(range(len(columns))).set_column(place, text_col, pa.array(texts, pa.string()))
            yield out.filter(pa.array([not cut or bool(text.strip(" \t\n\v\f\r")) for text, cut in zip(texts, cuts, strict=True)], pa.bool_()))

    # Joined by position, so columns of any name pass.
    same = (docs[id_col] == cuts.cut_id) & (cuts.text_hash.isNull() | (cuts.text_hash == F.xxhash64(docs[text_col])))
    joined = docs.join(cuts, same, "left").select(*(docs[c] for c in columns), cuts.cuts.alias("cuts to make"))
    return joined.mapInArrow(run, docs.schema)
