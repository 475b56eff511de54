"""Near-duplicate documents by SimHash, searched with Golay-code keys.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles.  Documents whose fingerprints differ in at most three bits are
linked, directly or through others.

The search cuts the 64 bits in thirds.  Three differing bits leave two cases:

* one third is equal, and of the other two one differs in at most one bit;
* each third differs in exactly one bit, so that one half of the second third
  and one half of the last third are equal.

The third that may differ in one bit is decoded with the binary Golay code
[23, 12, 7].  Every 23-bit word lies within 3 bits of exactly one codeword; a
word that is 3 bits away also gets the codewords 4 bits away (at most five).
Two words that differ in one bit then always share a codeword.  Equal bits and
the codeword's index form a key of 32 to 34 bits: fingerprints that share a key
are compared, and nothing else is, so unrelated fingerprints rarely meet even
among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import WordReader

#: First bit and number of bits of each third of a fingerprint.
THIRDS = ((0, 22), (22, 21), (43, 21))
#: Constants of the XXH64 hash function.
XXH64_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)


def xxh64(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of the slices data[start:start + length], for all slices at once."""
    u = np.uint64
    p1, p2, p3, p4, p5 = map(u, XXH64_PRIMES)
    data = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    four = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))

    def turned(x, bits):
        return (x << u(bits)) | (x >> u(64 - bits))

    def lane(acc, value):
        return turned(acc + value * p2, 31) * p1

    at, rest = start.astype(np.int64), length.astype(np.int64)
    h = np.full(len(at), (seed + XXH64_PRIMES[4]) % (1 << 64), u)
    long = np.flatnonzero(rest >= 32)
    if len(long):
        first = [(seed + XXH64_PRIMES[0] + XXH64_PRIMES[1]), seed + XXH64_PRIMES[1], seed, seed - XXH64_PRIMES[0]]
        acc = [np.full(len(long), x % (1 << 64), u) for x in first]
        going = np.arange(len(long))
        while len(going):
            rows = long[going]
            for k in range(4):
                acc[k][going] = lane(acc[k][going], eight[at[rows] + 8 * k])
            at[rows] += 32
            rest[rows] -= 32
            going = going[rest[rows] >= 32]
        total = turned(acc[0], 1) + turned(acc[1], 7) + turned(acc[2], 12) + turned(acc[3], 18)
        for a in acc:
            total = (total ^ lane(np.zeros_like(a), a)) * p1 + p4
        h[long] = total
    h += length.astype(u)
    while len(rows := np.flatnonzero(rest >= 8)):
        h[rows] = turned(h[rows] ^ lane(np.zeros(len(rows), u), eight[at[rows]]), 27) * p1 + p4
        at[rows] += 8
        rest[rows] -= 8
    rows = np.flatnonzero(rest >= 4)
    h[rows] = turned(h[rows] ^ (four[at[rows]].astype(u) * p1), 23) * p2 + p3
    at[rows] += 4
    rest[rows] -= 4
    while len(rows := np.flatnonzero(rest > 0)):
        h[rows] = turned(h[rows] ^ (data[at[rows]].astype(u) * p5), 11) * p1
        at[rows] += 1
        rest[rows] -= 1
    h ^= h >> u(33)
    h *= p2
    h ^= h >> u(29)
    h *= p3
    h ^= h >> u(32)
    return h


def majority_bits(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group first[g]:first[g + 1] of hashes, the bits set in over half of them (0 for an empty group).

    Bits are counted in the eight byte lanes of 64-bit sums, over runs of at
    most 255 hashes so that no lane overflows.
    """
    size = np.diff(first)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    runs = -(-size[full] // 255)
    of_run = np.repeat(np.arange(len(full)), runs)
    run_of = np.concatenate(([0], np.cumsum(runs)[:-1]))
    cut = first[:-1][full][of_run] + 255 * (np.arange(len(of_run)) - run_of[of_run])
    for k in range(8):
        lanes = np.add.reduceat((h >> np.uint64(k)) & np.uint64(0x0101010101010101), cut)
        count = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), run_of, axis=0)
        more = (2 * count > size[full][:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= more[:, byte] << np.uint64(8 * byte + k)
    return out


def fingerprints_of(reader: WordReader, texts: pa.Array, words: int) -> np.ndarray:
    """Fingerprint of each text over shingles of ``words`` words."""
    out = []
    for b in reader.blocks(texts):
        size = np.diff(b.first)
        length = b.end - b.start
        data = b.data.copy()
        data[reader.separates[data]] = 32
        blank = data == 32
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        data = data[keep]
        start = np.concatenate(([0], np.cumsum(length + 1)))[:-1]
        count = np.where(size >= words, size - words + 1, np.minimum(size, 1))
        group = np.concatenate(([0], np.cumsum(count)))
        head = np.arange(group[-1]) + np.repeat(b.first[:-1] - group[:-1], count)
        tail = head + np.repeat(np.minimum(size, words), count) - 1
        h = xxh64(data, start[head], start[tail] + length[tail] - start[head])
        out.append(majority_bits(h, group))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_key, fp``: the fingerprint of each row's text as a signed 64-bit number; text_key tells rows with one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            fp = fingerprints_of(reader, batch.column(2), words)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fp.view(np.int64))], ["id", "text_key", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(run, f"id {kind}, text_key long, fp long").withColumnRenamed("id", id_col)


class GolayCode:
    """Codewords near a 23-bit word, found by its syndrome."""

    def __init__(self):
        #: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
        generator = 0b101011100011
        rest = np.arange(1 << 12, dtype=np.int64) << 11
        for bit in range(22, 10, -1):
            rest = np.where((rest >> bit) & 1, rest ^ (generator << (bit - 11)), rest)
        self.parity = rest
        errors = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
        errors = np.array(errors, np.int64)
        weight = np.bitwise_count(errors)
        syndrome = self.syndrome(errors)
        nearest = np.full(2048, 9)
        np.minimum.at(nearest, syndrome, weight)
        errors = errors[keep := (weight == nearest[syndrome]) | ((weight == 4) & (nearest[syndrome] == 3))]
        order = np.argsort(syndrome[keep], kind="stable")
        self.errors = errors[order]
        self.count = np.bincount(syndrome[keep], minlength=2048)
        self.begin = np.cumsum(self.count) - self.count

    def syndrome(self, word: np.ndarray) -> np.ndarray:
        return self.parity[word >> 11] ^ (word & 2047)

    def near(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``word`` and, beside each, the 12-bit index of a codeword near it."""
        s = self.syndrome(word)
        row = np.repeat(np.arange(len(word)), self.count[s])
        step = np.arange(len(row)) - np.repeat(np.cumsum(self.count[s]) - self.count[s], self.count[s])
        return row, (word[row] ^ self.errors[self.begin[s[row]] + step]) >> 11


def search_keys(code: GolayCode, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``fp`` and the keys under which each is looked up."""
    part = [((fp >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in THIRDS]
    rows, keys = [], []
    for j in range(3):
        row, index = code.near(part[j])
        equal = [part[i][row] for i in range(3) if i != j]
        if j == 0:
            equal += [(a << 11 | b) | (half << 22) for half, (a, b) in enumerate((a, b) for a in (part[1][row] & 1023, part[1][row] >> 10) for b in (part[2][row] & 1023, part[2][row] >> 10))]
        for kind, bits in enumerate(equal):
            rows.append(row)
            keys.append(((j * 8 + kind) << 48) | (bits << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def links_in_runs(key: np.ndarray, fp: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of each run of equal keys that belong together.

    Short runs compare all their pairs.  In a long run each fingerprint takes
    its neighbours out of those not reached yet, so a dense group of near
    copies costs little more than its size and gives one link per member.
    """
    cut = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    size = np.diff(cut)
    a, b = [], []
    short = np.repeat(size <= 16, size)
    for step in range(1, min(16, int(size.max(initial=1)))):
        near = np.flatnonzero((key[step:] == key[:-step]) & short[step:])
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= bits]
        a.append(fp[near])
        b.append(fp[near + step])
    for i in np.flatnonzero(size > 16):
        rest = fp[cut[i] : cut[i + 1]]
        queue: list[np.uint64] = []
        while len(rest):
            x = queue.pop() if queue else rest[0]
            near = np.bitwise_count(rest ^ x) <= bits
            found = rest[near]
            rest = rest[~near]
            found = found[found != x]
            a.append(np.full(len(found), x))
            b.append(found)
            queue.extend(found)
    return np.concatenate(a or [fp[:0]]), np.concatenate(b or [fp[:0]])


def link_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """``a, b``: links between the distinct fingerprints in column ``fp`` that connect all within ``bits`` bits (3 at most)."""
    if not 0 <= bits <= 3:
        raise ValueError("the keys cover up to 3 differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            fp = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(fp), 4096):
                row, key = search_keys(code, fp[i : i + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp[i : i + 4096][row].view(np.int64))], ["key", "fp"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def out(key, fp):
            a, b = links_in_runs(key, fp, bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            k, f = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(k):
                continue
            last = int(np.searchsorted(k, k[-1]))
            if last:
                parts.append((k[:last], f[:last]))
                yield out(*map(np.concatenate, zip(*parts, strict=True)))
                parts = []
            elif parts and parts[-1][0][-1] != k[-1]:
                yield out(*map(np.concatenate, zip(*parts, strict=True)))
                parts = []
            parts.append((k[last:], f[last:]))
        if parts:
            yield out(*map(np.concatenate, zip(*parts, strict=True)))

    keys = prints.select("fp").distinct().mapInArrow(keyed, "key long, fp long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits), ``component_id``, ``component_fp``, ``text_key``.

    ``component_id`` is the smallest id among all documents reachable over
    fingerprints at most ``bits`` apart; ``component_fp`` names the component
    itself.  Empty and null texts have fingerprint zero and are linked like any
    other.  Rows without an id take part in links but never name a component
    (null if no member has an id).  Repeated rows give repeated rows.
    """
    prints = written(fingerprints(docs, words, id_col, text_col))
    by_fp = written(prints.groupBy("fp").agg(F.min(id_col).alias("least")))
    roots = components(link_fingerprints(by_fp, bits))
    rooted = by_fp.join(roots, by_fp.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("component_fp"))
    least = rooted.groupBy("component_fp").agg(F.min("least").alias("component_id"))
    named = rooted.select("fp", "component_fp").join(least, "component_fp")
    return prints.join(named, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component_fp", "text_key")


def one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of ``near_duplicates`` keeps one, that with the smallest id."""
    first = groups.groupBy("component_fp").agg(F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("kept_id"), "text_key")).alias("first")).select("first.kept_id", "first.text_key")
    keyed = docs.select(*(F.col(c) for c in docs.columns), F.xxhash64(text_col).alias("key of the text"))
    same = keyed[id_col].eqNullSafe(first.kept_id) & (keyed["key of the text"] == first.text_key)
    return keyed.join(first, same, "left_semi").dropDuplicates([id_col, "key of the text"]).select(*docs.columns)
