"""Aligns the tokens of two tokenizers and counts which of them end together.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the two are linked; the tokens between two such places form a group.

Links are kept in an inverted index: for every pair of ids, bitmaps of the
documents that link it, compressed to their non-zero bytes.  Plane k holds the
documents whose number of links of the pair has bit k set.  The planes together,
OR-merged, give the pair's documents; their bit counts, each times 2**k, its
links.  Read backwards as postings, they return each pair's count to its
documents.  One row of the index covers up to ``DOCUMENTS`` documents.

Of two linked tokens one is the end of the other, so the number of different
pairs is bounded by the bytes of both vocabularies, whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.token_store import ChunkEncoder
from ledgerlake.llm.words import WordReader, after_solid, gathered

#: Bounds of one row of the index; a longer document has a row of its own.
DOCUMENTS, LINKS = 1 << 16, 1 << 21
SPACE = "▁"
#: Set bits of every byte.
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.int64)


def joined(parts: pa.Array, ends: np.ndarray, by: str) -> pa.Array:
    """The strings parts[ends[i - 1]:ends[i]], joined, for each i."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int64()), parts)
    return pc.binary_join(lists, pa.scalar(by, parts.type))


class Stretches:
    """What is known of each distinct stretch of text: token numbers, linked pairs, and its groups as text."""

    def __init__(self) -> None:
        self.counts = np.zeros((0, 4), np.int64)  # ids of either tokenizer, links, whether the bytes are whole
        self.pairs = np.zeros(0, np.int64)
        self.groups = pa.array([], pa.large_string())

    def add(self, counts: np.ndarray, pairs: np.ndarray, groups: pa.Array) -> None:
        self.counts = np.concatenate((self.counts, counts))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.groups = pa.concat_arrays([self.groups, groups])


class Aligner:
    """Encodes texts with both tokenizers, each distinct stretch once; one aligner serves one task.

    Texts are cut before a space that follows a solid character.  No token of
    either kind reaches over such a place: byte-level split patterns end there,
    and no piece has a space after another character.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.reader = WordReader(lower=False)
        self.left = ChunkEncoder(byte_tokenizer)
        self.left.tokenizer.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=piece_model)
        n = self.right.get_piece_size()
        pieces = [self.right.id_to_piece(i) for i in range(n)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this piece model has tokens with a space after another character")
        self.spelled = pa.array([bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)], pa.large_binary())
        self.ahead = len(self.right.encode("x"))
        self.right_bytes = pc.binary_length(self.spelled).to_numpy().astype(np.int64)
        self.names = pa.array([str(i) for i in range(max(n, len(self.left.bytes)))], pa.large_string())
        self.forget()

    def forget(self) -> None:
        self.known, self.slot, self.found = np.zeros(0, np.uint64), np.zeros(0, np.int64), Stretches()

    def learn(self, text: np.ndarray, size: np.ndarray) -> None:
        """Adds stretches; together they must be cut as each of them alone is."""
        a, count_a = self.left.encode(text, size)
        # A word in front: the model puts no space before an empty text.
        b = np.array(self.right.encode("x" + text.tobytes().decode())[self.ahead :], np.int64)
        if pc.binary_join(pa.LargeListArray.from_arrays([0, len(b)], self.spelled.take(pa.array(b))), pa.scalar(b"", pa.large_binary()))[0].as_py() != text.tobytes():
            if len(size) > 1:
                for end, n in zip(np.cumsum(size).tolist(), size.tolist(), strict=True):
                    self.learn(text[end - n : end], np.array([n]))
            else:
                self.found.add(np.array([[len(a), len(b), 0, 0]]), np.zeros(0, np.int64), pa.array([""], pa.large_string()))
            return
        ends = np.cumsum(size)
        end_a, end_b = np.cumsum(self.left.bytes[a]), np.cumsum(self.right_bytes[b])
        both, in_a, in_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        sides = [joined(self.names.take(pa.array(ids.astype(np.int64))), last + 1, ",") for ids, last in ((a, in_a), (b, in_b))]
        last = np.searchsorted(both, ends) + 1
        groups = joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), last, ";")
        links = np.diff(last, prepend=0)
        count_b = np.diff(np.searchsorted(end_b, ends) + 1, prepend=0)
        self.found.add(np.stack((count_a, count_b, links, np.ones_like(links)), axis=1), a[in_a].astype(np.int64) * len(self.right_bytes) + b[in_b], groups)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str], np.ndarray]]:
        """Per block of texts: its first row; ids of either tokenizer and links of each text; digests of the groups; all linked pairs."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        for b in self.reader.blocks(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))):
            solid = after_solid(b.data)
            cut = (b.data == 32) & solid
            cut[b.offsets[:-1]] = True
            start = np.flatnonzero(cut)
            first = np.searchsorted(start, b.offsets)
            end = np.append(start[1:], len(b.data))
            end[first[1:] - 1] -= 1  # the closing line feed is not the text's
            word, at, of = np.unique(self.reader.hashes_of(b.data, start, end), return_index=True, return_inverse=True)
            if len(self.known) > 1 << 19:
                self.forget()
            new = ~np.isin(word, self.known, assume_unique=True)
            if new.any():
                begin, size = start[at[new]], (end - start)[at[new]]
                free = solid[begin + size]
                slots = len(self.found.counts) + np.concatenate((np.flatnonzero(free), np.flatnonzero(~free))).argsort()
                text, size_free, begin_free = gathered(b.data, begin[free], size[free]), size[free], begin[free]
                edge = np.concatenate(([0], np.cumsum(size_free)))
                for i in range(0, len(begin_free), 2048):
                    j = min(i + 2048, len(begin_free))
                    self.learn(text[edge[i] : edge[j]], size_free[i:j])
                for i, n in zip(begin[~free].tolist(), size[~free].tolist(), strict=True):
                    self.learn(b.data[i : i + n], np.array([n]))
                order = np.argsort(known := np.concatenate((self.known, word[new])))
                self.known, self.slot = known[order], np.concatenate((self.slot, slots))[order]
                self.begin = np.cumsum(self.found.counts[:, 2]) - self.found.counts[:, 2]
            slot = self.slot[np.searchsorted(self.known, word)][of]
            counts = np.add.reduceat(self.found.counts[slot], first[:-1])
            whole = (counts[:, 3] == np.diff(first)) & ~empty[b.row : b.row + b.texts]
            counts[~whole] = 0
            groups = joined(self.found.groups.take(pa.array(slot)), first[1:], ";")
            digests = [hashlib.sha256(g.as_buffer()).hexdigest() if w else "" for g, w in zip(groups, whole.tolist(), strict=True)]
            slot = slot[np.repeat(whole, np.diff(first))]
            yield b.row, counts[:, :3], digests, gathered(self.found.pairs, self.begin[slot], self.found.counts[slot, 2])


DOCS = "struct<id: {}, n_a: long, n_b: long, n_links: long, groups: string>"
PLANES = "array<struct<ends: binary, places: binary, bits: binary>>"


def bitmaps(pairs: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, list[dict[str, bytes]]]:
    """The distinct pairs, and per plane the end of each pair's bytes, the bytes' places, and the bytes."""
    key, times = np.unique(pairs * DOCUMENTS + doc, return_counts=True)
    pair, at = np.unique(key // DOCUMENTS, return_inverse=True)
    planes = []
    for k in range(int(times.max(initial=1)).bit_length()):
        of, place = at[times >> k & 1 > 0], key[times >> k & 1 > 0] % DOCUMENTS
        byte = of * (DOCUMENTS // 8) + place // 8
        fresh = np.flatnonzero(np.diff(byte, prepend=-1))
        bits = np.bitwise_or.reduceat(np.left_shift(1, place % 8).astype(np.uint8), fresh) if len(fresh) else np.zeros(0, np.uint8)
        ends = np.searchsorted(of[fresh], np.arange(len(pair)), side="right")
        planes.append({"ends": ends.astype("<u4").tobytes(), "places": (place[fresh] // 8).astype("<u2").tobytes(), "bits": bits.tobytes()})
    return pair, planes


def plane_arrays(plane: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a plane's bytes: each one's pair (by number), place and bits."""
    ends = np.frombuffer(plane["ends"], "<u4").astype(np.int64)
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), np.frombuffer(plane["places"], "<u2").astype(np.int64), np.frombuffer(plane["bits"], np.uint8)


def link_index(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of ``docs``: rows of ``docs`` (id, token numbers, links, digest of the groups), ``pairs`` and ``planes``.

    ``byte_tokenizer`` is the JSON text of a byte-level tokenizer, ``piece_model``
    the bytes of a piece model that puts a space before each text; the other
    tokenizer gets that space too.  Texts that are null, empty, or not given back
    whole by the piece model have no tokens.
    """
    shared, kind = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model)), docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        rows, pairs, places, held, links = [], [], [], 0, 0

        def out() -> pa.RecordBatch:
            ids, counts, digests = zip(*rows, strict=True)
            counts = np.concatenate(counts)
            columns = [pa.concat_arrays(ids), *(pa.array(np.ascontiguousarray(c)) for c in counts.T), pa.array(sum(digests, []), pa.string())]
            pair, planes = bitmaps(np.concatenate(pairs), np.concatenate(places))
            table = pa.StructArray.from_arrays(columns, ["id", "n_a", "n_b", "n_links", "groups"])
            level = pa.struct([(n, pa.binary()) for n in ("ends", "places", "bits")])
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table), pa.array([pair.astype("<i8").tobytes()], pa.binary()), pa.array([planes], pa.list_(level))], ["docs", "pairs", "planes"])

        for batch in batches:
            for row, counts, digests, found in aligner.blocks(batch.column(1)):
                for i in range(0, len(counts), DOCUMENTS):
                    part = counts[i : i + DOCUMENTS]
                    if held and (held + len(part) > DOCUMENTS or links + part[:, 2].sum() > LINKS):
                        yield out()
                        rows, pairs, places, held, links = [], [], [], 0, 0
                    before, n = counts[:i, 2].sum(), part[:, 2].sum()
                    rows.append((batch.column(0).slice(row + i, len(part)), part, digests[i : i + DOCUMENTS]))
                    pairs.append(found[before : before + n])
                    places.append(np.repeat(np.arange(held, held + len(part)), part[:, 2]))
                    held, links = held + len(part), links + n
        if held:
            yield out()

    return docs.select(id_col, text_col).mapInArrow(run, f"docs array<{DOCS.format(kind)}>, pairs binary, planes {PLANES}")


def pair_counts(index: DataFrame, piece_model: bytes) -> DataFrame:
    """``a, b, links, docs``: how often, and in how many documents, tokens a and b end together."""
    from sentencepiece import SentencePieceProcessor

    width = SentencePieceProcessor(model_proto=piece_model).get_piece_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = np.frombuffer(row["pairs"], "<i8")
                planes = [plane_arrays(p) for p in row["planes"]]
                links = np.zeros(len(pair), np.int64)
                for k, (of, _, bits) in enumerate(planes):
                    np.add.at(links, of, ONES[bits] << k)
                key = np.concatenate([of * (DOCUMENTS // 8) + place for of, place, _ in planes])
                order = np.argsort(key, kind="stable")
                fresh = np.flatnonzero(np.diff(key[order], prepend=-1))
                merged = np.bitwise_or.reduceat(np.concatenate([bits for *_, bits in planes])[order], fresh) if len(fresh) else np.zeros(0, np.uint8)
                docs = np.zeros(len(pair), np.int64)
                np.add.at(docs, key[order][fresh] // (DOCUMENTS // 8), ONES[merged])
                yield pa.RecordBatch.from_arrays([pa.array(pair // width), pa.array(pair % width), pa.array(links), pa.array(docs)], ["a", "b", "links", "docs"])

    return index.select("pairs", "planes").mapInArrow(run, "a long, b long, links long, docs long").groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("docs").alias("docs"))


def document_links(index: DataFrame, counts: DataFrame, piece_model: bytes) -> DataFrame:
    """Per document: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``counts`` is what ``pair_counts`` returns for the corpus.  ``count_sum`` adds
    up the counts of a document's links; ``n_best`` are links whose count no other
    pair of the same b exceeds.  The counts go to all tasks: see the bound of
    pairs above.
    """
    from sentencepiece import SentencePieceProcessor

    width = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    table = counts.select("a", "b", "links").toArrow()
    a, b, links = (table.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "links"))
    most = np.zeros(width, np.int64)
    np.maximum.at(most, b, links)
    order = np.argsort(a * width + b)
    shared = index.sparkSession.sparkContext.broadcast(((a * width + b)[order], links[order], (links == most[b])[order]))
    kind = index.schema["docs"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            for i in range(len(batch)):
                docs = batch.column(0).slice(i, 1).flatten()
                at = np.searchsorted(known, np.frombuffer(batch.column(1)[i].as_py(), "<i8"))
                total, top = np.zeros((2, len(docs) + 8), np.int64)
                for k, plane in enumerate(batch.column(2)[i].as_py()):
                    of, place, bits = plane_arrays(plane)
                    for bit in range(8):
                        hit = np.flatnonzero(bits >> bit & 1)
                        doc, pair = place[hit] * 8 + bit, at[of[hit]]
                        np.add.at(total, doc, links[pair] << k)
                        np.add.at(top, doc, best[pair].astype(np.int64) << k)
                n_links = docs.field("n_links")
                columns = [docs.field("id"), docs.field("n_a"), docs.field("n_b"), n_links, n_links, pa.array(top[: len(docs)]), pa.array(total[: len(docs)]), docs.field("groups")]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    longs = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return index.mapInArrow(run, f"id {kind}, {longs}, groups_sha256 string")
