"""Token ids of a corpus in files of directly addressable codes.

Documents lie in ascending id order.  Ids are cut into 8-bit chunks: level 0
holds the lowest chunk of every id, level 1 the next chunk of the ids that
need one, and so on.  Each level has a bitmap that marks the ids continuing on
the next level, and a directory with the number of marks before every 512th
bit.  A token at any place is read by following the marks down the levels;
no neighbour is decoded.

The files are Parquet, one row a shard of whole documents:

* ``part, shard``: the shard's place in the order;
* ``before``: ids of the same part in earlier shards;
* ``doc_ids, doc_ends``: per document its id and the end of its tokens in the
  shard, as arrays of 64-bit integers;
* ``levels``: per level ``codes`` (bytes), ``marks`` (bitmap, lowest bit
  first) and ``ranks`` (little-endian unsigned 32-bit integers).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tokenizer_files import binary_column
from ledgerlake.llm.words import WordReader, gathered

FORMAT = "part int, shard int, before long, doc_ids array<long>, doc_ends array<long>, levels array<struct<codes: binary, marks: binary, ranks: binary>>"
#: A rank directory entry covers so many bits.
STEP = 512


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``: codes, continuation marks and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        before = np.concatenate(([0], np.cumsum(more)))[: max(1, len(more)) : STEP]
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "marks": np.packbits(more, bitorder="little").tobytes(), "ranks": before.astype("<u4").tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            break
    return levels


def from_levels(levels: list) -> np.ndarray:
    """All ids of a shard, level by level."""
    out, at = np.zeros(0, np.uint32), None
    for k, level in enumerate(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        if at is None:
            out, at = codes, np.arange(len(codes))
        else:
            out[at] |= codes << np.uint32(8 * k)
        at = at[np.unpackbits(np.frombuffer(level["marks"], np.uint8), count=len(codes), bitorder="little").astype(bool)]
    return out


def token_at(levels: list, place: int) -> int:
    """The id at one place of a shard, without decoding any other."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["codes"][place] << (8 * k)
        marks, byte = level["marks"], place >> 3
        if not marks[byte] >> (place & 7) & 1:
            return value
        entry = place // STEP
        rank = int.from_bytes(level["ranks"][4 * entry : 4 * entry + 4], "little")
        between = marks[entry * STEP // 8 : byte] + bytes([marks[byte] & ((1 << (place & 7)) - 1)])
        place = rank + int.from_bytes(between, "little").bit_count()
    return value


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct stretch of blanks and letters once.

    Byte-level split patterns never join a character to white space after it,
    so a text may be cut there and its pieces encoded in any company.  It is cut
    only before ASCII white space that follows a character which cannot itself
    be white space of any kind.  New pieces are encoded as one long text and
    told apart by the bytes that each token stands for.
    """

    def __init__(self, tokenizer: str):
        # A task has one core; the library's threads would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.reader = WordReader(lower=False)
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)  # one character a byte
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, text: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of ``text``, which have ``size`` bytes each, and their numbers of ids."""
        ends = np.cumsum(size)
        cuts = np.append(np.arange(0, len(size), 2048), len(size))
        edges = np.concatenate(([0], ends))[cuts]
        parts = [text[i:j].tobytes().decode() for i, j in zip(edges[:-1], edges[1:], strict=True)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False))])
        reached = np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1
        return ids, np.where(size > 0, np.diff(reached, prepend=0), 0)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block of texts: its first row, all ids, and the texts' offsets in them."""
        for b in self.reader.blocks(texts):
            data = b.data
            blank = self.reader.separates[data]
            lead = np.concatenate((np.zeros(4, np.uint8), data))
            n = len(data)
            one, two, three, four = (lead[4 - k : 4 - k + n] for k in (1, 2, 3, 4))
            solid = (one < 128) | ((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE4) & (three < 0xF0)) | (four >= 0xF0)
            cut = blank & solid
            cut[1:] &= ~blank[:-1]
            cut[b.offsets[1:] - 1] = False
            cut[b.offsets[:-1]] = True
            start = np.flatnonzero(cut)
            end = np.concatenate((start[1:], [n]))
            first = np.searchsorted(start, b.offsets)
            end[first[1:] - 1] -= 1  # the closing line feed is not the text's
            chunk, at, of = np.unique(self.reader.hashes_of(data, start, end), return_index=True, return_inverse=True)
            if len(self.known) > 1 << 20:
                self.forget()
            new = ~np.isin(chunk, self.known, assume_unique=True)
            if new.any():
                begin, size = start[at[new]], (end - start)[at[new]]
                free = blank[begin] & solid[begin + size] & ~blank[begin + size - 1]
                more, count = self.encode(gathered(data, begin[free], size[free]), size[free])
                alone = [self.encode(data[i : i + n], np.array([n])) for i, n in zip(begin[~free].tolist(), size[~free].tolist(), strict=True)]
                order = np.argsort(known := np.concatenate((self.known, chunk[new][free], chunk[new][~free])))
                count = np.concatenate((count, *(c for _, c in alone)))
                self.begin = np.concatenate((self.begin, len(self.ids) + np.cumsum(count) - count))[order]
                self.known, self.count = known[order], np.concatenate((self.count, count))[order]
                self.ids = np.concatenate((self.ids, more, *(i for i, _ in alone)))
            at = np.searchsorted(self.known, chunk)[of]
            yield b.row, gathered(self.ids, self.begin[at], self.count[at]), np.concatenate(([0], np.cumsum(self.count[at])))[first]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_tokens: int = 1 << 20, partitions: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes all documents' ids, each closed by ``end_id``, in ascending order of ``id_col``.

    Rows without an id come first; rows with the same id are ordered by text.
    A null text counts as empty.  The range partitioning splits at ids, so a
    task holds one range of documents and one shard at a time.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = ChunkEncoder(shared.value), TaskContext.get().partitionId(), 0
        names, sizes, ids, held, before = [], [], [], 0, 0

        def out():
            data = {"part": [part], "shard": [shard], "before": [before], "doc_ids": [sum(names, [])], "doc_ends": [np.cumsum(np.concatenate(sizes))], "levels": [to_levels(np.concatenate(ids))]}
            return pa.RecordBatch.from_pydict(data, schema)

        level = pa.struct([("codes", pa.binary()), ("marks", pa.binary()), ("ranks", pa.binary())])
        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])
        for batch in batches:
            for row, block, offsets in encoder.blocks(batch.column(1)):
                names.append(batch.column(0).slice(row, len(offsets) - 1).to_pylist())
                sizes.append(np.diff(offsets) + 1)
                ids.append(np.insert(block, offsets[1:], end_id))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield out()
                    names, sizes, ids, held, shard, before = [], [], [], 0, shard + 1, before + held
        if held:
            yield out()

    placed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(partitions, "id").sortWithinPartitions("id", "text")
    placed.mapInArrow(run, FORMAT).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` per document of the files; start counts the ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array([0, *row["doc_ends"]], np.int64)
                ids = from_levels(row["levels"])
                for i in range(0, len(ends) - 1, 1024):
                    cut = ends[i : i + 1025]
                    values = binary_column(ids[cut[0] : cut[-1]], cut - cut[0])
                    yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][i : i + 1024], pa.int64()), pa.array(cut[:-1] + row["before"]), pa.array(np.diff(cut)), values], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(FORMAT).parquet(path)
    ends = shards.groupBy("part").agg(F.max(F.col("before") + F.element_at("doc_ends", -1)).alias("size"))
    # One row a part, as many as the write had partitions: small enough to send everywhere.
    parts = ends.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("of_part"))
    placed = shards.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("of_part"))
    return placed.select("doc_ids", "doc_ends", "levels", "before").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``wanted(doc_id, place)`` with column ``token``: the id at that place of the document (null beyond its end).

    Only the addressed codes are decoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [token_at(r["levels"], r["start"] + r["place"]) if r["place"] is not None and 0 <= r["place"] < r["end"] - r["start"] else None for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "place", "token"])

    shards = spark.read.schema(FORMAT).parquet(path)
    docs = shards.select("part", "shard", F.posexplode("doc_ids").alias("i", "doc_id"), "doc_ends").select("part", "shard", "doc_id", F.when(F.col("i") > 0, F.get("doc_ends", F.col("i") - 1)).otherwise(0).alias("start"), F.get("doc_ends", "i").alias("end"))
    placed = wanted.select("doc_id", F.col("place").cast("long").alias("place")).join(docs, "doc_id").join(shards.select("part", "shard", "levels"), ["part", "shard"])
    return placed.select("doc_id", "place", "start", "end", "levels").mapInArrow(run, "doc_id long, place long, token long")
