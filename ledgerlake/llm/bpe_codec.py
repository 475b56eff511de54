"""Byte-pair encoding with an index of pair occurrences, and decoding.

The distinct words of a run of documents are laid out as one sequence of
symbols.  An index maps each mergeable pair to all its positions.  The ranks
that occur are applied in ascending order, each to all its positions at once,
and every merge files the pairs it creates beside it under their own rank.
Merge lists are ordered so that a new pair always ranks after the merge that
made it; the result then equals merging each word on its own.  Documents are
put together from their words' ids, so a word is merged once however often it
occurs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.tokenizer_files import TokenDecoder, binary_column, byte_characters, numbers_in
from ledgerlake.llm.words import WordReader, gathered


class PairIndexEncoder:
    """Encodes words with a lower-casing word-end BPE model read from a tokenizer's JSON text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, steps = spec["model"], [x["type"] for x in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or level["type"] != "ByteLevel" or model["type"] != "BPE":
            raise ValueError("this tokenizer file has other steps than NFC, white space, lower case, split, byte-level BPE")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        words = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(rf"\x0B[0-9]+\x0B|{words}|\r")
        self.plain = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.final = np.array([vocab[c + end] for c in byte_characters()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        age = np.full(self.size, -1)
        age[self.made] = np.arange(len(merges))
        if len(np.unique(self.made)) < len(merges) or (np.maximum(age[left], age[right]) >= np.arange(len(merges))).any():
            raise ValueError("the merge list is not in the order in which its tokens arise")
        self.left, self.right = left, right
        self.rank = np.argsort(left * self.size + right)
        self.pair = (left * self.size + right)[self.rank]

    def merged(self, symbol: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Applies all merges in place; merged-away positions become -1.  ``last`` marks the words' last symbols."""
        n = len(symbol)
        after = np.arange(1, n + 1)
        after[last] = -1
        before = np.arange(-1, n - 1)
        before[np.concatenate(([True], last[:-1]))] = -1
        index: dict[int, list[np.ndarray]] = {}

        def file(at: np.ndarray, waiting: list[int] | None) -> None:
            pair = symbol[at] * self.size + symbol[after[at]]
            found = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            known = self.pair[found] == pair
            at, rank = at[known], self.rank[found[known]]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cut = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1]))) if len(rank) else []
            for r, positions in zip(rank[cut].tolist(), np.split(at, cut[1:]), strict=True) if len(rank) else ():
                if r in index:
                    index[r].append(positions)
                else:
                    index[r] = [positions]
                    if waiting is not None:
                        heappush(waiting, r)

        file(np.flatnonzero(after >= 0), None)
        ranks = list(index)
        heapify(ranks)
        while ranks:
            r = heappop(ranks)
            at = index.pop(r)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping pairs every second one is free
                fresh = np.concatenate(([True], after[at[:-1]] != at[1:]))
                step = np.arange(len(at))
                at = at[(step - np.maximum.accumulate(np.where(fresh, step, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            rest = after[gone]
            symbol[at], symbol[gone], after[at] = self.made[r], -1, rest
            open_ = rest >= 0
            before[rest[open_]] = at[open_]
            ahead = before[at]
            file(np.concatenate((at[open_], ahead[ahead >= 0])), ranks)
        return symbol

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each word of ``words``, in which every word is closed by a carriage return."""
        for text, i in self.special.items():
            words = words.replace(text, f"\v{i}\v")
        words = unicodedata.normalize("NFC", words).replace("Σ", "σ").lower()
        raw = np.frombuffer(("\n".join(self.pieces.findall(words)) + "\n").encode(), np.uint8)
        close = np.flatnonzero(raw == 10)
        open_ = np.concatenate(([0], close[:-1] + 1))
        of_word = np.cumsum(raw[open_] == 13)
        special = np.flatnonzero(raw[open_] == 11)
        keep = (raw != 10) & (raw != 13)
        for i in special:
            keep[open_[i] + 1 : close[i]] = False
        last = np.zeros(len(raw), bool)
        last[close - 1] = True
        last[open_[special]] = True
        symbol = np.where(last, self.final[raw], self.plain[raw])
        for i in special:
            symbol[open_[i]] = int(raw[open_[i] + 1 : close[i] - 1].tobytes())
        word = np.repeat(of_word, close - open_ + 1)[keep]
        symbol = self.merged(symbol[keep], last[keep])
        alive = symbol >= 0
        return symbol[alive].astype(np.uint32), np.bincount(word[alive], minlength=of_word[-1])[: of_word[-1]]


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids`` for each row: ids as little-endian unsigned 32-bit integers.

    With ``decoded`` the ids are decoded again in the same task, as ``decode``
    does, into a column of that name.

    ``tokenizer`` is the JSON text of the tokenizer file.  Special tokens are
    found in the text but none are added.  A null text counts as empty and has
    no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, encoder = WordReader(lower=False), PairIndexEncoder(shared.value)
        decoder = TokenDecoder(shared.value) if decoded else None
        known, begin, count, ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for batch in batches:
            if len(known) > 1 << 20:
                known, begin, count, ids = known[:0], begin[:0], count[:0], ids[:0]
            blocks, seen, spelled = [], [], []
            for b in reader.blocks(batch.column(1)):
                word, at, of = np.unique(reader.hashes(b), return_index=True, return_inverse=True)
                new = ~np.isin(word, known, assume_unique=True)
                size = b.end[at[new]] - b.start[at[new]] + 1
                text = gathered(b.data, b.start[at[new]], size)
                text[np.cumsum(size) - 1] = 13
                seen.append(word[new])
                spelled.append((text, size))
                blocks.append((b.row, b.first, word, of))
            word, at = np.unique(np.concatenate(seen), return_index=True) if seen else (known[:0], begin[:0])
            if len(word):
                size = np.concatenate([s for _, s in spelled])
                text, begins = np.concatenate([t for t, _ in spelled]), np.cumsum(size) - size
                parts = [at[i : i + (1 << 17)] for i in range(0, len(at), 1 << 17)]  # bounds the index's memory
                parts = [encoder.encode(gathered(text, begins[part], size[part]).tobytes().decode()) for part in parts]
                more, n = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.argsort(known := np.concatenate((known, word)))
                begin = np.concatenate((begin, len(ids) + np.cumsum(n) - n))[order]
                known, count, ids = known[order], np.concatenate((count, n))[order], np.concatenate((ids, more))
            for row, first, word, of in blocks:
                at = np.searchsorted(known, word)[of]
                total = np.concatenate(([0], np.cumsum(count[at])))[first]
                out = gathered(ids, begin[at], count[at])
                rows = batch.column(0).slice(row, len(first) - 1)
                texts = [decoder.texts(out, total)] if decoder else []
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(total)), binary_column(out, total), *texts], ["id", "n_tokens", "ids", "decoded"][: 3 + decoded])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_tokens long, ids binary" + ", decoded string" * decoded).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col, n_tokens, ids``) with column ``decoded``, the text of the ids; special tokens are kept."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TokenDecoder(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.texts(*numbers_in(part.column(2), "<u4"))], ["id", "n_tokens", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "n_tokens", "ids").mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id_col)
