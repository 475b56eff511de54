"""What the token operators read from a tokenizer's JSON file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, for the driver to send to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenDecoder:
    """Turns ids back into text as the file's decoder says.

    Without a decoder the tokens are joined by spaces; a byte-level decoder
    restores the bytes, with U+FFFD for broken characters.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        names = {i: t for t, i in spec["model"]["vocab"].items()}
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        names |= special
        kind = (spec["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        self.joiner = b" " if kind is None else b""
        byte = {c: b for b, c in enumerate(byte_characters())}
        tokens = []
        for i in range(max(names) + 1):
            t = names.get(i, "")
            tokens.append(t.encode() if kind is None or i in special else bytes(byte[c] for c in t))
        self.tokens = pa.array(tokens, pa.large_binary())

    def texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """One text per slice ids[offsets[i]:offsets[i + 1]]."""
        pieces = self.tokens.take(pa.array(ids))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pieces), pa.scalar(self.joiner, pa.large_binary()))
        if self.joiner:
            return joined.cast(pa.string())
        return pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values data[offsets[i]:offsets[i + 1]] as little-endian bytes, without a copy per row."""
    width = data.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def numbers_in(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binary_column``: all numbers and the rows' offsets; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.frombuffer(raw.tobytes(), dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
