"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is the product
of its letters' vectors, the first shifted by two places and the second by one,
so that order counts.  A text is the sum of its triples' vectors and a
language the sum of its texts', each scaled to length one.  A text gets the
language with the largest cosine, measured from the mean of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import mixed

#: Number of letter codes: 0 is the gap between words, a-z and the accented Latin letters have their own, all others share the rest.
CODES = 128


def letter_codes() -> np.ndarray:
    """Code of each Unicode character, 0 for those that are no letters.  The last entry stands for all characters from it on."""
    char = np.arange(0x323B1)
    code = np.where(char < 128, char - 96, np.where((char >= 0xDF) & (char <= 0xFF), char - 0xDF + 27, 60 + char % 68))
    letter = np.fromiter((chr(c).isalpha() for c in char), bool, len(char))
    return np.where(letter, code, 0).astype(np.int64)


class ProfileReader:
    """Counts letter triples per text and turns counts into vectors; one reader serves one task."""

    def __init__(self, dimensions: int):
        self.codes = letter_codes()
        cell = np.arange(CODES * dimensions, dtype=np.uint64).reshape(CODES, dimensions)
        self.letters = np.where(mixed(cell + np.uint64(1)) >> np.uint64(63), 1, -1).astype(np.float32)
        self.column = np.zeros(CODES**3, np.int32)

    def triples(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number and triple of every three consecutive letters or gaps, and whether a text has a letter."""
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        size = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        char = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
        code = self.codes[np.minimum(char, len(self.codes) - 1)]
        text = np.repeat(np.arange(len(size)), size)
        keep = code > 0
        lettered = np.bincount(text[keep], minlength=len(size)) > 0
        keep[1:] |= code[:-1] > 0
        code, text = code[keep], text[keep]
        whole = text[2:] == text[:-2]
        return text[2:][whole], ((code[:-2] * CODES + code[1:-1]) * CODES + code[2:])[whole], lettered

    def vectors(self, row: np.ndarray, triple: np.ndarray, rows: int, weight: np.ndarray | None = None) -> np.ndarray:
        """Sum of the triples' vectors for each of ``rows`` rows."""
        self.column[triple] = 1
        used = np.flatnonzero(self.column)
        self.column[used] = np.arange(len(used))
        counts = np.bincount(row * len(used) + self.column[triple], weight, rows * len(used)).reshape(rows, -1).astype(np.float32)
        self.column[used] = 0
        first, second, third = used // CODES**2, used // CODES % CODES, used % CODES
        bound = np.roll(self.letters, 2, 1)[first] * np.roll(self.letters, 1, 1)[second] * self.letters[third]
        return counts @ bound


def learn_profiles(docs: DataFrame, dimensions: int = 512, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` and their vectors; rows without a language or text teach nothing.

    Each task adds up its texts, so what is shuffled is one vector per task
    and language, and what reaches the driver one per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = ProfileReader(dimensions), {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lang = part.column(0).dictionary_encode()
                row, triple, _ = reader.triples(part.column(1))
                size = np.bincount(row, minlength=len(part))
                names = lang.dictionary.to_pylist()
                total = reader.vectors(np.asarray(lang.indices)[row], triple, len(names), 1 / size[row])
                for name, vector in zip(names, total, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": list(sums.values())}, pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float64()))]))

    taught = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    parts = taught.mapInArrow(run, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("i", "x"))
    rows = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x")))["x"].alias("vector")).orderBy("lang").collect()
    return [r.lang for r in rows], np.array([r.vector for r in rows], np.float64).reshape(len(rows), dimensions)


def identify(docs: DataFrame, languages: list[str], profiles: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row; score is the cosine scaled to 0 to 1.

    A text that is null or has no letter, and any text if no language was
    learned, gets ``und`` and 0.  A text too short for a letter triple gets the
    first language at 0.5.
    """
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-12)
    dimensions = profiles.shape[1]
    mean = unit(profiles).mean(0) if len(profiles) > 1 else np.zeros(dimensions)
    aims = unit(unit(profiles) - mean).astype(np.float32)
    names = np.array([*languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ProfileReader(dimensions)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                row, triple, lettered = reader.triples(part.column(1))
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if len(aims):
                    vectors = reader.vectors(row, triple, len(part))
                    empty = ~vectors.any(1)
                    cosine = unit(np.where(empty[:, None], 0, unit(vectors) - mean)) @ aims.T
                    best = np.where(lettered, cosine.argmax(1), best)
                    score = np.where(lettered, np.clip((1 + cosine.max(1)) / 2, 0, 1), 0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
