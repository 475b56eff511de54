"""Documents that hold benchmark questions, also with other numbers or names.

Texts are turned into templates: a number, a name and a unit each become one
typed placeholder, all other words stay, lower-cased and without punctuation.
A capital that opens a sentence may or may not begin a name, so each text has
two templates: one takes such words for plain words, the other for names.
Windows of five template words are joined by hash with those of the benchmark
items.  An item counts as found in a document when, in either template, matching
windows cover at least 0.8 of it and the placeholders agree: equal values in the
item stand for equal values in the document and different ones for different
ones, along one alignment or along all that lie close together.

Where there is no word to go by, values count: windows made of placeholders alone
are joined with their values, and items shorter than a window are sought whole,
as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import Block, WordReader, inside, shingles

#: Words that name a unit when they follow a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "ounce", "ounces", "pound",
    "pounds", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours",
    "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees",
)
#: Hashes that stand for the placeholders of numbers, names and units.
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Size of the bitmap that sorts out windows no benchmark item has.
BITMAP = 1 << 22


class TemplateReader:
    """Turns texts into template words with the values of their placeholders."""

    def __init__(self):
        self.reader = WordReader(letters_only=True)
        codes = np.arange(256)
        self.digit = (codes >= 48) & (codes < 58)
        self.stop = np.isin(codes, list(b".!?:;\n"))
        units = self.reader.block(pa.array([" ".join(UNITS)], pa.large_string()))
        self.units = np.sort(self.reader.hashes(units))

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]]:
        """Per block and template: its first row, whether sentences may open with names, the texts' offsets in the template, the template, and slot values (0: no slot)."""
        for b in self.reader.blocks(texts):
            for names_open in (False, True):
                yield b.row, names_open, *self.template(b, names_open)

    def template(self, b: Block, names_open: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = self.reader.hashes(b)
        n = len(h)
        if not n:
            return b.first, h, h
        fresh = np.zeros(n, bool)
        fresh[b.first[:-1][np.diff(b.first) > 0]] = True
        digits = np.concatenate(([0], np.cumsum(self.digit[b.data])))
        number = digits[b.end] - digits[b.start] == b.end - b.start
        stops = np.concatenate(([0], np.cumsum(self.stop[b.data])))
        ahead = np.concatenate(([0], b.end[:-1]))
        opening = fresh | (stops[b.start] > stops[ahead])
        raw = np.append(b.raw, 0)
        one, two = raw[b.start], raw[b.start + 1]
        latin = (one == 0xC3) & (two >= 0x80) & (two <= 0x9E)
        name = (((one >= 65) & (one < 91) & (two >= 97)) | latin) & (names_open | ~opening) & (b.end - b.start > 1)
        near = np.minimum(np.searchsorted(self.units, h), len(self.units) - 1)
        after_number = np.concatenate(([False], number[:-1])) & ~fresh
        unit = (self.units[near] == h) & after_number
        # 3.5 and 1,000 are one number, Anna Maria one name
        gap = b.start - ahead
        joined = np.isin(b.data[np.maximum(b.start - 1, 0)], list(b".,")) & (gap == 1) & after_number & number
        joined |= name & np.concatenate(([False], name[:-1])) & (gap == 1) & ~opening
        template = np.where(number, NUMBER, np.where(name, NAME, np.where(unit, UNIT, h)))
        keep = np.flatnonzero(~joined)
        value = np.add.reduceat(h * np.where(joined, np.uint64(31), np.uint64(1)), keep)
        slots = np.where((number | name | unit)[keep], value | np.uint64(1), np.uint64(0))
        return np.searchsorted(keep, b.first), template[keep], slots


def windows(texts: DataFrame, id_col: str, text_col: str, n: int, known: np.ndarray | None = None, shorter: tuple[int, ...] = ()) -> DataFrame:
    """``id, names_open, at, size, h, slots`` for each window of n words of both templates.

    Without ``known``, texts shorter than n words are one window.  With it, only
    windows whose bit is set there are given, those of the ``shorter`` lengths too.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TemplateReader()
        bits = None if shared is None else np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for row, names_open, first, template, slots in reader.blocks(batch.column(1)):
                exact = np.where(slots > 0, slots, template)
                for length in (*shorter, n) if bits is not None else range(1, n + 1):
                    h = shingles(exact if length < n else template, length)
                    take = inside(first, length)
                    if length == n:
                        held = np.concatenate(([0], np.cumsum(slots > 0)))
                        valued = held[n:] - held[:-n] == n if len(h) else np.zeros(0, bool)
                        h = np.where(valued, shingles(exact, n), h)
                    elif bits is None:
                        take[np.diff(first)[np.searchsorted(first, np.arange(len(take)), side="right") - 1] != length] = False
                    if bits is not None:
                        take &= bits[(h & np.uint64(BITMAP - 1)).astype(np.int64)]
                    take = np.flatnonzero(take)
                    text = np.searchsorted(first, take, side="right") - 1
                    values = pa.ListArray.from_arrays(pa.array(np.arange(len(take) + 1, dtype=np.int32) * length), pa.array(slots[take[:, None] + np.arange(length)].reshape(-1).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + text)), pa.array(np.full(len(take), names_open)), pa.array((take - first[text]).astype(np.int32)), pa.array(np.diff(first)[text].astype(np.int32)), pa.array(h[take].view(np.int64)), values], ["id", "names_open", "at", "size", "h", "slots"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).where(F.col(id_col).isNotNull()).mapInArrow(run, f"id {kind}, names_open boolean, at int, size int, h long, slots array<long>")


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, item_col, share, same_values`` for each benchmark item found in a document.

    ``share`` is the covered part of the item's template; ``same_values`` is
    false where numbers, names or units were exchanged.  Items without a word are
    never found.  Rows without an id and null texts give nothing; repeated rows
    count once.
    """
    items = written(windows(benchmark, item_col, item_text_col, n).select(F.col("id").alias("item"), "names_open", F.col("at").alias("item_at"), "size", "h", F.col("slots").alias("item_slots")).distinct())
    # At most BITMAP numbers reach the driver, however many items there are.
    held = items.select(F.col("h").bitwiseAND(BITMAP - 1).cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy()
    known = np.zeros(BITMAP, bool)
    known[held] = True
    shorter = tuple(sorted(r["size"] for r in items.where(F.col("size") < n).select("size").distinct().collect()))
    found = windows(docs, id_col, text_col, n, np.packbits(known), shorter).drop("size").join(items, ["h", "names_open"])
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("i"), F.col("slots").alias("d")), lambda x: (x["i"] != 0) | (x["d"] != 0))
    key = ["id", "item", "names_open", "size"]
    # Along one alignment an item's place has one partner, so the sets are no longer than the item.
    lines = found.groupBy(*key, (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    one_to_one = (F.size(F.array_distinct("pairs.i")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.d")) == F.size("pairs"))
    lines = written(lines.where(one_to_one))
    # Words put in or left out shift the alignment; one copy of an item ends where its whole length lies between.
    along = Window.partitionBy("id", "item", "names_open").orderBy("shift")
    apart = F.coalesce((F.col("shift") - F.lag("shift").over(along) >= F.col("size")).cast("int"), F.lit(0))
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
    copies = lines.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(along)).groupBy(*key, "copy").agg(merged("places"), merged("pairs"))
    whole = copies.drop("copy").where(one_to_one).union(lines.select(*key, F.array_sort("places"), "pairs"))
    length = F.least(F.col("size"), F.lit(n))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, x: F.struct((a["n"] + x + length - F.greatest(x, a["end"])).alias("n"), (x + length).alias("end")), lambda a: a["n"])
    same = F.forall("pairs", lambda x: x["i"] == x["d"])
    either = whole.withColumn("share", covered / F.col("size")).where(F.col("share") >= share).groupBy("id", "item").agg(F.max("share").alias("share"), F.max(same).alias("same_values"))
    return either.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "same_values")
