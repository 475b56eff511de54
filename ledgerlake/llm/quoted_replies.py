"""Conversations in reply order, without the text that replies quote.

Lines that start with ``>`` are quoted; the number of marks is the level.  Runs
of lines of one level are passages.  A quoted passage is linked to the earliest
message of its conversation whose own words it repeats, compared by hash
without regard to case and white space.  If it repeats no message or run of
lines whole, its lines and paragraphs are looked up one by one, and it is linked
to the message that holds most of its text, at least half.  The passage with the
fewest marks tells which message is answered.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written

#: The passages of a text: arrays of level and words, made from the lines between two changes of level.
PASSAGES = """
transform(
  transform(opens, (o, i) -> struct(o as at, coalesce(get(opens, i + 1), size(lines)) - o as n)),
  x -> struct(levels[x.at] as level, array_join(transform(slice(lines, x.at + 1, x.n), l -> regexp_replace(l, '^(?: ?>)+ ?', '')), '\n') as words)
)
"""


def parsed(messages: DataFrame, text_col: str) -> DataFrame:
    """``messages`` with ``passages`` (level, words) and ``own``, the text outside quotes."""
    lines = messages.withColumn("lines", F.split(F.coalesce(F.col(text_col), F.lit("")), "\r?\n"))
    levels = lines.withColumn("levels", F.expr("transform(lines, l -> length(replace(regexp_extract(l, '^(?: ?>)+', 0), ' ', '')))"))
    opens = levels.withColumn("opens", F.expr("filter(sequence(0, size(levels) - 1), i -> i = 0 or levels[i] <> levels[greatest(i - 1, 0)])"))
    own = F.expr("trim(both ' \\t\\r\\n' from array_join(transform(filter(passages, p -> p.level = 0), p -> p.words), '\\n'))")
    return opens.withColumn("passages", F.expr(PASSAGES)).withColumn("own", own).drop("lines", "levels", "opens")


def plain(words):
    """``words`` without regard to case and white space."""
    return F.trim(F.regexp_replace(F.lower(words), r"\s+", " "))


def digest(words):
    """The hash under which a passage is looked up; null if it has no words."""
    return F.when(plain(words) != "", F.md5(plain(words)))


def pieces(words):
    """Rows of ``paragraph, hash, size``: the lines and the paragraphs of a passage."""
    parts = lambda pattern, paragraph: F.transform(F.split(words, pattern), lambda x: F.struct(F.lit(paragraph).alias("paragraph"), digest(x).alias("hash"), F.length(plain(x)).alias("size")))
    return F.inline(F.concat(parts("\n", False), parts(r"\n\s*\n", True)))


def trimmed(said: DataFrame, first: DataFrame) -> DataFrame:
    """``conv, turn, level, source``: quotations that repeat only a part of a message, with the message that holds most of them.

    Messages are sought by a quotation's rarest pieces: as many of them as it
    takes for every message with half of the quotation to hold at least one.
    Quotations of equal words are sought once, and of the messages that hold
    equally much of them only the earliest is kept.
    """
    quotes = said.where("p.level > 0").select("conv", "turn", "p.level", "p.words", digest(F.col("p.words")).alias("hash")).where("hash is not null")
    open_ = quotes.join(first, ["conv", "hash"], "left").where("source is null or source >= turn").select("conv", "turn", "level", F.md5("words").alias("quote"), "words")
    sought = open_.select("conv", "quote", "words").distinct().select("conv", "quote", F.length(plain(F.col("words"))).alias("whole"), pieces(F.col("words"))).where("hash is not null").distinct()
    held = said.where("p.level = 0").select("conv", "turn", pieces(F.col("p.words"))).where("hash is not null").select("conv", F.col("turn").alias("source"), "hash").distinct()
    known = sought.join(held.groupBy("conv", "hash").agg(F.count("*").alias("holders")), ["conv", "hash"])
    kind = Window.partitionBy("conv", "quote", "paragraph")
    left = F.sum("size").over(kind.orderBy(F.desc("holders"), "hash").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rare = known.withColumn("left", left).where("2 * left >= whole").select("conv", "quote", "hash")
    likely = rare.join(held, ["conv", "hash"]).select("conv", "quote", "source").distinct()
    shared = known.join(likely, ["conv", "quote"]).join(held, ["conv", "source", "hash"])
    part = lambda paragraph: F.sum(F.when(F.col("paragraph") == paragraph, F.col("size")).otherwise(0))
    found = shared.groupBy("conv", "quote", "whole", "source").agg(F.greatest(part(False), part(True)).alias("found")).where("2 * found >= whole")
    earliest = found.groupBy("conv", "quote", "found").agg(F.min("source").alias("source"))
    return open_.drop("words").join(earliest, ["conv", "quote"]).where("source < turn").groupBy("conv", "turn", "level", "quote").agg(F.max_by("source", F.struct("found", -F.col("source"))).alias("source")).drop("quote")


def reply_order(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per row of ``messages``: conversation, ``position``, ``turn``, ``role``, ``parent_turn``, ``depth``, ``text``, ``formatted``.

    ``position`` counts a conversation's turns thread by thread, each after the
    one it answers; messages with the same turn share it.  ``text`` has no
    quotes and ``formatted`` wraps it in role marks.  Messages that quote
    nothing known start a thread.  Rows without a conversation or turn have
    neither position nor parent; a null text counts as empty.
    """
    rows = written(parsed(messages.select(F.col(conversation_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")), "text").drop("text"))
    said = rows.where("conv is not null and turn is not null").select("conv", "turn", "own", F.explode("passages").alias("p"))
    whole = rows.where("conv is not null and turn is not null").select("conv", "turn", digest(F.col("own")).alias("hash"))
    # One row for each passage of a conversation, however often it was said.
    first = said.where("p.level = 0").select("conv", "turn", digest(F.col("p.words")).alias("hash")).union(whole).where("hash is not null").groupBy("conv", "hash").agg(F.min("turn").alias("source"))
    quoted = said.where("p.level > 0").select("conv", "turn", "p.level", digest(F.col("p.words")).alias("hash")).where("hash is not null").groupBy("conv", "hash", "turn").agg(F.min("level").alias("level"))
    linked = quoted.join(first, ["conv", "hash"]).where("source < turn").select("conv", "turn", "level", "source").union(trimmed(said, first))
    parents = linked.groupBy("conv", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "source")).alias("parent"))
    turns = rows.where("conv is not null and turn is not null").select("conv", "turn").distinct()
    # Each round doubles how far a message sees up its thread; those that see its start are done.
    root = F.col("parent").isNull()
    nodes = written(turns.join(parents, ["conv", "turn"], "left").select("conv", "turn", "parent", F.coalesce("parent", "turn").alias("up"), F.when(root, 0).otherwise(1).cast("long").alias("depth"), root.alias("done")))
    while nodes.where("not done").limit(1).count():
        above = nodes.select("conv", F.col("turn").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"), F.col("done").alias("seen"))
        further = nodes.where("not done").join(above, ["conv", "up"]).select("conv", "turn", "parent", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("seen").alias("done"))
        nodes = written(nodes.where("done").union(further))
    nodes = nodes.drop("done")
    placed = nodes.withColumn("position", F.row_number().over(Window.partitionBy("conv").orderBy("up", "depth", "turn")) - 1)
    joined = rows.join(placed, ["conv", "turn"], "left")
    formatted = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.col("own"), F.lit("\n"))
    return joined.select(F.col("conv").alias(conversation_col), "position", "turn", "role", F.col("parent").alias("parent_turn"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("own").alias("text"), formatted.alias("formatted"))
