"""Bank reconciliation: book entries on bank accounts against statement lines.

Pass 1 (exact) pairs equal amounts on equal dates, each entry once, book
entries in row_id order taking statement lines in line_id order.  Where an
(entity, amount) group has no null date, that greedy is exactly "k-th book
with k-th statement" per (entity, amount, date), a plain equi-join on a row
number.  Groups containing a null date (which matches any date) go to a
small per-group greedy in pandas.

Pass 2 (timing) pairs leftovers with equal amounts and dates at most
``tolerance_days`` apart, greedily in date order.  The days of an amount are cut
into runs where a gap exceeds the tolerance; no pair crosses runs, so hot
amounts (standard fees) make many independent groups.  Each run streams in
date order through a matcher that holds the last days only.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, nz
from ledgerlake.sources.session import ship_package

PAIR_SCHEMA = "entity_id long, row_id long, line_id long"


def bank_accounts(classified: DataFrame, chart: DataFrame) -> DataFrame:
    """Cash accounts named as bank per entity, else all its cash accounts."""
    cash = classified.where(F.col("grouping_label") == "Cash & Cash Equivalents").select("entity_id", "code")
    named = (
        chart.select("entity_id", code_key("account_code").alias("code"),
                     F.coalesce(F.lower("account_name").contains("bank"), F.lit(False)).alias("is_bank"))
        .groupBy("entity_id", "code").agg(F.bool_or("is_bank").alias("named_bank"))
    )
    c = cash.join(named, ["entity_id", "code"], "left").withColumn(
        "named_bank", F.coalesce("named_bank", F.lit(False)))
    any_named = c.groupBy("entity_id").agg(F.bool_or("named_bank").alias("any_named"))
    return c.join(any_named, "entity_id").where(F.col("named_bank") | ~F.col("any_named")).select(
        "entity_id", "code", "named_bank")


def book_entries(ledger: DataFrame, banks: DataFrame) -> DataFrame:
    lines = ledger.select("row_id", "entity_id", "date", "voucher_no", "narration",
                          code_key("account_code").alias("code"),
                          (nz("debit") - nz("credit")).cast(TOTAL).alias("amount"))
    return lines.join(banks.select("entity_id", "code"), ["entity_id", "code"], "left_semi").select(
        "row_id", "entity_id", "date", "voucher_no", "narration", "amount")


def statement_entries(bank_lines: DataFrame) -> DataFrame:
    return bank_lines.select(
        "line_id", "entity_id", "bank_account", "date", "reference", "narration",
        (nz("bank_credit") - nz("bank_debit")).cast(TOTAL).alias("amount"),
    )


def _greedy_exact(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact pass for one (entity, amount) group that holds a null date."""
    books = pdf[pdf["side"] == "b"].sort_values("id")
    stmts = pdf[pdf["side"] == "s"].sort_values("id")
    by_date: dict = {}
    null_heap: list = []
    all_heap: list = []
    date_of = {}
    for sid, d in zip(stmts["id"].tolist(), stmts["d"].tolist()):
        date_of[sid] = d
        heapq.heappush(all_heap, sid)
        if pd.isna(d):
            heapq.heappush(null_heap, sid)
        else:
            by_date.setdefault(d, []).append(sid)
    for h in by_date.values():
        heapq.heapify(h)
    used: set = set()

    def top(h):
        while h and h[0] in used:
            heapq.heappop(h)
        return h[0] if h else None

    out = []
    entity = int(pdf["entity_id"].iloc[0])
    for bid, d in zip(books["id"].tolist(), books["d"].tolist()):
        if pd.isna(d):
            pick = top(all_heap)
        else:
            cands = [x for x in (top(by_date.get(d, [])), top(null_heap)) if x is not None]
            pick = min(cands) if cands else None
        if pick is not None:
            used.add(pick)
            out.append((entity, int(bid), int(pick)))
    return pd.DataFrame(out, columns=["entity_id", "row_id", "line_id"])


def _timing_matcher(tolerance: int):
    """Pairs entries that come sorted by (entity, amount, run, day, side, id).

    Entries wait for a partner as long as the tolerance lasts, so only the last
    days of one amount are held, however many entries it has.  Each book entry
    gets the first free statement entry within the tolerance of its date.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, key = {"b": deque(), "s": deque()}, None
        for batch in batches:
            pairs = []
            for entity, amount, part, day, side, entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (entity, amount, part):
                    waiting, key = {"b": deque(), "s": deque()}, (entity, amount, part)
                for entries in waiting.values():
                    while entries and entries[0][0] < day - tolerance:
                        entries.popleft()
                partners = waiting["s" if side == "b" else "b"]
                if partners:
                    other = partners.popleft()[1]
                    pairs.append((entity, entry, other) if side == "b" else (entity, other, entry))
                else:
                    waiting[side].append((day, entry))
            columns = zip(*pairs, strict=True) if pairs else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["entity_id", "row_id", "line_id"])

    return run


def _pooled(books: DataFrame, stmts: DataFrame) -> DataFrame:
    return books.select("entity_id", "amount", "date", F.lit("b").alias("side"), F.col("row_id").alias("id")).unionByName(
        stmts.select("entity_id", "amount", "date", F.lit("s").alias("side"), F.col("line_id").alias("id")))


def exact_pairs(books: DataFrame, stmts: DataFrame) -> DataFrame:
    """Pass 1 pairs: entity_id, row_id, line_id, amount, book_date, bank_date."""
    ship_package(books.sparkSession)
    b = books.where(F.col("amount") != 0)
    s = stmts.where(F.col("amount") != 0)
    pooled = _pooled(b, s).persist(StorageLevel.MEMORY_AND_DISK)
    dirty = pooled.groupBy("entity_id", "amount").agg(F.bool_or(F.col("date").isNull()).alias("has_null")).where(
        "has_null").select("entity_id", "amount")
    clean_b = b.join(dirty, ["entity_id", "amount"], "left_anti")
    clean_s = s.join(dirty, ["entity_id", "amount"], "left_anti")
    wb = Window.partitionBy("entity_id", "amount", "date").orderBy("row_id")
    ws = Window.partitionBy("entity_id", "amount", "date").orderBy("line_id")
    kb = clean_b.select("entity_id", "amount", "date", "row_id", F.row_number().over(wb).alias("k"))
    ks = clean_s.select("entity_id", "amount", "date", "line_id", F.row_number().over(ws).alias("k"))
    clean_pairs = kb.join(ks, ["entity_id", "amount", "date", "k"]).select("entity_id", "row_id", "line_id")
    dirty_pool = pooled.join(dirty, ["entity_id", "amount"], "left_semi").select(
        "entity_id", "amount", F.col("date").alias("d"), "side", "id")
    dirty_pairs = dirty_pool.groupBy("entity_id", "amount").applyInPandas(_greedy_exact, PAIR_SCHEMA)
    pairs = clean_pairs.unionByName(dirty_pairs)
    return (pairs.join(b.select("row_id", "amount", F.col("date").alias("book_date")), "row_id")
            .join(s.select("line_id", F.col("date").alias("bank_date")), "line_id")
            .select("entity_id", "row_id", "line_id", "amount", "book_date", "bank_date"))


def timing_pairs(books: DataFrame, stmts: DataFrame, exact: DataFrame, tolerance_days: int = 5) -> DataFrame:
    """Pass 2 pairs among entries the exact pass left: entity_id, row_id,
    line_id, amount, gap_days."""
    ship_package(books.sparkSession)
    b = books.join(exact.select("row_id"), "row_id", "left_anti").where(
        F.col("date").isNotNull() & (F.col("amount") != 0))
    s = stmts.join(exact.select("line_id"), "line_id", "left_anti").where(
        F.col("date").isNotNull() & (F.col("amount") != 0))
    pooled = _pooled(b, s).withColumn("d", F.datediff("date", F.lit("1970-01-01")))
    # Runs of days: no pair crosses a gap longer than the tolerance.  They are found on the distinct days of each amount.
    days = Window.partitionBy("entity_id", "amount").orderBy("d")
    gap = F.col("d") - F.lag("d").over(days)
    runs = pooled.select("entity_id", "amount", "d").distinct().withColumn("opens", F.when(gap > tolerance_days, 1).otherwise(0)).withColumn(
        "part", F.sum("opens").over(days)).drop("opens")
    key = ["entity_id", "amount", "part"]
    entries = pooled.join(runs, ["entity_id", "amount", "d"]).select(*key, "d", "side", "id")
    pairs = entries.repartition(*key).sortWithinPartitions(*key, "d", "side", "id").mapInArrow(_timing_matcher(tolerance_days), PAIR_SCHEMA)
    return (pairs.join(b.select("row_id", "amount", F.col("date").alias("bd")), "row_id")
            .join(s.select("line_id", F.col("date").alias("sd")), "line_id")
            .select("entity_id", "row_id", "line_id", "amount", F.datediff("sd", "bd").cast("int").alias("gap_days")))


def residuals(books: DataFrame, stmts: DataFrame, exact: DataFrame, timing: DataFrame) -> DataFrame:
    paired_b = exact.select("row_id").unionByName(timing.select("row_id"))
    paired_s = exact.select("line_id").unionByName(timing.select("line_id"))
    bo = books.join(paired_b, "row_id", "left_anti").select(
        "entity_id", F.lit("books_only").alias("side"), F.col("row_id").alias("entry_id"), "date", "amount")
    so = stmts.join(paired_s, "line_id", "left_anti").select(
        "entity_id", F.lit("statement_only").alias("side"), F.col("line_id").alias("entry_id"), "date", "amount")
    return bo.unionByName(so)


def reconciliation_items(books: DataFrame, stmts: DataFrame, exact: DataFrame, timing: DataFrame) -> DataFrame:
    pairs = exact.select("row_id", "line_id", F.lit("exact").alias("bucket")).unionByName(
        timing.select("row_id", "line_id", F.lit("timing").alias("bucket")))
    b = books.join(pairs, "row_id", "left").select(
        "entity_id", F.lit("book").alias("side"), F.col("row_id").alias("entry_id"),
        F.coalesce("bucket", F.lit("books_only")).alias("bucket"), F.col("line_id").alias("partner_id"), "amount")
    s = stmts.join(pairs, "line_id", "left").select(
        "entity_id", F.lit("statement").alias("side"), F.col("line_id").alias("entry_id"),
        F.coalesce("bucket", F.lit("statement_only")).alias("bucket"), F.col("row_id").alias("partner_id"), "amount")
    return b.unionByName(s)


def reconciliation_statement(books: DataFrame, stmts: DataFrame, bank_lines: DataFrame, opening: DataFrame,
                             banks: DataFrame, exact: DataFrame, timing: DataFrame, res: DataFrame,
                             tolerance: float = 0.01) -> DataFrame:
    zero = F.lit(0).cast(TOTAL)
    ob = (opening.select("entity_id", code_key("account_code").alias("code"),
                         (nz("opening_debit") - nz("opening_credit")).alias("net"))
          .join(banks.select("entity_id", "code"), ["entity_id", "code"], "left_semi")
          .groupBy("entity_id").agg(F.sum("net").cast(TOTAL).alias("opening")))
    book_sum = books.groupBy("entity_id").agg(F.sum("amount").cast(TOTAL).alias("book_sum"))
    last = (bank_lines.where(F.col("date").isNotNull() & F.col("bank_balance").isNotNull())
            .groupBy("entity_id", "bank_account")
            .agg(F.max_by("bank_balance", F.struct("date", "line_id")).alias("bal"))
            .groupBy("entity_id").agg(F.sum("bal").cast(TOTAL).alias("statement_balance")))
    r = res.groupBy("entity_id").agg(
        F.sum(F.when(F.col("side") == "books_only", F.col("amount"))).cast(TOTAL).alias("books_only_total"),
        F.sum(F.when(F.col("side") == "statement_only", F.col("amount"))).cast(TOTAL).alias("statement_only_total"),
        F.count(F.when(F.col("side") == "books_only", 1)).alias("books_only"),
        F.count(F.when(F.col("side") == "statement_only", 1)).alias("statement_only"),
    )
    ex = exact.groupBy("entity_id").agg(F.count(F.lit(1)).alias("exact_pairs"))
    tm = timing.groupBy("entity_id").agg(F.count(F.lit(1)).alias("timing_pairs"))
    ents = books.select("entity_id").unionByName(stmts.select("entity_id")).distinct()
    j = (ents.join(ob, "entity_id", "left").join(book_sum, "entity_id", "left").join(last, "entity_id", "left")
         .join(r, "entity_id", "left").join(ex, "entity_id", "left").join(tm, "entity_id", "left"))
    opening_c = F.coalesce("opening", zero)
    book_balance = (opening_c + F.coalesce("book_sum", zero)).cast(TOTAL)
    stmt_bal = F.coalesce("statement_balance", zero)
    bo_t, so_t = F.coalesce("books_only_total", zero), F.coalesce("statement_only_total", zero)
    derived = (book_balance - bo_t + so_t).cast(TOTAL)
    unexplained = (derived - stmt_bal).cast(TOTAL)

    def cnt(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return j.select(
        "entity_id", opening_c.alias("opening"), book_balance.alias("book_balance"), stmt_bal.alias("statement_balance"),
        bo_t.alias("books_only_total"), so_t.alias("statement_only_total"), derived.alias("derived"),
        unexplained.alias("unexplained"), (F.abs(unexplained) <= tolerance).alias("reconciled"),
        cnt("exact_pairs").alias("exact_pairs"), cnt("timing_pairs").alias("timing_pairs"),
        cnt("books_only").alias("books_only"), cnt("statement_only").alias("statement_only"),
    )
