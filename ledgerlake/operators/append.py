"""Duplicate classes of incoming ledger rows and order-aware appending.

Incoming rows are compared with the entity's existing ledger on a core key
(date, code, debit, credit; null date equals null date) and on the full key
(core + voucher_no + narration, trimmed and lower-cased).  The existing
ledger is first semi-joined to the incoming core keys, so only matching
postings are shuffled, however large the ledger.

Appending several files in upload order is order-dependent, but it has a
closed form: a row is Confirmed when its full key is in the ledger or
appears in an earlier file (that earlier row was appended), and Possible when
its core key is in the ledger or belongs to a row appended from an earlier
file.  So the whole sequence is one set of aggregations, not a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import null_safe_join

from ledgerlake.functions.columns import MONEY, code_key, parse_amount, parse_date

CORE = ["entity_id", "date", "code", "dr", "cr"]
FULL = CORE + ["v", "n"]


def _text_key(c):
    return F.coalesce(F.lower(F.trim(c)), F.lit(""))


def incoming_rows(landed_gl: DataFrame) -> DataFrame:
    """Typed incoming rows keyed for comparison (blank codes left out)."""
    return landed_gl.select(
        "file_id", "line_no", "entity_id", "txn_no", "voucher_no", "account_name", "narration",
        parse_date("date").alias("date"), code_key("account_code").alias("code"),
        F.coalesce(parse_amount("debit"), F.lit(0).cast(MONEY)).alias("dr"),
        F.coalesce(parse_amount("credit"), F.lit(0).cast(MONEY)).alias("cr"),
        _text_key(F.col("voucher_no")).alias("v"), _text_key(F.col("narration")).alias("n"),
    ).where(F.col("code") != "")


def existing_rows(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "entity_id", "date", code_key("account_code").alias("code"),
        F.coalesce("debit", F.lit(0).cast(MONEY)).alias("dr"), F.coalesce("credit", F.lit(0).cast(MONEY)).alias("cr"),
        _text_key(F.col("voucher_no")).alias("v"), _text_key(F.col("narration")).alias("n"),
    )


def ledger_matches(incoming: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct full keys and core keys of the ledger that incoming rows hit."""
    ex = null_safe_join(existing_rows(ledger), incoming.select(*CORE).distinct(), CORE, "left_semi")
    full = ex.select(*FULL).distinct().withColumn("in_ledger_full", F.lit(True))
    core = ex.select(*CORE).distinct().withColumn("in_ledger_core", F.lit(True))
    return full, core


def classify_incoming(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """dup_class per incoming row against the existing ledger only."""
    full, core = ledger_matches(incoming, ledger)
    j = null_safe_join(null_safe_join(incoming, full, FULL, "left"), core, CORE, "left")
    cls = (F.when(F.col("in_ledger_full"), "Confirmed").when(F.col("in_ledger_core"), "Possible").otherwise("New"))
    return j.withColumn("dup_class", cls)


def classify_in_order(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """dup_class per row when files (column ``file_order``) are appended one
    after another, each compared with the ledger plus earlier appended rows
    (New and Possible rows are appended, Confirmed ones are not)."""
    full, core = ledger_matches(incoming, ledger)
    rows = null_safe_join(null_safe_join(incoming, full, FULL, "left"), core, CORE, "left")
    rows = rows.withColumn("in_ledger_full", F.coalesce("in_ledger_full", F.lit(False))).withColumn(
        "in_ledger_core", F.coalesce("in_ledger_core", F.lit(False)))
    first_full = rows.groupBy(*FULL).agg(F.min("file_order").alias("first_full"))
    # A full key not in the ledger is appended from the first file holding it.
    appended_core = (
        rows.where(~F.col("in_ledger_full")).groupBy(*FULL).agg(F.min("file_order").alias("o"))
        .groupBy(*CORE).agg(F.min("o").alias("first_append"))
    )
    r = null_safe_join(null_safe_join(rows, first_full, FULL, "left"), appended_core, CORE, "left")
    confirmed = F.col("in_ledger_full") | (F.col("first_full") < F.col("file_order"))
    possible = F.col("in_ledger_core") | F.coalesce(F.col("first_append") < F.col("file_order"), F.lit(False))
    return r.withColumn("dup_class", F.when(confirmed, "Confirmed").when(possible, "Possible").otherwise("New"))
