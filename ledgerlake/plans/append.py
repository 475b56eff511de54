"""Append jobs: duplicate classes of uploaded ledger rows, selection of
rows to append, and the restart-safe append itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY
from ledgerlake.operators.append import classify_in_order, classify_incoming, incoming_rows
from ledgerlake.operators.trial_balance import trial_balance
from ledgerlake.operators.uploads import fingerprints
from ledgerlake.plans.common import write_version
from ledgerlake.plans.uploads import UploadInputs, all_uploads
from ledgerlake.sources.appended import AppendedLines, extended_ledger
from ledgerlake.sources.tables import read_table

APPEND_COLUMNS = ["file_id", "line_no", "entity_id", "txn_no", "voucher_no", "date", "code", "debit", "credit",
                  "narration", "dup_class"]


def detect_duplicates(spark: SparkSession, base: str) -> DataFrame:
    u = UploadInputs(spark, base)
    return classify_incoming(incoming_rows(u.gl), u.t.ledger_lines).select("file_id", "line_no", "dup_class")


def appendable_files(u: UploadInputs) -> DataFrame:
    """Ledger files that pass the gate and are the first upload of their content."""
    gate = u.gate().where(~F.col("blocked")).select("file_id")
    first = fingerprints(u.files).where(F.col("earlier_uploads") == 0).select("file_id")
    return gate.join(first, "file_id")


def append_selection(spark: SparkSession, base: str, include_possible: bool = True,
                     include_confirmed: bool = False) -> DataFrame:
    u = UploadInputs(spark, base)
    classes = ["New"] + (["Possible"] if include_possible else []) + (["Confirmed"] if include_confirmed else [])
    inc = incoming_rows(u.gl).join(appendable_files(u), "file_id", "left_semi")
    return classify_incoming(inc, u.t.ledger_lines).where(F.col("dup_class").isin(classes)).select(
        "file_id", "line_no", "dup_class")


def append_files(u: UploadInputs, store: AppendedLines, base: str) -> None:
    """Appends the New and Possible rows of the files in ``u`` that pass the gate, in (uploaded_at, file_id) order.

    Files appended before are left out, and so is content that was appended or
    sent earlier in another file.  Every file gets a record of its outcome.
    """
    before, order = store.files.read(), F.struct("uploaded_at", "file_id")
    done = store.rows.read().select("file_id").union(before.where("outcome = 'appended'").select("file_id")).distinct().withColumn("done", F.lit(True))
    hashed = u.files.select("file_id", "uploaded_at", F.sha2("content", 256).alias("file_hash"), order.alias("file_order"))
    known = before.select("file_hash", order.alias("other"), (F.col("outcome") == "appended").alias("taken"))
    sent = known.unionByName(hashed.select("file_hash", F.col("file_order").alias("other"), F.lit(False).alias("taken")))
    first = sent.groupBy("file_hash").agg(F.min("other").alias("first"), F.bool_or("taken").alias("taken"))
    outcome = (F.when(F.col("done"), "appended").when(F.col("blocked").isNull(), "no ledger").when(F.col("blocked"), "blocked")
               .when(F.col("taken") | (F.col("first") < F.col("file_order")), "repeated").otherwise("appended"))
    files = hashed.join(done, "file_id", "left").join(u.gate().select("file_id", "blocked"), "file_id", "left")
    files = write_version(files.join(first, "file_hash").withColumn("outcome", outcome).drop("blocked", "first", "taken"), u.job.out("append_stage"))
    incoming = incoming_rows(u.gl).join(files.where("outcome = 'appended' and done is null").select("file_id", "uploaded_at", "file_order"), "file_id")
    ledger = read_table(u.job.spark, base, "ledger_lines").unionByName(store.as_ledger())
    rows = classify_in_order(incoming, ledger).where(F.col("dup_class").isin("New", "Possible")).select(
        "file_id", "line_no", "entity_id", "txn_no", "voucher_no", "date", "code", "account_name",
        F.col("dr").cast(MONEY).alias("debit"), F.col("cr").cast(MONEY).alias("credit"), "narration", "dup_class", "uploaded_at")
    counts = store.rows.append(rows).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_appended"))
    records = files.join(before.select("file_id", "outcome"), ["file_id", "outcome"], "left_anti").join(counts, "file_id", "left")
    store.files.append(records.select(
        "file_id", "file_hash", "uploaded_at", "outcome", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
        F.current_timestamp().alias("recorded_at")))


def append_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Appends user uploads and period deliveries to the ledger and rebuilds the trial balances of touched entities.

    Jobs see the appended lines in a session with ``spark.ledgerlake.ledger.appended`` true.
    """
    u = UploadInputs(spark, base, all_uploads)
    store = AppendedLines(spark, base)
    append_files(u, store, base)
    result = store.rows.read().join(u.files.select("file_id"), "file_id", "left_semi")
    touched = result.select("entity_id").distinct()
    tb = trial_balance(extended_ledger(spark, base).join(touched, "entity_id", "left_semi"),
                       u.t.opening_balances.join(touched, "entity_id", "left_semi"))
    write_version(tb, u.job.out("trial_balance_appended"), ["entity_id", "fiscal_year"])
    return result.select(*APPEND_COLUMNS)
