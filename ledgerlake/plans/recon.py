"""Bank reconciliation jobs for every entity of a dataset."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import recon as rc
from ledgerlake.operators.classify import classify_accounts
from ledgerlake.operators.trial_balance import trial_balance
from ledgerlake.functions.columns import MONEY, TOTAL, nz
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.numbering import numbered
from ledgerlake.plans.common import Job, write_small_groups, write_version
from ledgerlake.plans.uploads import UploadInputs, bank_rows
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.tables import checkpoint_root


class ReconInputs:
    """Both sides of every entity's bank accounts.

    ``bank_lines`` may stand in for the delivered table, ``entities`` narrow the job down.
    """

    def __init__(self, spark: SparkSession, base: str, tolerance_days: int = 5, bank_lines: DataFrame | None = None, entities: DataFrame | None = None):
        self.job = Job(spark, base)
        t = self.job.t
        self.t = t
        self.bank_lines = t.bank_lines if bank_lines is None else bank_lines
        self.banks = rc.bank_accounts(classify_accounts(t.chart_accounts), t.chart_accounts)
        # Both sides are read by several passes; keep them (spilling to disk
        # when large) instead of re-scanning the ledger for each.
        wanted = lambda df: df if entities is None else df.join(entities, "entity_id", "left_semi")
        self.books = wanted(rc.book_entries(t.ledger_lines, self.banks)).persist(StorageLevel.MEMORY_AND_DISK)
        self.stmts = wanted(rc.statement_entries(self.bank_lines)).persist(StorageLevel.MEMORY_AND_DISK)
        self.tolerance_days = tolerance_days

    def exact(self) -> DataFrame:
        return rc.exact_pairs(self.books, self.stmts)

    def passes(self) -> tuple[DataFrame, DataFrame]:
        """Both passes, with the exact pairs checkpointed to the shared
        checkpoint folder so the timing pass does not recompute them."""
        exact = self.exact().checkpoint()
        return exact, rc.timing_pairs(self.books, self.stmts, exact, self.tolerance_days)


def _inputs(spark, base):
    checkpoint_root(spark)
    return ReconInputs(spark, base)


def bank_accounts(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).banks


def book_entries(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).books


def statement_entries(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).stmts


def recon_exact(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).exact()


def recon_timing(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).passes()[1]


def recon_residuals(spark: SparkSession, base: str) -> DataFrame:
    r = _inputs(spark, base)
    exact, timing = r.passes()
    return rc.residuals(r.books, r.stmts, exact, timing)


def recon_statement(spark: SparkSession, base: str) -> DataFrame:
    r = _inputs(spark, base)
    exact, timing = r.passes()
    res = rc.residuals(r.books, r.stmts, exact, timing)
    return rc.reconciliation_statement(r.books, r.stmts, r.bank_lines, r.t.opening_balances, r.banks, exact,
                                       timing, res)


def reconcile_bank(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: items (one per book and statement entry) and the summary
    per entity, both written; returns the items."""
    return write_reconciliation(_inputs(spark, base), "recon")


def write_reconciliation(r: ReconInputs, name: str) -> DataFrame:
    exact, timing = r.passes()
    timing = timing.checkpoint()
    items = rc.reconciliation_items(r.books, r.stmts, exact, timing)
    res = rc.residuals(r.books, r.stmts, exact, timing)
    summary = rc.reconciliation_statement(r.books, r.stmts, r.bank_lines, r.t.opening_balances, r.banks, exact,
                                          timing, res)
    written = write_version(items, r.job.out(f"{name}_items"), ["entity_id"])
    write_small_groups(summary, r.job.out(f"{name}_summary"), ["entity_id"])
    r.books.unpersist()
    r.stmts.unpersist()
    return written.select(
        "entity_id", "side", "entry_id", "bucket", "partner_id", "amount")


IMPORTED = "file_id bigint, line_no int, entity_id bigint, date date, narration string, amount decimal(28,2), balance decimal(28,2)"
MOVEMENT = ["entity_id", "date", "amount", "balance", "words"]
#: Imported lines are numbered behind all delivered ones.
IMPORTED_LINES = 1 << 62


def imported_lines(job: Job) -> tuple[StoredTable, StoredTable]:
    """Bank lines added from uploaded statements, and a record of each file."""
    return (StoredTable(job.spark, job.out("imported_bank_lines/rows"), IMPORTED),
            StoredTable(job.spark, job.out("imported_bank_lines/files"), "file_id bigint, rows_added bigint, recorded_at timestamp"))


def extended_bank_lines(job: Job) -> DataFrame:
    """Delivered bank lines and imported ones.

    An imported line belongs to its entity's bank account if there is only one;
    otherwise its account is unknown, and its balance is not one of the account's.
    """
    lines = job.t.bank_lines
    accounts = lines.groupBy("entity_id").agg(F.min("bank_account").alias("bank_account"), (F.min("bank_account") == F.max("bank_account")).alias("only"))
    known = F.coalesce("only", F.lit(False))
    # Counted instead of made from the file's key, which may take all 64 bits.
    imported = numbered(imported_lines(job)[0].read(), [F.col("file_id"), F.col("line_no")], "number", job.out(f"imported_bank_lines/numbered/{uuid.uuid4().hex}"))
    added = imported.join(accounts, "entity_id", "left").select(
        (F.lit(IMPORTED_LINES) + F.col("number")).alias("line_id"), "entity_id",
        F.when(known, F.col("bank_account")).alias("bank_account"), "date", F.lit(None).cast("string").alias("reference"), "narration",
        F.greatest(-F.col("amount"), F.lit(0)).cast(MONEY).alias("bank_debit"), F.greatest("amount", F.lit(0)).cast(MONEY).alias("bank_credit"),
        F.when(known, F.col("balance")).cast(MONEY).alias("bank_balance"))
    return lines.select(added.columns).unionByName(added)


def import_bank_statements(spark: SparkSession, base: str) -> DataFrame:
    """Adds the movements of uploaded bank statements that are not known yet, and reconciles the touched entities anew.

    Rows are committed before the record of their files; a run after a stop finds
    them and adds no file twice.
    """
    u = UploadInputs(spark, base)
    store, files = imported_lines(u.job)
    words = F.lower(F.trim("narration")).alias("words")
    done = store.read().select("file_id").union(files.read().select("file_id")).distinct()
    order = u.files.select("file_id", F.struct("uploaded_at", "file_id").alias("sent"))
    landed = bank_rows(u).where("amount is not null").join(done, "file_id", "left_anti").join(order, "file_id").withColumn("words", words)
    amount = (nz("bank_credit") - nz("bank_debit")).cast(TOTAL).alias("amount")
    held = u.t.bank_lines.select("entity_id", "date", amount, F.col("bank_balance").cast(TOTAL).alias("balance"), words)
    held = held.union(store.read().select("entity_id", "date", "amount", "balance", words))
    first = landed.groupBy(*MOVEMENT).agg(F.min("sent").alias("first"))
    new = null_safe_join(null_safe_join(landed, first, MOVEMENT), held, MOVEMENT, "left_anti").where(F.col("sent") == F.col("first"))
    rows = store.append(new.select("file_id", "line_no", "entity_id", "date", "narration", "amount", "balance"))
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_added"))
    statements = u.info.where("detected_type = 'bank_statement'").select("file_id").join(files.read(), "file_id", "left_anti")
    files.append(statements.join(counts, "file_id", "left").fillna(0, ["rows_added"]).withColumn("recorded_at", F.current_timestamp()))
    result = rows.join(u.files.select("file_id"), "file_id", "left_semi")
    checkpoint_root(spark)
    touched = result.select("entity_id").distinct()
    write_reconciliation(ReconInputs(spark, base, bank_lines=extended_bank_lines(u.job), entities=touched), "recon_imported")
    return result


def gl_bank_balance(spark: SparkSession, base: str) -> DataFrame:
    r = _inputs(spark, base)
    tb = trial_balance(r.t.ledger_lines, r.t.opening_balances)
    return (tb.join(r.banks.select("entity_id", "code"), ["entity_id", "code"], "left_semi")
            .groupBy("entity_id", "fiscal_year")
            .agg(F.sum(F.col("closing_debit") - F.col("closing_credit")).cast(TOTAL).alias("balance"),
                 F.count(F.lit(1)).alias("accounts")))
