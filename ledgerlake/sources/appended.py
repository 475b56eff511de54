"""Ledger lines that were appended from uploaded files, and what became of each file.

Rows are committed before the record of their files.  A job that stops in between
finds the rows again, so a file is never appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.tables import output_root, read_table

ROWS = (
    "file_id bigint, line_no int, entity_id bigint, txn_no string, voucher_no string, date date, code string, "
    "account_name string, debit decimal(18,2), credit decimal(18,2), narration string, dup_class string, uploaded_at timestamp_ntz"
)
FILES = "file_id bigint, file_hash string, uploaded_at timestamp_ntz, outcome string, rows_appended bigint, recorded_at timestamp"


class AppendedLines:
    """The rows appended to one ledger, and a record of each file that was considered."""

    def __init__(self, spark: SparkSession, base: str, name: str = "appended_ledger"):
        root = f"{output_root(spark, base)}/{name}"
        self.rows = StoredTable(spark, f"{root}/rows", ROWS)
        self.files = StoredTable(spark, f"{root}/files", FILES)

    def as_ledger(self) -> DataFrame:
        """The rows in the ledger's form.  Their line keys are negative, so they never equal a posted line's."""
        key = -(F.col("file_id") * F.lit(1 << 31) + F.col("line_no"))
        return self.rows.read().select(
            key.alias("row_id"), "entity_id", "txn_no", "voucher_no", "date", F.lit(None).cast("date").alias("post_date"),
            F.col("code").alias("account_code"), "account_name", "debit", "credit", "narration", F.lit("import").alias("source"),
            F.col("uploaded_at").alias("loaded_at"))


def extended_ledger(spark: SparkSession, base: str, name: str = "appended_ledger") -> DataFrame:
    """The delivered ledger lines together with those appended from files."""
    return read_table(spark, base, "ledger_lines").unionByName(AppendedLines(spark, base, name).as_ledger())
