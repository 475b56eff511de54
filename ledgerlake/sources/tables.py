"""Readers for the ledger tables and the shared output location.

Tables are Parquet datasets named ``<name>.parquet`` under one base path.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = [
    "ledger_lines",
    "chart_accounts",
    "opening_balances",
    "bank_lines",
    "budget_lines",
    "open_items",
    "upload_files",
    "mapping_decisions",
    "reference_accounts",
    "scenario_cases",
    "period_exports",
]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a dataset directory."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Tables:
    """Lazy accessor: ``Tables(spark, base).ledger_lines`` etc.

    With the session setting ``spark.ledgerlake.ledger.appended`` true, the
    ledger includes the lines that were appended from uploaded files.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LEDGER_TABLES:
            raise AttributeError(name)
        if name == "ledger_lines" and self.spark.conf.get("spark.ledgerlake.ledger.appended", "false") == "true":
            from ledgerlake.sources.appended import extended_ledger

            return extended_ledger(self.spark, self.base)
        return read_table(self.spark, self.base, name)


def output_root(spark: SparkSession, base: str) -> str:
    """Shared folder for tables a job writes about the dataset at ``base``.

    Taken from ``spark.ledgerlake.output.dir`` when set, else from the
    session's warehouse directory; one sub-folder per input dataset so runs
    over different inputs never mix.
    """
    root = spark.conf.get("spark.ledgerlake.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return f"{root}/ledgerlake/{os.path.basename(base.rstrip('/'))}-{tag}"


def checkpoint_root(spark: SparkSession) -> str:
    """Stable shared checkpoint folder: the session's ``spark.checkpoint.dir``.

    When the session names none (local runs, tests), a folder next to the
    warehouse is used.  The SparkContext checkpoint directory is registered
    under it when unset, so ``DataFrame.checkpoint`` works too.
    """
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if ckpt.startswith("file:"):
        ckpt = ckpt[len("file:"):]
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(ckpt.rstrip("/") + "/rdd")
    return ckpt.rstrip("/")
