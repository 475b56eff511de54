"""Control jobs over the whole ledger of every entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import controls as c
from ledgerlake.plans.common import Job, write_version


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return Job(spark, base).t.ledger_lines


def ctl_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return c.duplicate_postings(_ledger(spark, base))


def ctl_outliers(spark: SparkSession, base: str) -> DataFrame:
    return c.statistical_outliers(_ledger(spark, base))


def ctl_round_numbers(spark: SparkSession, base: str) -> DataFrame:
    return c.round_numbers(_ledger(spark, base))


def ctl_weekend(spark: SparkSession, base: str) -> DataFrame:
    return c.weekend_postings(_ledger(spark, base))


def ctl_backdated(spark: SparkSession, base: str) -> DataFrame:
    return c.backdated_postings(_ledger(spark, base))


def ctl_manual_journals(spark: SparkSession, base: str) -> DataFrame:
    return c.manual_journals(_ledger(spark, base))


def ctl_unusual_combo(spark: SparkSession, base: str) -> DataFrame:
    return c.unusual_combinations(_ledger(spark, base))


def unbalanced_journals(spark: SparkSession, base: str) -> DataFrame:
    return c.unbalanced_journals(_ledger(spark, base))


def dual_sided(spark: SparkSession, base: str) -> DataFrame:
    return c.dual_sided(_ledger(spark, base))


def dual_sided_journals(spark: SparkSession, base: str) -> DataFrame:
    return c.dual_sided_journals(_ledger(spark, base))


def recast_impact(spark: SparkSession, base: str) -> DataFrame:
    return c.recast_impact(_ledger(spark, base))


def account_zscores(spark: SparkSession, base: str) -> DataFrame:
    return c.account_zscores(_ledger(spark, base))


def control_summary(spark: SparkSession, base: str) -> DataFrame:
    """All controls per entity; the findings table (one row per flagged line
    or voucher) is written partitioned by test, then counted."""
    job = Job(spark, base)
    ledger = job.t.ledger_lines
    findings = write_version(c.control_findings(ledger), job.out("control_findings"), ["test"])
    return c.control_summary(ledger, findings)
