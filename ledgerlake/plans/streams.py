"""Streaming jobs, one per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.streaming import ledger_streams as ls
from ledgerlake.streaming.upload_stream import streaming_append


def stream_tb(spark: SparkSession, base: str) -> DataFrame:
    return ls.running_trial_balance(spark, base)


def stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    return ls.deduplicated_lines(spark, base)


def stream_bank_candidates(spark: SparkSession, base: str) -> DataFrame:
    return ls.bank_candidates(spark, base)


def window_controls(spark: SparkSession, base: str) -> DataFrame:
    return ls.daily_controls(spark, base)


def stream_append(spark: SparkSession, base: str) -> DataFrame:
    return streaming_append(spark, base)
