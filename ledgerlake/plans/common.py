"""Building blocks shared by the jobs: typed inputs and table writes."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Tables, output_root, read_if_present


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    Re-runs replace only the partitions they produce (dynamic partition
    overwrite).  Rows are clustered by the partition columns first, so small
    partitions get one file and large ones as many as their size asks for.
    """
    (
        df.hint("rebalance", *map(F.col, partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_version(df: DataFrame, path: str, partition_cols: list[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it back.

    Versions are folders whose names sort by time, so the last one is the
    current table.  Rows of earlier runs never mix with the result, and a
    reader of an earlier version is not disturbed.  Columns keep their types.
    """
    return read_back(df, new_version(df.hint("rebalance", *map(F.col, partition_cols)), path, partition_cols))


def new_version(rows: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Writes ``rows`` as they are dealt over tasks; returns the version's folder."""
    version = f"{path}/version={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition_cols).parquet(version)
    return version


def read_back(df: DataFrame, version: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def dealt_out(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` dealt by ``partition_cols`` over many tasks, however little data there is.

    This suits tables with few rows for each value, such as the accounts of an
    entity-year: their files take longer to create than to fill.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By a hash: rows that are dealt by the columns themselves would stay where they are, which may be one task.
    return df.repartition(tasks, F.xxhash64(*partition_cols))


def write_small_groups(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """``write_version`` for tables with few rows for each value of ``partition_cols``."""
    return read_back(df, new_version(dealt_out(df, partition_cols), path, partition_cols))


def write_ordered(df: DataFrame, path: str, partition_col: str, order: list[str]) -> DataFrame:
    """``write_version`` with the rows in ``order`` within and across the files of each partition."""
    version = f"{path}/version={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.repartitionByRange(partition_col, *order).sortWithinPartitions(partition_col, *order).write.partitionBy(partition_col).parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


class Job:
    """Inputs and output folder of one dataset."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.t = Tables(spark, base)

    def out(self, name: str) -> str:
        return f"{output_root(self.spark, self.base)}/{name}"
