"""Tables that change as a whole, so that a stopped job leaves the former state.

Rows lie in segments, one folder for each write.  A commit is a single small
file that names the segments the table consists of from then on; readers follow
the newest one.  A job that stops before its commit leaves a folder that nobody
reads.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_if_present

COMMITS = "number bigint, segments array<string>, committed_at timestamp"


class StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def _newest(self) -> tuple[int, list[str]]:
        commits = read_if_present(self.spark, f"{self.path}/commits", COMMITS)
        newest = commits and commits.agg(F.max_by(F.struct("number", "segments"), "number")).first()[0]
        return (newest["number"], list(newest["segments"])) if newest else (0, [])

    def read(self) -> DataFrame:
        """The rows of the newest commit; none before the first."""
        segments = self._newest()[1]
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{s}" for s in segments))

    def append(self, rows: DataFrame) -> DataFrame:
        """Adds ``rows``; returns what the table then holds."""
        return self._commit(rows, keep=True)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Puts ``rows``, which may be read from this table, in place of all others."""
        return self._commit(rows, keep=False)

    def _commit(self, rows: DataFrame, keep: bool) -> DataFrame:
        number, segments = self._newest()
        segment = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{segment}")
        segments = [*segments, segment] if keep else [segment]
        commit = self.spark.createDataFrame([(number + 1, segments, None)], COMMITS).withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return self.read()
