"""Continuous, restart-safe append of uploaded ledger files.

User uploads and period deliveries are read as one stream of files.  Each
micro-batch appends its files as the batch job does: they are compared with the
ledger and with everything appended by earlier batches.  A batch that is replayed
after a stop finds the files that it appended and leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.append import APPEND_COLUMNS, append_files
from ledgerlake.plans.uploads import UploadInputs
from ledgerlake.sources.appended import AppendedLines
from ledgerlake.streaming.ledger_streams import _run, stream_of

STORE = "stream_append"


def streaming_append(spark: SparkSession, base: str) -> DataFrame:
    def append(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        append_files(UploadInputs(session, base, lambda t: batch), AppendedLines(session, base, STORE), base)

    delivered = stream_of(spark, base, "period_exports").drop("period_end")
    files = stream_of(spark, base, "upload_files").unionByName(delivered)
    _run(files.writeStream.foreachBatch(append), spark, base, STORE)
    return AppendedLines(spark, base, STORE).rows.read().select(*APPEND_COLUMNS)
