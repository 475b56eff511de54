"""Prepares the documents of a corpus for training a language model.

Each stage reads what the stage before wrote: quality rules, near-duplicates,
repeated passages, benchmark questions, token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe_codec, decontamination, line_quality, repeated_passages, simhash
from ledgerlake.llm.scratch import written
from ledgerlake.llm.tokenizer_files import read_tokenizer


def measured(docs: DataFrame) -> DataFrame:
    """Sets ``n_chars`` to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes failing lines, and documents that lose too much or fail as a whole."""
    return measured(line_quality.cleaned_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return simhash.one_of_each(docs, simhash.near_duplicates(docs, words=3, bits=3))


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds."""
    return measured(repeated_passages.without_copies(docs, repeated_passages.repeated_passages(docs)))


def benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark question."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts that are left."""
    spec = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe_codec.encode(docs, spec)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_text),
    ("benchmark questions", benchmark_questions),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
