"""Jobs that run the text operators over whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe_codec, decontamination, filter_audit, language_id, line_quality, mixing, repeated_passages, simhash, token_alignment, token_store, toxicity
from ledgerlake.llm.folds import fold
from ledgerlake.llm.scratch import shared_folder, written
from ledgerlake.llm.tokenizer_files import read_tokenizer
from ledgerlake.operators.numbering import numbered


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Encodes every document with the word-end vocabulary and decodes it again; digests of both."""
    both = bpe_codec.encode(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), decoded=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words and more that documents share, exactly or nearly."""
    return repeated_passages.repeated_passages(table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Line-first quality verdict on every document."""
    found = line_quality.line_quality(table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    learn = fold("doc_id", 5) != 0
    weights = toxicity.train(docs.where(learn), labels.where(learn))
    return toxicity.toxicity(docs, weights).select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return simhash.near_duplicates(table(spark, base, "documents"), words=3, bits=3).select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = table(spark, base, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language_id.identify(docs, *language_id.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, with other numbers and names too."""
    return decontamination.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents' tokens in directly addressable files and reads them back."""
    path = shared_folder(spark)
    token_store.write_tokens(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix half as large again as the corpus takes of each document; no source is repeated more than twice."""
    sizes = written(mixing.document_sizes(table(spark, base, "documents")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], "place", shared_folder(spark))
    weights = F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("place") - 1) % 3 + 1).cast("int"))
    sources = written(sources.select("source", "source_size", weights.alias("weight")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return mixing.take(sizes, mixing.water_filled(sources, 1.5 * total, epochs=2)).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    index = written(token_alignment.link_index(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces))
    return token_alignment.document_links(index, token_alignment.pair_counts(index, pieces), pieces).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes in every order of them, by source."""
    return filter_audit.audit(table(spark, base, "documents"), table(spark, base, "labels"))
