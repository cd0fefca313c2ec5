"""Ready-made jobs over the text tables of a data folder: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``conversations``
as ``<name>.parquet``. Tokenizer files are looked up in ``tokenizers``, by default the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidecast.llm import (bpe, decontamination, hard_negatives, language_id, line_dedup, near_duplicates, packing,
                          quality_classifier, quality_rules, token_counts, warc, whitening)
from tidecast.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_hash(parts: int) -> Column:
    """A stable share of documents: the checksum of the id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(_id_hash(5) != 0)
    model = quality_classifier.fit_quality(docs.where(_id_hash(5) != 0), labels)
    scores = quality_classifier.score_quality(docs, model)
    return scores.select("doc_id", (_id_hash(5) == 0).alias("held_out"), "score", "predicted")


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def identify_document_languages(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is known."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(_id_hash(4) != 2), _tokenizer("piece_bpe_32k.model", tokenizers))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_id_hash(4) == 2).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared scratch folder and describes the records read back."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the cleaning rules for every document."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "left_share")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of every document, and which of them repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document contains."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    pieces = packing.cut_texts(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    return packing.place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that look much like an anchor, but bear another label, for a fiftieth of all vectors as anchors.

    Every seventh vector gets a wrong label first, as labels collected by hand have errors too.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", noisy)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
