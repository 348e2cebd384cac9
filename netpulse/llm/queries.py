"""Corpus queries: each reads the tables under a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import (
    backoff_lm, decontaminate, exact_dedup, html_text, importance, language_id, line_dedup, phrases, repeated_passages, shard_pack, simhash,
    source_mix, token_files,
)
from netpulse.session import new_table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "documents.parquet"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-copy component of every document."""
    groups = simhash.near_duplicates(documents(spark, root), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal one that stays, its group's size and the text's SHA-256."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when the sources weigh 5, 2, 1, 5, ... in name order."""
    return source_mix.mix_sources(documents(spark, root), (5.0, 2.0, 1.0), max_repeats=3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the place and length of the overlap."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return decontaminate.benchmark_overlaps(documents(spark, root), benchmark)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard (0 to 15, nearly equal bytes) and its slot in the shard."""
    placed = shard_pack.balance_shards(documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_id_digest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` and return each document's place, number and checksum from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, new_table_path(spark, "token-ids"), tokenizer, end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the packed files."""
    return token_id_digest(spark, documents(spark, root))


def held_out() -> Column:
    """True for the quarter of all documents that language training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the context trees learn from the other three quarters."""
    docs = documents(spark, root)
    model = language_id.learn_languages(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages.repeated_passages(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean log score of every document's words under the trigram counts of the other documents."""
    return backoff_lm.score_documents(documents(spark, root))


def repeated_line_digest(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them other documents keep instead, and the SHA-256 of the text without those."""
    return line_dedup.line_report(documents(spark, root)).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance weight against the benchmark texts, and the rank of the 5% drawn by it."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    return importance.resample(documents(spark, root), benchmark)


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases whose parts rarely occur without each other, with the counts behind the score."""
    return phrases.collocations(documents(spark, root))
