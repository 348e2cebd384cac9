"""Prepares a corpus for training: five stages from raw documents to packed token ids.

Each stage is a function of the session, the documents that the stage before it kept, and the folder
of the tables. ``run`` writes the result of every stage as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import decontaminate, language_id, simhash, source_mix
from netpulse.llm.components import written
from netpulse.llm.queries import documents, token_id_digest

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language labels."""
    model = language_id.learn_languages(docs)
    found = language_id.identify_language(docs.select(F.struct(*docs.columns).alias("whole"), "text"), model)
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    lang = F.coalesce("whole.lang", "lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col("whole")[c].alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    # Id and text together tell rows apart even where ids are null or repeated.
    keyed = docs.select(F.struct(*docs.columns).alias("whole"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    leaks = decontaminate.benchmark_overlaps(keyed.select("key", "text"), benchmark, id_column="key")
    found = written(leaks.select(F.col("key").alias("leak")).distinct(), "leaks")
    return keyed.join(found, F.col("key").eqNullSafe(F.col("leak")), "left_anti").select("whole.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for."""
    return source_mix.repeat_to_mix(docs, (5.0, 2.0, 1.0), max_repeats=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write all texts as packed token ids; return each document's place, length and checksum."""
    return token_id_digest(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_weight),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
