"""Drawing documents that resemble a target text collection, by importance weights of hashed n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import expect_long_texts, written
from netpulse.llm.spans import byte_set, word_spans
from netpulse.llm.text import plain_bytes, row_slices, text_buffers

LONGEST_FEATURE = 3
BLANK = byte_set(" ")
# Rows that one task sorts; a segment between two splitters holds at most twice as many.
SEGMENT_ROWS = 4_000_000


class Crc:
    """CRC-32 of joined strings from those of their parts.

    A string's checksum is that of its front, moved on by the length of the rest, xor that of the rest.
    Moving on is linear, so for each length it is four lookups, one for each byte of the checksum.
    """

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.tables = np.zeros((0, 4, 256), np.uint32)

    @staticmethod
    def _table(length: int) -> np.ndarray:
        zeros = bytes(length)
        moved = [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
        table = np.zeros((4, 256), np.uint32)
        for bit, value in enumerate(moved):
            table[bit // 8, (np.arange(256) >> bit % 8 & 1).astype(bool)] ^= np.uint32(value)
        return table

    def rows_of(self, lengths: np.ndarray) -> np.ndarray:
        """The table row of each length."""
        distinct, at = np.unique(lengths, return_inverse=True)
        new = [n for n in distinct.tolist() if n not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.tables), len(self.tables) + len(new))))
            self.tables = np.concatenate([self.tables, np.stack([self._table(n) for n in new])])
        return np.array([self.rows[n] for n in distinct.tolist()], np.int64)[at]

    def joined(self, front: np.ndarray, rest: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Checksums of ``front`` followed by ``rest``, whose lengths have the table rows ``rows``."""
        out = rest.copy()
        for byte in range(4):
            out ^= self.tables[rows, byte, front >> np.uint32(8 * byte) & np.uint32(255)]
        return out


def feature_buckets(texts: pa.Array, buckets: int, crc: Crc) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For runs of one, two and three words the bucket of each run and its text, and the words of each text.

    Words are runs of bytes other than ASCII punctuation, white space and control characters, with
    A-Z lower-cased. A run's bucket comes from the checksum of its words joined by blanks.
    """
    raw, at = text_buffers(texts)
    plain = plain_bytes(raw)
    words = word_spans(plain, at, BLANK)
    n = len(words.begin)
    # Every distinct word is checksummed once, alone and with the blank that joins it to the one before.
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    text = plain.tobytes()
    distinct = [text[a:b] for a, b in zip(words.begin[first].tolist(), words.end[first].tolist())]
    alone = np.array([zlib.crc32(w) for w in distinct], np.uint32)[which]
    joined = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)[which]
    moves = crc.rows_of(words.end[first] - words.begin[first] + 1)[which]
    run, found = alone, []
    for more in range(LONGEST_FEATURE):
        if more:
            run = crc.joined(run[: max(0, n - more)], joined[more:], moves[more:])
        whole = words.row[more:] == words.row[: max(0, n - more)]
        found.append(((run[whole] % np.uint32(buckets)).astype(np.int64), words.row[more:][whole]))
    return found, np.bincount(words.row, minlength=len(texts))


def feature_counts(texts: DataFrame, text_column: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one sum a bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, crc = np.zeros(buckets, np.int64), Crc()
        for batch in batches:
            for some in row_slices(batch, "text"):
                for found, _ in feature_buckets(some.column(0), buckets, crc)[0]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    sums = (texts.select(F.col(text_column).alias("text")).mapInArrow(counted, "bucket bigint, features bigint")
            .groupBy("bucket").agg(F.sum("features").alias("features")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["features"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the id, in thousandths: adding it and taking the highest is a weighted draw."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def weighted_documents(docs: DataFrame, target: DataFrame, buckets: int, seed: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    expect_long_texts(docs.sparkSession)
    gains = bucket_gains(feature_counts(docs, text_column, buckets), feature_counts(target, text_column, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = Crc()
        for batch in batches:
            for some in row_slices(batch, "text"):
                runs, words = feature_buckets(some.column(1), buckets, crc)
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight = sum(np.bincount(row, gains[found], len(words)) for found, row in runs)
                features = sum(np.maximum(words - more, 0) for more in range(LONGEST_FEATURE))
                yield pa.record_batch([some.column(0), pa.array(words), pa.array(features), pa.array(weight.astype(np.int64))],
                                      ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(weighed, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")
    return found.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def rank_highest(rows: DataFrame, percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, ... for the given percentage of highest scores, ties to the smaller id; null for the others.

    Parallel sorting by regular sampling: every partition is sorted by itself and gives its score at
    regular distances; evenly spaced ones of all these are the splitters. The rows between two splitters meet in
    one task, which merges and counts them, and the sizes of the segments before give the first rank.
    Segments without drawn rows stay where they are. ``rows`` is a stored table (doc_id, score, ...).
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("run")).count()
    count, runs = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.greatest(F.count("run"), F.lit(1))).first()
    take = count * percent // 100
    step = max(1, segment_rows // runs)
    # The low 33 bits of this id number a partition's rows, here in sorted order.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    samples = rows.select("score").sortWithinPartitions(F.col("score").desc()).select("score", place.alias("place"))
    scores = np.sort(-samples.where(F.col("place") % step == 0).select("score").toArrow()["score"].to_numpy())
    splitters = np.unique(scores[runs::runs])

    @F.pandas_udf("int")
    def segment(score: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, -score.to_numpy()).astype(np.int32))

    cut = written(rows.withColumn("segment", segment("score")), "score-segments")
    before, so_far = [], 0
    for number, size in sorted(map(tuple, cut.groupBy("segment").count().collect())):
        if so_far < take:
            before.append((number, so_far))
        so_far += size
    firsts = F.broadcast(rows.sparkSession.createDataFrame(before, "segment int, before bigint"))
    order = Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    rank = F.col("before") + F.row_number().over(order)
    ranked = cut.join(firsts, "segment").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))
    others = cut.join(firsts, "segment", "left_anti").withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.select(*rows.columns, "rank").union(others.select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the texts of ``target``.

    A document's features are its runs of one to three words, hashed to ``buckets``. A bucket's gain is 1000
    times the log of how much more frequent it is in the target than in ``docs``; ``weight`` is the sum over the document's
    features. ``score`` adds noise from a hash of the id, so the highest scores are a draw without replacement
    by weight, and a rerun draws the same. Only documents of at least ``min_words`` words are drawn.

    Returns one row per row of ``docs``: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest score,
    null if not drawn). Null and empty texts have no features and weight 0; a null id counts as an
    empty one and comes first among ties; repeated rows are all ranked; other columns are ignored.
    """
    scored = written(weighted_documents(docs, target, buckets, seed, id_column, text_column), "scored-documents")
    long, short = scored.where(F.col("n_words") >= min_words), scored.where(F.col("n_words") < min_words)
    ranked = rank_highest(long, percent, segment_rows).union(short.withColumn("rank", F.lit(None).cast("bigint")))
    return ranked.select(F.col("doc_id").alias(id_column), "n_features", "weight", "score", "rank")
