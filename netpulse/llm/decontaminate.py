"""Finding benchmark passages in training documents, also where some words were replaced."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import expect_long_texts, return_free_memory, written
from netpulse.llm.text import hash_words, row_slices, window_hashes
from netpulse.operators.util import small_side

# Words that a seed reads, as distances from its position; the others may differ. Any 13 words with
# 2 replaced, 15 with 3 and 20 with 4 still agree on one of these seeds somewhere.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4))
# Words compared on each side of a seed.
REACH = 40
MIN_WORDS = 13
MIN_EQUAL = 0.8
FILTER_BITS = 24


def _filter_places(seeds: np.ndarray) -> Iterator[np.ndarray]:
    for shift in (0, 24):
        yield (seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the ``seed`` column, one bit per flag."""
    places = seeds.select(F.explode(F.array(*[
        F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for shift in (0, 24)])).alias("p"))
    words = places.groupBy((F.col("p") / 32).cast("int").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 32 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    bits[words["w"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def spaced_seeds(rows: DataFrame, id_column: str, text_column: str, side: int, known=None) -> DataFrame:
    """(id, seed, at, around): the seed hashes at every word of every text.

    ``around`` holds short hashes of the words within reach of position ``at``; beyond the text it
    holds ``side``, so that the ends of two texts never count as equal words. With ``known`` (a
    broadcast filter) only seeds that may be in it are returned.
    """
    expect_long_texts(rows.sparkSession)
    source = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words = hash_words(part.column(1), plain=True)
                owner = words.rows
                # Padding between rows: a window never reaches into the next document.
                spot = np.arange(len(owner)) + (owner + 1) * REACH
                codes = np.full(len(owner) + (part.num_rows + 1) * REACH + 1, side, np.uint32)
                codes[spot] = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(2)
                for number, places in enumerate(SEEDS):
                    seeds = window_hashes(words.hashes, places) + np.uint64(number)
                    good = owner[: len(seeds)] == owner[places[-1]:] if len(seeds) else np.zeros(0, bool)
                    if known is not None:
                        for p in _filter_places(seeds):
                            good &= known.value[p]
                    at = np.flatnonzero(good)
                    if not len(at):
                        continue
                    around = codes[spot[at][:, None] + np.arange(-REACH, REACH + 1)]
                    yield pa.record_batch([
                        part.column(0).take(pa.array(owner[at])), pa.array(seeds[at].view(np.int64)),
                        pa.array((at - words.starts[owner[at]]).astype(np.int64)),
                        pa.array([r.tobytes() for r in around], pa.binary())], ["id", "seed", "at", "around"])
        return_free_memory()

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(seeded, f"id {kind}, seed bigint, at bigint, around binary")


def overlap(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For aligned rows of word codes: words left of the middle, length and equal words of the overlap.

    The overlap is the longest run of words around the middle of which at least ``MIN_EQUAL`` are equal.
    """
    same = ours == theirs
    # Running score of equal words; a run is good enough where it does not fall.
    score = np.zeros((len(same), 2 * REACH + 2), np.int64)
    score[:, 1:] = np.cumsum(np.where(same, 100 - round(100 * MIN_EQUAL), -round(100 * MIN_EQUAL)), axis=1)
    good = score[:, None, REACH + 1:] >= score[:, : REACH + 1, None]  # [row, first word, last word]
    good &= same[:, : REACH + 1, None] & same[:, None, REACH:]  # a run begins and ends with equal words
    length = np.where(good, np.arange(REACH + 1)[None, None, :] + REACH + 1 - np.arange(REACH + 1)[None, :, None], 0)
    best = length.reshape(len(same), -1).argmax(axis=1)
    first, last = best // (REACH + 1), best % (REACH + 1) + REACH
    row = np.arange(len(same))
    total = np.zeros((len(same), 2 * REACH + 2), np.int64)
    total[:, 1:] = np.cumsum(same, axis=1)
    return REACH - first, length.reshape(len(same), -1)[row, best], total[row, last + 1] - total[row, first]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that contain a passage of a benchmark item.

    Hashes of fixed word patterns that skip some positions are taken at every word of both sides
    and joined; around each match the words are compared one by one. A passage counts if it has
    at least ``min_words`` words (or all words of a shorter item with at least eight) and four
    fifths of them are equal in place; case and ASCII punctuation are ignored. A filter of fixed
    size, built from the benchmark, keeps seeds that can't match out of the shuffle, whatever the
    size of the benchmark.

    Returns one row per document and item: the two ids, ``start_word``, ``n_words`` and ``equal_words`` of
    the longest overlap. Null and empty texts match nothing, nor do items under eight words. Rows
    with equal ids count as one document; null ids are returned as null; other columns are ignored.
    """
    sizes = F.regexp_count(item_text, F.lit(r"[0-9A-Za-z\x80-\x{10FFFF}]+"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"),
                             sizes.alias("item_words")).where("item_words >= 8")
    wanted = written(spaced_seeds(items.select(F.struct("item", "item_words").alias("item"), "text"), "item", "text", 1)
                     .select(F.col("id.item").alias("item"), F.least(F.lit(min_words), "id.item_words").alias("least"),
                             "seed", F.col("around").alias("theirs")), "benchmark-seeds")
    known = docs.sparkSession.sparkContext.broadcast(seed_filter(wanted))
    found = spaced_seeds(docs, id_column, text_column, 0, known)
    # Stored, so that no task needs two Python workers at once.
    hits = written(found.join(small_side(wanted), "seed").select("id", "item", "least", "at", "around", "theirs"), "seed-hits")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                ours, theirs = (np.frombuffer(b"".join(part.column(i).to_pylist()), np.uint32)
                                .reshape(part.num_rows, -1) for i in (4, 5))
                left, length, equal = overlap(ours, theirs)
                good = pa.array(length >= part.column(2).to_numpy(zero_copy_only=False))
                start = part.column(3).to_numpy(zero_copy_only=False) - left
                yield pa.record_batch([part.column(0), part.column(1), pa.array(start), pa.array(length), pa.array(equal)],
                                      ["id", "item", "start_word", "n_words", "equal_words"]).filter(good)

    kinds = {f.name: f.dataType.simpleString() for f in hits.schema}
    best = hits.mapInArrow(verified, f"id {kinds['id']}, item {kinds['item']}, start_word bigint, n_words bigint, "
                                     "equal_words bigint").groupBy("id", "item").agg(
        F.max(F.struct("n_words", "equal_words", (-F.col("start_word")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column),
                       (-F.col("best.back")).alias("start_word"), "best.n_words", "best.equal_words")
