"""Phrases whose words stand together more often than chance would have it, from counts over a whole corpus.

The corpus is parsed into chunks that end where its own words say so: after any three words whose hash
is a multiple of :data:`CHUNK_WORDS`. Copied passages so fall into the same chunks wherever they stand,
and each distinct chunk is counted once, with the number of its occurrences as weight. Chunks overlap by
three words; a run of up to four words belongs to the chunk in which it begins before that overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.hot_keys import join_hot_keys
from netpulse.llm.spans import byte_set, word_spans
from netpulse.llm.text import row_slices, text_buffers, window_hashes

LONGEST = 4
OVERLAP = LONGEST - 1
CHUNK_WORDS = 32
PIECE_END = byte_set(".,;:!?\n\x0b\f\r")
WORD_END = PIECE_END | byte_set(" \t")
# Stored chunks have one blank between words and one line feed between pieces.
STORED_WORD_END = byte_set(" \n")
BLANK, LINE_FEED = 32, 10
# Bits of the filter that tells which shorter phrases are frequent: 16 MB at any size of the corpus.
FILTER_BITS = 1 << 27
SLICE_BYTES = 4 << 20
UNKNOWN_LANGUAGE = "und"
# Phrases above this part of all words are at most a few times its inverse.
HOT_PART = 1 / 10_000


def _chunks(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The row, text and number of own words of each chunk of a batch of texts."""
    raw, at = text_buffers(texts)
    raw = raw + np.where((raw >= 65) & (raw <= 90), np.uint8(32), np.uint8(0))
    words = word_spans(raw, at, WORD_END)
    row, n = words.row, len(words.begin)
    if n == 0:
        return row, [], row
    # Keep one separator before each word: a blank, or a line feed where a piece ends.
    breaks = np.concatenate([[0], np.cumsum(PIECE_END[raw])])
    inner = np.flatnonzero(row[1:] == row[:-1]) + 1
    before = words.begin[inner] - 1
    keep = ~WORD_END[raw]
    keep[before] = True
    raw[before] = np.where(breaks[words.begin[inner]] > breaks[words.end[inner - 1]], LINE_FEED, BLANK)
    place = np.concatenate([[0], np.cumsum(keep)])
    begin, end, text = place[words.begin], place[words.end], raw[keep].tobytes()
    starts = np.ones(n, bool)
    starts[inner] = False
    triggers = np.flatnonzero(window_hashes(words.hashes(), tuple(range(OVERLAP))) % np.uint64(CHUNK_WORDS) == 0)
    starts[triggers[row[triggers] == row[triggers + OVERLAP - 1]]] = True
    first = np.flatnonzero(starts)
    following = np.append(first[1:], n)
    goes_on = np.append(row[first[1:]] == row[first[:-1]], False)
    last = following - 1 + np.where(goes_on, OVERLAP, 0)
    return row[first], [text[a:b] for a, b in zip(begin[first].tolist(), end[last].tolist())], following - first


def parse_chunks(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The distinct chunks of all texts: (lang, chunk, own, times), ``own`` words of which no other chunk counts."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in row_slices(batch, "text"):
                row, chunks, own = _chunks(some.column(1))
                yield pa.record_batch([some.column(0).take(pa.array(row)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(own)],
                                      ["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col(language_column), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(parsed, "lang string, chunk string, own bigint")
    return found.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def count_phrases(chunks: DataFrame, lengths: tuple[int, ...], frequent: Broadcast | None = None, known: int = 0) -> DataFrame:
    """(lang, phrase, hash, words, times) for the phrases of the given lengths in all chunks.

    ``frequent`` is a filter of the phrases of ``known`` words that are frequent. A phrase that contains another
    one can't be frequent either and is left out; the filter lets some of them through.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in row_slices(batch, "chunk", SLICE_BYTES):
                raw, at = text_buffers(some.column(1))
                words, text = word_spans(raw, at, STORED_WORD_END), raw.tobytes()
                n, row = len(words.begin), words.row
                firsts = np.searchsorted(row, np.arange(some.num_rows))
                own = np.arange(n) - firsts[row] < some.column(2).to_numpy()[row]
                times = some.column(3).to_numpy()
                langs = some.column(0).dictionary_encode()
                salt = np.array([_language_hash(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()][row]
                hashes = words.hashes()
                # Whether a word follows the one before it in the same piece.
                joined = np.concatenate([[False], (row[1:] == row[:-1]) & (raw[words.begin[1:] - 1] == BLANK)])

                def hashed(length: int) -> np.ndarray:
                    found = window_hashes(hashes, tuple(range(length)))
                    return found ^ salt[: len(found)]

                if frequent is not None:
                    bit = hashed(known) % np.uint64(FILTER_BITS)
                    good = np.zeros(n + 1, bool)
                    good[: len(bit)] = frequent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
                for length in lengths:
                    key = hashed(length)
                    kept = own[: len(key)].copy()
                    for i in range(1, length):
                        kept &= joined[i: i + len(key)]
                    if frequent is not None:
                        for i in range(length - known + 1):
                            kept &= good[i: i + len(key)]
                    at_word = np.flatnonzero(kept)
                    order = at_word[np.argsort(key[at_word])]
                    if not len(order):
                        continue
                    new = np.flatnonzero(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))
                    one = order[new]
                    phrases = [text[a:b] for a, b in zip(words.begin[one].tolist(), words.end[one + length - 1].tolist())]
                    yield pa.record_batch(
                        [some.column(0).take(pa.array(row[one])), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(key[one].view(np.int64)), pa.array(np.full(len(one), length)), pa.array(np.add.reduceat(times[row[order]], new))],
                        ["lang", "phrase", "hash", "words", "times"])

    found = chunks.select("lang", "chunk", "own", "times").mapInArrow(
        counted, "lang string, phrase string, hash bigint, words bigint, times bigint")
    return found.groupBy("lang", "phrase", "hash", "words").agg(F.sum("times").alias("times"))


def _filter_of(phrases: DataFrame) -> Broadcast:
    """The hashes of ``phrases`` as a broadcast bitmap of :data:`FILTER_BITS` bits."""
    # FILTER_BITS is a power of two, so the low bits of the signed hash are its remainder.
    # Spark numbers bits from 1, and so ranges of them.
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        whole[(part - 1) * len(bits): part * len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(whole)


def frequent_phrases(chunks: DataFrame, min_times: int) -> DataFrame:
    """(lang, phrase, words, times) of all phrases of one to four words that occur at least ``min_times`` times.

    Length by length: a phrase is counted only where the shorter phrases in it are frequent.
    """
    found, shorter, known = None, None, 0
    for lengths in ((1,), (2,), (3, 4)):
        level = written(count_phrases(chunks, lengths, shorter, known).where(F.col("times") >= min_times), "frequent-phrases")
        found = level if found is None else found.union(level)
        if shorter is not None:
            shorter.destroy()
        shorter, known = (None, 0) if LONGEST in lengths else (_filter_of(level), lengths[-1])
    return found.drop("hash")


def _words(phrase: str, first: int, end: int) -> Column:
    """The words of a phrase from number ``first`` up to ``end``, counted from 0."""
    return F.array_join(F.slice(F.split(phrase, " "), first + 1, end - first), " ")


def scored_phrases(frequent: DataFrame, total_words: int) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) for every phrase of two words or more, cut where it scores lowest."""
    phrases = frequent.where("words > 1").withColumnRenamed("times", "a")
    cuts = F.array_compact(F.array(*[
        F.when(F.col("words") > k, F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), part.alias("part")))
        for k in range(1, LONGEST) for side, part in (("l", _words("phrase", 0, k)), ("r", _words("phrase", k, LONGEST)))]))
    parts = written(phrases.select("lang", "phrase", "words", "a", F.explode(cuts).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.*"), "phrase-parts")
    counts = frequent.select("lang", F.col("phrase").alias("part"), "times")
    # How many phrases share a part is at most a small multiple of how often that part occurs.
    met = join_hot_keys(parts, counts, ["lang", "part"], F.col("times") > total_words * HOT_PART)
    sides = [F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("times"))).alias(f"{side}{k}")
             for k in range(1, LONGEST) for side in "lr"]
    wide = met.groupBy("lang", "phrase", "words", "a").agg(*sides)
    score = [F.expr(f"(cast(a as decimal(20,0)) * 2000000) div (cast(l{k} as decimal(20,0)) + cast(r{k} as decimal(20,0)))")
             for k in range(1, LONGEST)]
    options = F.array(*[F.when(F.col(f"l{k}").isNotNull(), F.struct(
        score[k - 1].alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, LONGEST)])
    return wide.withColumn("best", F.array_min(options)).select("lang", "phrase", "words", "a", "best.l", "best.r", "best.score")


def _parts_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases that stand inside a longer one for at least ``percent`` of their occurrences."""
    runs = [(first, end) for first in range(LONGEST - 1) for end in range(first + 2, LONGEST + 1) if end - first < LONGEST]
    inner = F.array(*[F.when((F.col("words") >= end) & (F.col("words") > end - first), _words("phrase", first, end)) for first, end in runs])
    longer = phrases.where("words > 2").select("lang", F.explode(F.array_compact(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("inside"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    return phrases.join(longer, ["lang", "phrase"]).where(exact("inside") * 100 >= exact("a") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, min_times: int = 30, covered_percent: int = 80, top: int = 2000, text_column: str = "text",
                 language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of every language whose parts rarely occur without each other.

    Texts are lower-cased (A-Z) and split at punctuation and line ends into pieces, and these at blanks and tabs into
    words. ``a`` is how often a phrase occurs in all pieces, at least ``min_times``. Cut in two, its parts occur
    ``l`` and ``r`` times, and it scores 2,000,000 a / (l + r), rounded down, at the cut where that is lowest. Phrases of which
    ``covered_percent`` or more stand inside one longer phrase are left out. ``n`` is the number of words of the language.

    Returns (lang, rank, phrase, a, l, r, n, score). Null texts are empty, a null language counts as ``und``, repeated
    rows count each, other columns are ignored; a corpus without frequent phrases gives no rows.
    """
    chunks = written(parse_chunks(docs, text_column, language_column), "chunks")
    languages = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    total = languages.agg(F.sum("n")).first()[0] or 0
    scored = written(scored_phrases(frequent_phrases(chunks, min_times), total), "scored-phrases")
    kept = scored.join(_parts_of_longer(scored, covered_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return best.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
