"""Language-model scores of documents by stupid backoff over trigram counts of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.text import hash_words, mix, plain_bytes, row_slices, text_buffers

BEGIN, END = mix(np.arange(1, 3, dtype=np.uint64))
BACKOFF = 0.4
# Texts are counted in slices, so that words which a slice repeats are sent only once.
PART_BYTES = 8 << 20
# The first bits of a key choose its bucket. Buckets grow in number with the corpus and hold the keys of
# about BUCKET_BYTES of text, so that KEY_BITS more tell all but a few in a million of them apart.
LEAST_BUCKET_BITS = 10
BUCKET_BYTES = 32 << 20
KEY_BITS = 42


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 to 2**64 - 1, compressed byte by byte of equal weight; small ones take little room."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def gram_keys(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many words each text has, and the keys of all trigrams, word pairs and words.

    Each text has two marks before it and one after it. It has a trigram for each word and for its
    end, and one pair and one word more than that, with which its first trigram begins.
    """
    found = [hash_words(part.column(0), plain=True) for part in row_slices(pa.record_batch([texts], ["text"]), "text")]
    hashes, lengths = np.concatenate([f.hashes for f in found]), np.concatenate([np.diff(f.starts) for f in found])
    rows = np.arange(len(texts))
    owner = np.repeat(rows, lengths + 3)
    begin = np.cumsum(lengths + 3) - lengths - 3
    words = np.full(len(owner), BEGIN)
    words[begin + lengths + 2] = END
    words[np.arange(len(hashes)) + 3 * np.repeat(rows, lengths) + 2] = hashes
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    grams = mix(pairs[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:])
    return lengths, [grams[owner[:-2] == owner[2:]], pairs[owner[:-1] == owner[1:]], np.delete(words, begin)]


def _in_row(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each entry's number occurs in its own row."""
    _, place, n = np.unique(row << 32 | at, return_inverse=True, return_counts=True)
    return n[place]


def text_scores(texts: pa.Array, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its words with its end, how many of them are scored as single words, and the sum of all log10 scores.

    ``others`` tells for each distinct key of these texts, in order, how often the rest of the corpus
    has it. Scores of single words still have to be divided by the size of the corpus.
    """
    lengths, keys = gram_keys(texts)
    known, here = np.unique(np.concatenate(keys), return_counts=True)
    everywhere = here + others
    gram, pair, word = (np.searchsorted(known, k) for k in keys)
    first = np.cumsum(lengths + 2) - lengths - 2
    before, middle = (np.delete(x, first + lengths + 1) for x in (pair, word))
    pair, word = np.delete(pair, first), np.delete(word, first)
    row = np.repeat(np.arange(len(texts)), lengths + 1)
    as_gram, as_pair = everywhere[gram] > _in_row(row, gram), everywhere[pair] > _in_row(row, pair)
    uses = np.where(everywhere[word] > _in_row(row, word), everywhere[word], 1)
    score = np.log10(np.where(as_gram, everywhere[gram] / everywhere[before], np.where(
        as_pair, BACKOFF * everywhere[pair] / everywhere[middle], BACKOFF ** 2 * uses)))
    return lengths + 1, np.bincount(row[~as_gram & ~as_pair], minlength=len(texts)), np.bincount(row, score, len(texts))


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each document is in the language of all the others.

    Words are compared without case and punctuation. All words, word pairs and trigrams of all whole
    texts are counted by their hashes. A trigram u v w scores n(u v w) / n(u v). One that no other
    document has backs off to its pair, 0.4 n(v w) / n(v), and that to its last word, 0.16 n(w) / n. A
    word that no other document has scores as if the corpus had it once, however often its own
    document repeats it.

    Each slice of texts sends its distinct keys to buckets chosen by hash, is told how often the
    rest of the corpus has them, and scores its texts. No table of words has to fit into a task,
    and a key that all documents share is sent once a slice.

    Returns one row per id: ``n_words`` (with one for the end of the text) and ``score``, the mean log10
    score of a word. Null or empty texts consist of their end; rows with equal or null ids are
    scored together; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BUCKET_BITS, (size // BUCKET_BYTES).bit_length())
    names = ["slice", "bucket", "keys", "counts", "ids", "sizes", "texts"]
    shape = f"slice bigint, bucket int, keys binary, counts binary, ids array<{kind}>, sizes binary, texts binary"

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        codec = pa.Codec("zstd", 9)
        for batch in batches:
            for part in row_slices(batch, "text", PART_BYTES):
                keys, n = np.unique(np.concatenate(gram_keys(part.column(1))[1]), return_counts=True)
                bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                keys = keys >> np.uint64(64 - bits - KEY_BITS) & np.uint64((1 << KEY_BITS) - 1)
                cuts = list(zip(first, [*first[1:], len(keys)]))
                some = len(cuts)
                yield pa.record_batch([
                    pa.array(np.full(some, number)), pa.array(bucket[first]),
                    pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                    pa.array([packed(n[a:b] - 1) for a, b in cuts], pa.binary()),
                    pa.nulls(some, pa.list_(part.column(0).type)), pa.nulls(some, pa.binary()), pa.nulls(some, pa.binary())], names)
                # The texts travel along, each slice in a bucket of its own choice, to meet the answers.
                raw, at = text_buffers(part.column(1))
                yield pa.record_batch([
                    pa.array([number]), pa.array([int(mix(np.array([number], np.uint64))[0]) >> 64 - bits], pa.int32()),
                    pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                    pa.array([packed(np.diff(at))], pa.binary()),
                    pa.array([codec.compress(plain_bytes(raw).tobytes(), asbytes=True)], pa.binary())], names)
                number += 1

    def answered(rows: pa.Table) -> pa.Table:
        texts, rows = rows.filter(rows["keys"].is_null()), rows.filter(rows["keys"].is_valid())
        if not len(rows):
            return texts
        keys = [np.cumsum(unpacked(x)) for x in rows["keys"].to_pylist()]
        n = np.concatenate([unpacked(x) for x in rows["counts"].to_pylist()]) + 1
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        others = np.bincount(at, n).astype(np.int64)[at] - n
        replies = [packed(x) for x in np.split(others, np.cumsum([len(k) for k in keys])[:-1])]
        rows = rows.set_column(2, "keys", pa.nulls(len(rows), pa.binary())).set_column(3, "counts", pa.array(replies, pa.binary()))
        return pa.concat_tables([rows.cast(texts.schema), texts])

    def scored(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["texts"].is_valid())
        replies = rows.filter(rows["texts"].is_null()).sort_by("bucket")["counts"].to_pylist()
        at = np.concatenate([[0], np.cumsum(unpacked(own["sizes"][0].as_py()))])
        raw = pa.decompress(own["texts"][0].as_py(), int(at[-1]), "zstd")
        texts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), raw])
        found = text_scores(texts, np.concatenate([unpacked(x) for x in replies]))
        return pa.table([own["ids"].combine_chunks().flatten(), *map(pa.array, found)], ["id", "n_words", "n_single", "total"])

    replies = source.mapInArrow(asked, shape).groupBy("bucket").applyInArrow(answered, shape)
    sums = written(replies.groupBy("slice").applyInArrow(scored, f"id {kind}, n_words bigint, n_single bigint, total double")
                   .groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_single", "total")]), "text-scores")
    everything = sums.agg(F.sum("n_words")).first()[0] or 1
    score = (F.col("total") - F.col("n_single") * F.log10(F.lit(float(everything)))) / F.col("n_words")
    return sums.select(F.col("id").alias(id_column), "n_words", score.alias("score"))
