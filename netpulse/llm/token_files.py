"""Writing a corpus as files of packed token ids, and reading them back."""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netpulse.llm import packed_ids
from netpulse.llm.components import expect_long_texts, return_free_memory, written
from netpulse.llm.text import SLICE_BYTES, row_slices

FILE_IDS = 2_000_000
# What a worker remembers between slices of text.
CACHED_WORDS = 300_000
CACHED_PARTS = 400_000
LATIN = re.compile("[a-zß-öø-ɏ]+").fullmatch
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer encodes the parts between white space independently, so each distinct part is
    encoded once per task and looked up afterwards. Plain words, without case and punctuation, are encoded
    many at a time and told apart by the end-of-word mark on their last token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, np.uint32) for f in found]

    def _learn_words(self, words: list[str]) -> None:
        some = [words[i: i + 100] for i in range(0, len(words), 100)]
        for own, ids in zip(some, self._ids([" ".join(own) for own in some])):
            cuts = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(cuts) != len(own):
                raise ValueError("the tokenizer does not end every word with one marked token")
            raw = ids.tobytes()
            self.words.update(zip(own, [raw[a:b] for a, b in zip([0, *cuts], cuts)]))

    def learn(self, parts: set[bytes]) -> None:
        """Encode the parts not seen before."""
        # The first words seen are the frequent ones, so they stay when others make room.
        if len(self.known) > CACHED_PARTS:
            self.known = dict(islice(self.known.items(), CACHED_PARTS // 2))
        if len(self.words) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        new = list(parts.difference(self.known))
        texts = b"\n".join(new).decode().split("\n") if new else []
        words = [t.rstrip(string.punctuation) for t in "\n".join(texts).lower().split("\n")]
        # Each word of Latin letters gives one piece, ended by one marked token; what follows it is
        # another piece, unless an apostrophe begins a short ending.
        plain = [LATIN(w) is not None and t[len(w): len(w) + 1] != "'" for w, t in zip(words, texts)]
        self._learn_words(list({w for w, good in zip(words, plain) if good}.difference(self.words)))
        other = [t if not good else t[len(w):] for w, t, good in zip(words, texts, plain)]
        rest = list(set(other))
        rest = dict(zip(rest, [ids.tobytes() for ids in self._ids(rest)]))
        known = self.words
        self.known.update(zip(new, [known[w] + rest[t] if good else rest[t] for w, t, good in zip(words, other, plain)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit numbers."""
        parts = [t.split() for t in texts]
        self.learn(set().union(*parts))
        known = self.known
        return [b"".join(map(known.__getitem__, own)) for own in parts]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, which takes a while to load."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    ``folder`` is on storage that all executors share. Each task writes its own new files, and the
    returned table (``file``, ``start``: ids before it, ``docs``, ``ids``) lists those of the tasks that
    succeeded, so what a lost or repeated task left behind is never read. Null texts count as empty; null ids come first; rows with equal ids are
    all written; other columns are ignored; an empty table gives no files.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_path), np.uint32(end_id).tobytes()
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def flushed() -> pa.RecordBatch:
            name = f"{base}/ids-{part:06d}-{number:05d}-{uuid.uuid4().hex[:12]}.pfor"
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            with store.open_output_stream(name) as out:
                out.write(packed_ids.to_bytes(pa.concat_arrays(doc_ids), lengths, np.frombuffer(b"".join(texts), np.uint32)))
            return pa.record_batch([[name.rpartition("/")[2]], [part], [number], [len(texts)], [int(lengths.sum())]],
                                   ["file", "part", "number", "docs", "ids"])

        for batch in batches:
            for some in row_slices(batch, "text", SLICE_BYTES):
                found = words.encode([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in some.column(1)])
                doc_ids.append(some.column(0))
                texts += [t + end for t in found]
                held += sum(map(len, found)) // 4
                if held >= FILE_IDS:
                    yield flushed()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield flushed()
        # The worker stays and may run other work next.
        words.known, words.words = {}, {}
        return_free_memory()

    path = folder.rstrip("/")
    spark = docs.sparkSession
    expect_long_texts(spark)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, F.col("doc_id").asc_nulls_first(), F.xxhash64("text")).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    files = written(ordered.mapInArrow(encoded, "file string, part bigint, number bigint, docs bigint, ids bigint"), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(path + "/"), "file").alias("file"),
                        F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "docs", "ids")


def read_token_files(files: DataFrame, id_type: str = "bigint", id_column: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the listed files: ids as little-endian uint32 numbers."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(file) if "://" in file else (fs.LocalFileSystem(), file.removeprefix("file:"))
                with store.open_input_stream(name) as source:
                    doc_ids, lengths, sections = packed_ids.from_bytes(source.read())
                ends = np.cumsum(lengths)
                first = 0
                while first < len(lengths):  # about a million ids at a time
                    begin = int(ends[first] - lengths[first])
                    last = max(first + 1, int(np.searchsorted(ends, begin + (1 << 20), side="right")))
                    raw = packed_ids.unpack_ids(sections, int(ends[last - 1]) - begin, begin).tobytes()
                    cuts = ((ends[first:last] - begin) * 4).tolist()
                    own = [raw[a:b] for a, b in zip([0, *cuts], cuts)]
                    yield pa.record_batch([doc_ids.slice(first, last - first),
                                           pa.array(start + ends[first:last] - lengths[first:last]), pa.array(own, pa.binary())],
                                          [id_column, "start", "ids"])
                    first = last

    spread = files.select("file", "start").repartition(max(1, min(files.count(), 10_000)))
    return spread.mapInArrow(decoded, f"{id_column} {id_type}, start bigint, ids binary")
