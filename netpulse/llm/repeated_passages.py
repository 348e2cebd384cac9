"""Passages that several documents share, from a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.text import hash_words, row_slices, run_hashes

MIN_WORDS = 50
# A suffix starts where the hash of its first GRAM words is the least of SPAN neighbouring ones. Any
# passage of MIN_WORDS words has such a start in its first SPAN words, followed by HEAD more of its words.
GRAM, SPAN = 10, 20
HEAD = MIN_WORDS - SPAN + 1
NEIGHBOURS = 4
PARTITION_ROWS = 150_000
EDGE = 16


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def suffix_starts(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of the suffixes to retain; ``owner`` tells the document of each word."""
    grams = run_hashes(words, GRAM)
    if len(grams) < SPAN:
        return np.zeros(0, np.int64)
    least = _sliding(grams, SPAN, np.minimum)
    reach = GRAM + SPAN - 2
    least[owner[:-reach] != owner[reach:]] = 0  # a span never reaches into the next document
    around = np.zeros(len(least) + 2 * (SPAN - 1), np.uint64)
    around[SPAN - 1: SPAN - 1 + len(least)] = least
    return np.flatnonzero(_sliding(around, SPAN, np.maximum) == grams)


def _heads(words: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts with HEAD words left in their document, and the hashes of those words."""
    starts = starts[starts + HEAD <= len(words)]
    starts = starts[owner[starts] == owner[starts + HEAD - 1]]
    return starts, run_hashes(words, HEAD)[starts].view(np.int64)


def _matches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted suffixes: the neighbour with the longest match (-1: none is long enough), and how
    many words before and after the head any neighbour shares.

    Each suffix is compared with the NEIGHBOURS nearest documents on either side.
    """
    ids = rows["id"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    head = rows["head"].to_numpy()
    n = len(ids)
    codes = [np.frombuffer(b"".join(rows[name].to_pylist()), np.uint16).reshape(n, -1) for name in ("before", "after")]
    room = [rows["at"].to_numpy(), rows["rest"].to_numpy()]  # a match ends with the text
    # A run is a stretch of suffixes of one document with one head.
    change = np.flatnonzero((np.diff(ids) != 0) | (np.diff(head) != 0)) + 1
    run = np.searchsorted(change, np.arange(n), side="right")
    first = np.concatenate([[0], change])
    match, most, left, right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for step in [s for k in range(1, NEIGHBOURS + 1) for s in (-k, k)]:
        at = np.flatnonzero((run + step >= 0) & (run + step < len(first)))
        other = first[run[at] + step]
        if step < 0:  # the end of an earlier run is nearer than its start
            other = first[run[at] + step + 1] - 1
        same = (head[at] == head[other]) & (ids[at] != ids[other])
        at, other = at[same], other[same]
        before, after = (np.minimum(np.where((d := c[at] != c[other]).any(axis=1), d.argmax(axis=1), c.shape[1]), r[at])
                         for c, r in zip(codes, room))
        long = before + after + HEAD >= MIN_WORDS
        at, other, before, after = at[long], other[long], before[long], after[long]
        left[at], right[at] = np.maximum(left[at], before), np.maximum(right[at], after)
        more = before + after > most[at]
        match[at[more]], most[at[more]] = other[more], (before + after)[more]
    return match, left, right


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least 50 words that stand word for word in another document too.

    Suffixes are retained at content-selected positions only, about one in ten words, so equal
    passages retain equal suffixes. Those whose first words no other document has drop out. The
    others are sorted across the cluster by what follows and what precedes them, compared with
    their neighbours of other documents, and matches are extended to both sides and joined. The
    sort splits any number of equal suffixes over tasks; the rows at the partition edges are
    compared once more.

    Returns one row per passage: the id, ``start_word``, ``n_words`` and ``match_id``, a document
    that has the longest part of it. Texts that are null, empty or under 50 words have none;
    repeats within one document don't count; rows with equal ids are one document; rows with a null
    id are left out; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = source.schema["id"].dataType.simpleString()

    def retained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                words = hash_words(part.column(1))
                owner = words.rows
                at, heads = _heads(words.hashes, owner, suffix_starts(words.hashes, owner))
                yield pa.record_batch([part.column(0).take(pa.array(owner[at])), pa.array(heads),
                                       pa.array(at - words.starts[owner[at]])], ["id", "head", "at"])

    suffixes = written(source.mapInArrow(retained, f"id {kind}, head bigint, at bigint"), "suffixes")
    shared = suffixes.groupBy("head").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("head")
    places = suffixes.join(shared, "head").groupBy("id").agg(F.collect_list("at").alias("places"))

    def with_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, lead = np.arange(HEAD, MIN_WORDS), np.arange(-1, -SPAN - 1, -1)
        for batch in batches:
            for part in row_slices(batch, "text"):
                words = hash_words(part.column(1))
                owner, lists = words.rows, part.column(2)
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                at = lists.flatten().to_numpy(zero_copy_only=False) + words.starts[row]
                at, heads = _heads(words.hashes, owner, at[at < words.starts[row + 1]])
                row = owner[at]
                codes = (words.hashes >> np.uint64(48)).astype(np.uint16)

                def around(steps: np.ndarray) -> pa.Array:
                    spots = at[:, None] + steps
                    inside = (spots >= words.starts[row][:, None]) & (spots < words.starts[row + 1][:, None])
                    found = np.where(inside, codes.take(spots, mode="clip"), 0) if len(codes) else np.zeros(spots.shape)
                    return pa.array([r.tobytes() for r in found.astype(np.uint16)], pa.binary())

                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(heads), around(tail), around(lead),
                                       pa.array(at - words.starts[row]), pa.array(words.starts[row + 1] - at - HEAD)],
                                      ["id", "head", "after", "before", "at", "rest"])

    shape = f"id {kind}, head bigint, after binary, before binary, at bigint, rest bigint"
    known = written(source.join(places, "id").mapInArrow(with_context, shape), "suffix-contexts")
    order = ["head", "after", "before", "id", "at"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        best, left, right = _matches(rows)
        edge = np.zeros(len(best), bool)
        edge[:EDGE] = edge[-EDGE:] = True
        use = np.flatnonzero((best >= 0) | edge)
        ids = rows["id"].combine_chunks()
        hit = best[use] >= 0
        out = rows.take(pa.array(use)).append_column("match", ids.take(pa.array(np.where(hit, best[use], 0), mask=~hit)))
        out = out.append_column("left", pa.array(left[use])).append_column("right", pa.array(right[use]))
        yield from out.append_column("edge", pa.array(edge[use])).combine_chunks().to_batches()

    result = f"{shape}, match {kind}, left bigint, right bigint, edge boolean"
    parts = known.count() // PARTITION_ROWS + 1
    found = written(known.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(compared, result), "suffix-matches")
    edges = found.where("edge").select(*known.columns).coalesce(1).sortWithinPartitions(*order).mapInArrow(compared, result)
    spans = found.union(edges).where("match is not null").select(
        "id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + HEAD + F.col("right")).alias("end"), "match")
    by_start = Window.partitionBy("id").orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    passage = F.sum(F.col("new").cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("new", new).withColumn("passage", passage).groupBy("id", "passage").agg(
        F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words"),
        F.max_by("match", F.col("end") - F.col("start")).alias("match_id"))
        .select(F.col("id").alias(id_column), "start_word", "n_words", "match_id"))
