"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import connected_components, expect_long_texts, written

BITS = 64
HASH_SEED = 42
# A candidate bucket up to this size is compared pair by pair; larger ones are linked through
# shared one-bit variants, whose number grows with the bucket and not with its square.
PAIR_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 for a text without words.

    A-Z are lower-cased. Bit i is set if it is set in more than half of the XXH64 hashes of the
    word shingles, repeats included; a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle_words, len(words))
    begins = [0, *ends[: len(words) - k].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, (ends[k - 1:] - 1).tolist())], np.uint64)
    # Each mask picks one bit of every byte, so up to 255 hashes add up in eight lanes at once.
    counts = np.zeros((8, 8), np.int64)
    for first in range(0, len(hashes), 255):
        block = hashes[first: first + 255]
        for bit in range(8):
            lanes = ((block >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(dtype=np.uint64)
            counts[:, bit] += np.frombuffer(int(lanes).to_bytes(8, "little"), np.uint8)
    set_bits = (counts.reshape(-1) * 2 > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, text_column: str = "text") -> DataFrame:
    """``docs`` with ``print``, the fingerprint of each text; null texts count as empty."""

    expect_long_texts(docs.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    # Not to be computed a second time for a filter on the result.
    return docs.withColumn("print", hashed.asNondeterministic()(docs[text_column].cast("binary")))


def segment_masks(segments: int) -> list[int]:
    """The bits of each of ``segments`` nearly equal parts of a fingerprint."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``print`` values at ``max_bits`` or fewer differing bits.

    The segments of a fingerprint form a ring. If two fingerprints differ in at most t bits over m
    segments, some chain of segments keeps every running sum of its first k differences within
    k*t/m. With m = 2t + 1 the first two segments of that chain are equal, so they are the join
    key, and the longer prefixes of the chain are tested before the full distance.

    In a crowded bucket, fingerprints are grouped by the one-bit variants they share: two of them
    are within two bits exactly if they have such a variant in common, and a variant has at most
    65 owners. Every group then gives links to one member only. No bucket is cut.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    ring = segment_masks(2 * max_bits + 1)
    size = len(ring)
    chains = [[sum(ring[(i + j) % size] for j in range(k)) for k in range(1, size + 1)] for i in range(size)]
    keyed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(_signed(chain[1]))) for chain in chains])).alias("start", "part"))
    shared = keyed.groupBy("start", "part").agg(F.count("*").alias("n")).where("n > 1")
    found = written(keyed.join(shared, ["start", "part"]), "fingerprint-buckets")

    def within(bits: Column, k: int) -> Column:
        masks = F.array(*[F.lit(_signed(chain[k - 1])) for chain in chains])
        return F.bit_count(bits.bitwiseAND(F.element_at(masks, F.col("start") + 1))) <= k * max_bits // size

    few = found.where(F.col("n") <= PAIR_BUCKET)
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (few.withColumnRenamed("print", "a").drop("n")
             .join(few.withColumnRenamed("print", "b").drop("n"), ["start", "part"])
             .where("a < b"))
    for k in range(3, size + 1):
        pairs = pairs.where(within(differing, k))
    many = found.where(F.col("n") > PAIR_BUCKET).select("print").distinct()
    variants = many.select("print", F.explode(F.array(
        F.col("print"), *[F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)])).alias("variant"))
    owners = variants.groupBy("variant").agg(F.collect_set("print").alias("owners")).where("size(owners) > 1")
    if max_bits == 1:  # the variant itself must be there: others in its group are two bits apart
        owners = owners.where("array_contains(owners, variant)").withColumn("hub", F.col("variant"))
    else:
        owners = owners.withColumn("hub", F.array_min("owners"))
    stars = owners.select(F.col("hub").alias("a"), F.explode("owners").alias("b")).where("a <> b")
    return pairs.select("a", "b").union(stars)


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component_id`` and ``kept`` to rows of (doc_id, print, row)."""
    firsts = written(prints.groupBy("print").agg(
        F.min("doc_id").alias("first_id"), F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row")),
        "distinct-fingerprints")
    roots = connected_components(link_fingerprints(firsts.select("print"), max_bits))
    grouped = firsts.join(roots.withColumnRenamed("node", "print"), "print")
    heads = grouped.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.min_by("first_row", "first_id"), F.min("first_row")).alias("head"))
    linked = grouped.join(heads, "root").select("print", "component_id", "head")
    groups = firsts.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("head", "first_row").alias("head"))
    return prints.join(written(groups, "fingerprint-groups"), "print").withColumn("kept", F.col("row") == F.col("head"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every row's fingerprint and the group of near copies it belongs to.

    Returns one row per row of ``docs``: the id, ``print`` (signed 64 bits), ``component_id`` (the
    smallest id reachable over links of at most ``max_bits`` differing bits, its own included) and
    ``kept`` (true for one row of each component). Equal fingerprints are collapsed before any
    comparison. Null and empty texts have fingerprint zero and link like any other; null ids are
    kept and give way to any other id; other columns of ``docs`` are ignored.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    prints = written(fingerprints(own, shingle_words).select(
        "doc_id", "print", F.monotonically_increasing_id().alias("row")), "fingerprints")
    return _grouped(prints, max_bits).select(F.col("doc_id").alias(id_column), "print", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that :func:`near_duplicates` does not keep; all columns keep their values."""
    own = docs.select(F.struct(*docs.columns).alias("whole"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = written(fingerprints(own, shingle_words).select("whole", "doc_id", "print", F.monotonically_increasing_id().alias("row")), "fingerprinted")
    extra = written(_grouped(rows.select("doc_id", "print", "row"), max_bits).where("not kept").select("row"), "near-copies")
    return rows.join(extra, "row", "left_anti").select("whole.*")
