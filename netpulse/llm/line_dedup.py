"""Lines that stand in many documents, dropped everywhere but in one."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.hot_keys import join_hot_keys

BLANKS = " \t\n\x0b\f\r"
# Lines that make up more than this part of all repeated lines go to every task; there can't be more of them than its inverse.
HOT_PART = 1 / 10_000


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: their text without outer white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _long_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """(id, text_hash, at, h1, h2) of every line whose key has ``min_chars`` code points or more."""
    lines = rows.select("id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    keys = lines.where(F.char_length("line") >= min_chars).select("id", "text_hash", "at", line_key(F.col("line")).alias("key"))
    # Two hashes of 64 bits, since even a large corpus must not confuse two lines.
    return keys.where(F.char_length("key") >= min_chars).select(
        "id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """(h1, h2, docs, keeper) of lines found in at least ``min_docs`` documents; the largest id keeps them."""
    once = lines.select("h1", "h2", "id", "text_hash").distinct()
    return once.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)


def _surplus(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The lines to drop: (id, text_hash, at) of repeated ones outside the document that keeps them.

    Lines that make up much of the corpus are few, so each task looks them up by itself.
    """
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    met = join_hot_keys(lines, repeated, ["h1", "h2"], F.col("docs") > total * HOT_PART)
    return met.where(~F.col("id").eqNullSafe(F.col("keeper"))).select("id", "text_hash", "at")


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``: the stretches between them, joined again."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    stretch = lambda i: F.slice(lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def _shortened(docs: DataFrame, min_chars: int, min_docs: int, id_column: str, text_column: str) -> DataFrame:
    """(row, kept, n_lines, n_dropped) for every row of ``docs``."""
    # Rows with equal id and text lose the same lines, so the two tell documents apart.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    lines = written(_long_lines(rows, min_chars), "long-lines")
    surplus = _surplus(lines, written(repeated_lines(lines, min_docs), "repeated-lines"))
    dropped = surplus.groupBy(F.col("id").alias("of"), F.col("text_hash").alias("of_hash")).agg(
        F.array_sort(F.collect_set("at")).alias("dropped"))
    found = rows.join(written(dropped, "dropped-lines"), F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    found = found.select("row", "text", "dropped", _lines(F.col("text")).alias("lines"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(_without(F.col("lines"), F.col("dropped")), "\n"))
    return found.select("row", kept.alias("kept"), F.size("lines").cast("bigint").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with texts that have lost their repeated lines; all other columns keep their values.

    Texts are split at line feeds. Lines are the same if they are equal without outer white space and
    with A-Z lower-cased. A line of ``min_chars`` code points or more that stands in ``min_docs`` documents or
    more stays only in the document with the largest id, there as often as it did. The others are joined
    again in their order. A null text counts as empty, which is one empty line. Repeated rows
    count as one document; a null id is smaller than any other.
    """
    own = [F.col("kept").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return _shortened(docs, min_chars, min_docs, id_column, text_column).select(*own)


def line_report(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(id, ``kept``, ``n_lines``, ``n_dropped``) per row: the text that :func:`drop_repeated_lines` leaves and its lines before."""
    return _shortened(docs, min_chars, min_docs, id_column, text_column).select(
        F.col("row")[id_column].alias(id_column), "kept", "n_lines", "n_dropped")
