"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import expect_long_texts
from netpulse.llm.text import text_buffers

UNDETERMINED = "und"
ORDER = 3
# Bounded sample per language, and the size of all frozen statistics together.
TRAINING_BYTES = 500_000
MODEL_BYTES = 24 << 20
CHUNK = 1 << 18


@dataclass
class ContextTrees:
    """Frozen code lengths of every byte after every kept context, for all languages at once.

    ``symbols`` maps bytes to symbols (0: not in the sample, or before the text), ``state`` maps the last
    three symbols to the longest kept context, and ``bits[state * size + symbol]`` holds the code
    length of a symbol there, one column per language.
    """

    languages: list[str]
    symbols: np.ndarray
    size: int
    state: np.ndarray
    bits: np.ndarray


def _context_codes(symbols: np.ndarray, size: int, begins: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` symbols at each position as one number; texts start after symbol 0.

    ``before`` holds the ``ORDER`` symbols that precede the first position.
    """
    long = np.concatenate([before, symbols]).astype(np.int64)
    n = len(symbols)
    code = np.zeros(n, np.int64)
    for back in range(ORDER, 0, -1):
        past = long[ORDER - back: ORDER - back + n]
        if len(begins):  # the first positions of a text don't see the text before it
            past = past.copy()
            for j in range(back):
                at = begins + j
                past[at[at < n]] = 0
        code = code * size + past
    return code


def train(samples: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees up to ``ORDER`` bytes deep from a few texts of each language.

    A symbol seen n times in a context with N symbols, u of them distinct, costs -log2(n / (N + u)); any
    other one costs the escape, -log2(u / (N + u)), and then its code length in the next shorter
    context. The most frequent contexts are kept, as many as ``MODEL_BYTES`` hold.
    """
    languages = sorted(samples)
    joined = {k: np.frombuffer(b"".join(samples[k]), np.uint8) for k in languages}
    seen = np.unique(np.concatenate(list(joined.values())))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size, count = len(seen) + 1, len(languages)
    grams = []
    for name in languages:
        own = symbols[joined[name]]
        ends = np.cumsum([0, *map(len, samples[name])])[:-1]
        grams.append(np.unique(_context_codes(own, size, ends, np.zeros(ORDER, np.int64)) * size + own, return_counts=True))
    room = max(1, MODEL_BYTES // (4 * size * count))
    chance = np.full((1, size, count), 1 / 256)
    state = np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        span = size ** order
        uses = np.zeros(span, np.int64)
        for code, n in grams:
            np.add.at(uses, code // size % span, n)
        kept = np.flatnonzero(uses)
        kept = np.sort(kept[np.argsort(-uses[kept], kind="stable")[: max(room - len(chance), 0)]]) if order else kept
        parent = state[kept % (span // size)] if order else np.zeros(1, np.int64)
        here = chance[parent]
        at = np.full(span, -1, np.int64)
        at[kept] = np.arange(len(kept))
        for column, (code, n) in enumerate(grams):
            table = np.zeros((len(kept), size))
            row = at[code // size % span]
            np.add.at(table, (row[row >= 0], (code % size)[row >= 0]), n[row >= 0])
            total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
            below = here[:, :, column]
            here[:, :, column] = np.where(
                total == 0, below, np.where(table > 0, table, kinds * below) / np.maximum(total + kinds, 1))
        inherited = state[np.arange(span) % (span // size)] if order else np.zeros(1, np.int64)
        offset = len(chance) if order else 0
        state = np.where(at >= 0, at + offset, inherited)
        chance = np.concatenate([chance, here]) if order else here
    return ContextTrees(languages, symbols.astype(np.uint8), size, state.astype(np.int32),
                        -np.log2(chance).astype(np.float32).reshape(-1, count))


def code_lengths(model: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each whole text takes in each language (rows x languages)."""
    raw, at = text_buffers(texts)
    out = np.zeros((len(texts), len(model.languages)))
    filled = np.flatnonzero(np.diff(at))
    begins = at[filled]
    for first in range(0, len(raw), CHUNK):
        last = min(first + CHUNK, len(raw))
        own = model.symbols[raw[first:last]].astype(np.int64)
        past = np.zeros(ORDER, np.int64)
        head = raw[max(0, first - ORDER): first]
        past[ORDER - len(head):] = model.symbols[head]
        # Texts that begin in this piece, or so shortly before it that their start still shows.
        near = begins[np.searchsorted(begins, first - ORDER, side="right"): np.searchsorted(begins, last)] - first
        for place in near[near < 0]:
            past[: ORDER + place] = 0
        codes = _context_codes(own, model.size, near[near >= 0], past)
        bits = model.bits[model.state[codes] * model.size + own]
        row = np.searchsorted(begins, first, side="right") - 1
        upto = np.searchsorted(begins, last)
        cuts = np.maximum(begins[row:upto] - first, 0)
        out[filled[row:upto]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
    return out


def training_sample(labelled: DataFrame, text_column: str, lang_column: str) -> dict[str, list[bytes]]:
    """Up to ``TRAINING_BYTES`` of distinct texts of every language, chosen by hash.

    Of a text too long for the sample its beginning is taken.
    """
    most = TRAINING_BYTES // 5
    # A character has at most four bytes.
    piece = F.when(F.octet_length(text_column) > most, F.left(F.col(text_column), F.lit(most // 4))).otherwise(F.col(text_column))
    rows = labelled.select(piece.alias("text"), F.col(lang_column).alias("lang")).where(
        "lang is not null").withColumn("size", F.octet_length("text")).where("size > 0")
    # Copies count once, as in the sample; else a large group of them would crowd out all other texts.
    totals = rows.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.first("size").alias("size")).groupBy("lang").agg(
        F.sum("size").alias("total"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # Twice the expected share, then cut at the bound.
    some = rows.join(F.broadcast(totals), "lang").where(
        place < F.lit(2.0 * TRAINING_BYTES) / F.col("total")).groupBy("lang", "text").agg(F.first("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    found: dict[str, list[bytes]] = {}
    for row in some.withColumn("upto", upto).where(f"upto <= {TRAINING_BYTES}").orderBy("lang", "upto").collect():
        found.setdefault(row["lang"], []).append(row["text"].encode())
    return found


def identify_language(docs: DataFrame, model: ContextTrees | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row, each text read to its end.

    The language is the one whose trees code the text in the fewest bits; the score is its share of
    the probability of all languages. Texts that are null or have no letter are ``und`` with score 0,
    as is everything if there was nothing to learn from (``model`` is None). Ties go to the first
    name. Columns of these two names are replaced, all others are kept and not looked at.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    expect_long_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def scored(texts: pa.Array, letters: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        bits, letters = code_lengths(shared.value, texts), letters.to_numpy(zero_copy_only=False)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([
            pa.array(names[np.where(letters, bits.argmin(axis=1), -1)], pa.string()),
            pa.array(np.where(letters, share, 0.0))], ["lang", "score"])

    text = docs[text_column]
    # Not to be computed a second time for a filter on the result.
    found = scored.asNondeterministic()(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    return docs.withColumn("_found", found).withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> ContextTrees | None:
    """Context trees of every non-null language in ``labelled``; None if it has no usable text."""
    samples = training_sample(labelled, text_column, lang_column)
    return train(samples) if samples else None
