"""Phrases found through distinct chunks against plain counts over whole texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from netpulse.llm import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def spoken(words) -> list[tuple]:
    """(lang, text) with fixed phrases, copies, odd separators and a text that repeats one word."""
    rng = random.Random(9)
    fixed = ["New York City", "as well as the", "ad hoc", "ça  va\tbien", "in so far"]

    def text(n: int) -> str:
        return "".join(rng.choice([*fixed, *[rng.choice(words) for _ in range(25)]]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])
                       for _ in range(n))

    rows = [(rng.choice(["en", "fr", None]), text(rng.choice((3, 40, 400)))) for _ in range(60)]
    return rows + [rows[7]] * 30 + [("en", None), (None, ""), ("de", "one two three"), ("en", "so " * 3000), ("en", " . , "), ("xx", "so so so so")]


def plain_phrases(rows, min_times, percent, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            for n in range(1, 5):
                count[lang].update(tuple(own[i: i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_times}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return out


@pytest.mark.parametrize("min_times, top", [(5, 2000), (30, 7)])
def test_phrases_equal_plain_counts(spark, spoken, min_times, top):
    docs = spark.createDataFrame([(t, lang, 1, "x") for lang, t in spoken], "text string, lang string, times int, chunk string").repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, min_times, top=top).collect()]
    expected = plain_phrases(spoken, min_times, 80, top)
    assert len(expected) > 10
    assert sorted(got) == sorted(expected)


def test_copies_are_parsed_into_one_set_of_chunks(spark, spoken):
    one = spark.createDataFrame([("en", spoken[7][1])], "lang string, text string")
    many = spark.createDataFrame([("en", spoken[7][1])] * 9, "lang string, text string")
    assert {(r.chunk, r.times * 9) for r in phrases.parse_chunks(one).collect()} == {
        (r.chunk, r.times) for r in phrases.parse_chunks(many).collect()}


def test_phrases_of_odd_and_missing_documents(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert phrases.collocations(odd_docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
