"""Line dedup and importance resampling against plain Python over small made-up documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest

from netpulse.llm import importance, line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


@pytest.fixture(scope="module")
def lined(words) -> list[tuple]:
    """(doc_id, text) with lines that many documents share, also twice in one, in other case or with blanks around."""
    rng = random.Random(8)
    shared = [" ".join(rng.choice(words) for _ in range(20)) + mark for mark in ("", " É", " é", " ")]
    rows = [(i, "\n".join(rng.choice([*shared, shared[0].upper() + "\t", " " + shared[1], "short", "", f"only in {i} " * 6])
                          for _ in range(rng.randrange(1, 12)))) for i in range(40)]
    edge = ["x" * 39, "y" * 40, "ÿ" * 40, "z" * 40]
    rows += [(50 + i, "\n".join(edge[: 3 if i < 5 else 4])) for i in range(5)] + [(60 + i, "z" * 40) for i in range(4)]
    return rows + [(90, None), (91, ""), (92, "\n\n"), (None, shared[0] + "\n" + shared[2]), (3, rows[3][1]), (95, shared[0])] + [
        (100 + i, shared[3] + "\n" + "end") for i in range(60)]


def test_repeated_lines_stay_in_one_document(spark, lined):
    holders = defaultdict(set)
    for i, text in lined:
        for line in (text or "").split("\n"):
            holders[key(line)].add((-1 if i is None else i, text))
    surplus = {k: max(i for i, _ in found) for k, found in holders.items() if len(k) >= 40 and len(found) >= 5}
    expected = []
    for i, text in lined:
        lines = (text or "").split("\n")
        kept = [x for x in lines if surplus.get(key(x), i) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame([(i, "a", t, 7) for i, t in lined], "doc_id long, kept string, text string, at int").repartition(3)
    got = [tuple(r) for r in line_dedup.line_report(docs).collect()]
    assert Counter(got) == Counter(expected) and any(r[3] for r in got)
    whole = line_dedup.drop_repeated_lines(docs)
    assert whole.schema == docs.schema
    assert Counter(map(tuple, whole.collect())) == Counter((i, "a", t, 7) for i, t, _, _ in expected)


def test_line_dedup_of_odd_and_missing_documents(spark, odd_docs, no_docs):
    assert line_dedup.line_report(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()


def features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def test_resampling_equals_plain_scores_and_a_plain_sort(spark, odd_rows, odd_docs):
    target = [odd_rows[5][1] + " extra!", None, "", odd_rows[9][1]]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    source = Counter(bucket(f) for _, t, _ in odd_rows for f in features(t)[0])
    wanted = Counter(bucket(f) for t in target for f in features(t)[0])
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
    rows = []
    for i, text, _ in odd_rows:
        found, n_words = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    drawn = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    take = len(drawn) * 40 // 100
    expected = Counter((*r[:4], n + 1) for n, r in enumerate(drawn[:take])) + Counter((*r[:4], None) for r in drawn[take:])
    expected += Counter((*r[:4], None) for r in rows if r[4] < 20)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for segment_rows in (3, 4_000_000):
        got = importance.resample(odd_docs, texts, percent=40, segment_rows=segment_rows)
        assert Counter(map(tuple, got.collect())) == expected


def test_resampling_of_no_documents(spark, no_docs, odd_docs):
    assert importance.resample(no_docs, odd_docs).count() == 0
    assert importance.resample(odd_docs, no_docs).count() == odd_docs.count()


def test_checksum_of_joined_strings():
    import numpy as np

    crc = importance.Crc()
    rest = [b"", b" x", b" " * 300, "é".encode() * 9]
    rows = crc.rows_of(np.array([len(r) for r in rest]))
    front = np.array([zlib.crc32(b"front")] * 4, np.uint32)
    got = crc.joined(front, np.array([zlib.crc32(r) for r in rest], np.uint32), rows)
    assert got.tolist() == [zlib.crc32(b"front" + r) for r in rest]
