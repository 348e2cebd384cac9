"""Exact, near and partial copies against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash

from netpulse.llm import exact_dedup, repeated_passages, simhash
from netpulse.llm.components import connected_components
from netpulse.llm.text import hash_words


def _components(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_exact_duplicates(odd_docs, odd_rows, no_docs):
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, _ in odd_rows]
    ids = defaultdict(list)
    for i, t in normal:
        ids[hashlib.sha256(t.encode()).hexdigest()].append(i)
    got = exact_dedup.exact_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in normal)
    for r in got:
        own = ids[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((i for i in own if i is not None), default=None), len(own))
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept) == set(ids) and set(kept.values()) == {1}
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    prints = [(i, _fingerprint(t)) for i, t, _ in odd_rows]
    root = _components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    got = simhash.near_duplicates(odd_docs).collect()
    want = Counter((i, p, least.get(root[p])) for i, p in prints)
    assert Counter((r.doc_id, r.print % (1 << 64), r.component_id) for r in got) == want
    assert sum(r.kept for r in got) == len(set(root.values()))
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(set(root.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, max_bits):
    base = 0x0123456789ABCDEF
    prints = {base ^ (1 << i) for i in range(40)} | {base, base ^ 7, 5, 4, (1 << 63) | 5}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed.values()], "print long")
    want = _components(prints, lambda a, b: (a ^ b).bit_count() <= max_bits)
    groups = lambda x: {frozenset(k for k in x if x[k] == v) for v in x.values()}
    for limit in (1, 1000):  # all buckets crowded, and none
        monkeypatch.setattr(simhash, "PAIR_BUCKET", limit)
        found = {r.node: r.root for r in connected_components(simhash.link_fingerprints(frame, max_bits)).collect()}
        assert groups({p: found.get(s, s) for p, s in signed.items()}) == groups(want)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (300, 900), (300, 901)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500, 300: 300, 900: 300, 901: 300}


def test_repeated_passages(odd_docs, odd_rows, no_docs):
    texts = defaultdict(list)
    for i, t, _ in odd_rows:
        if i is not None:
            texts[i].append((t or "").encode().split())
    owners = defaultdict(set)
    for i, own in texts.items():
        for w in own:
            for j in range(len(w) - 49):
                owners[hash(tuple(w[j: j + 50]))].add(i)
    want = {i: {p for w in own for j in range(len(w) - 49) if len(owners[hash(tuple(w[j: j + 50]))]) > 1 for p in range(j, j + 50)}
            for i, own in texts.items()}
    got = defaultdict(set)
    for r in repeated_passages.repeated_passages(odd_docs).collect():
        got[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
        assert r.match_id != r.doc_id
    assert got == {i: p for i, p in want.items() if p} and {103, 104, 105, 107, 108} <= set(got)
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_word_hashes_depend_on_the_word_only():
    words = hash_words(pa.array(["ab cd  ab", None, "", "cd", "\tab\n", "abcd"]))
    a, c = words.hashes[:2]
    assert words.hashes.tolist()[:5] == [a, c, a, c, a] and words.hashes[5] not in (a, c)
    assert words.starts.tolist() == [0, 3, 3, 3, 4, 5, 6]
    plain = hash_words(pa.array(["The, (end).", "the end"]), plain=True).hashes
    assert plain[:2].tolist() == plain[2:].tolist()
