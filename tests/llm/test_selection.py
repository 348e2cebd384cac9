"""Mixing, sharding and decontamination on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from netpulse.llm import decontaminate, shard_pack, source_mix


def _targets(sizes: dict, weights: dict, most: int) -> dict:
    """Share by weight; hand on what full sources can't take until none is above its limit."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        left, weight = total - sum(full.values()), sum(weights[s] for s in rest)
        over = {s: most * sizes[s] for s in rest if left * weights[s] > most * sizes[s] * weight}
        if not over:
            return full | {s: left * weights[s] / weight for s in rest}
        full |= over


def test_mix(odd_docs, odd_rows, no_docs):
    sizes = Counter()
    for _, text, source in odd_rows:
        sizes[source] += len((text or "").encode().split())
    order = sorted(s for s in sizes if s is not None) + [None]
    want = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    got = source_mix.mix_sources(odd_docs, (5.0, 2.0, 1.0)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode().split())) for i, t, _ in odd_rows)
    assert {round(r.target, 6) for r in got} == {round(t, 6) for t in want.values()}
    assert all(r.taken in {r.size * k for k in range(4)} for r in got)
    again = source_mix.mix_sources(odd_docs.repartition(5), (5.0, 2.0, 1.0)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = source_mix.repeat_to_mix(odd_docs, (5.0, 2.0, 1.0))
    assert mixed.columns == odd_docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert source_mix.mix_sources(no_docs, (5.0, 2.0, 1.0)).count() == 0


def test_mix_meets_targets(spark, words):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 80))), "big" if i % 3 else f"s{i % 5}") for i in range(1500)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5.0, 2.0, 1.0)).collect()
    taken, target = Counter(), {}
    for r in got:
        source = rows[r.doc_id][2]
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_mix_fills_sources_of_few_large_documents(spark):
    sizes = {"a": [1500, 300, 300, 300], "b": [10] * 700, "c": [4000, 3900, 100]}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, all_of in sizes.items() for n in all_of)]
    for shift in range(4):  # other ids, so another order of hashes
        docs = spark.createDataFrame([(i + 100_000 * shift, t, s) for i, t, s in rows], "doc_id long, text string, source string")
        weights = spark.createDataFrame([("a", 1.0), ("b", 12.0), ("c", 4.4)], "source string, weight double")
        got = source_mix.mix_sources(docs, weights).collect()
        taken, target = Counter(), {}
        for r in got:
            taken[rows[r.doc_id % 100_000][2]] += r.taken
            target[rows[r.doc_id % 100_000][2]] = r.target
        assert 1000 < target["a"] < 1200 and taken["a"] == 900
        assert abs(taken["b"] - target["b"]) <= 10
        assert abs(taken["c"] - target["c"]) <= 2000


def test_shards(odd_docs, odd_rows, no_docs):
    got = shard_pack.balance_shards(odd_docs, 4).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode()) + 1) for i, t, _ in odd_rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_pack.balance_shards(no_docs, 4).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, words):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(900)]
    rows = [(i, texts[i % 700]) for i in range(1200)] + [(5000 + i, "hot text " * 9) for i in range(600)]
    got = shard_pack.balance_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    size, places = Counter(), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        places[r.text_crc32].add(r.shard)
    assert max(size.values()) - min(size.values()) < 0.01 * max(size.values())
    assert sorted(map(len, places.values()))[-2] == 1  # only the text with more than a shard's bytes is spread


def test_benchmark_overlaps(spark, odd_docs, words, no_docs):
    rng = random.Random(3)
    rare = ["".join(rng.choices("klmnopqrst", k=7)) for _ in range(300)]
    items = [(1, " ".join(rng.choices(rare, k=30))), (2, " ".join(rng.choices(rare, k=16))), (3, None), (4, ""), (5, "two words"),
             (6, " ".join(rng.choices(rare, k=9)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = items[0][1].split()
    changed = [w if i % 5 else "other" for i, w in enumerate(one)]  # four fifths stay in place
    half = [w if i % 2 else "other" for i, w in enumerate(one)]
    noise = " ".join(rng.choices(words, k=400))
    docs = [(1, f"{noise} {items[0][1]} {noise}"), (2, " ".join(changed).upper()), (3, " ".join(half)), (4, noise + " " + " ".join(one[:12])),
            (5, items[1][1].replace(" ", ", ") + "."), (6, None), (7, ""), (8, noise), (9, items[5][1] + " tail"), (9, noise), (None, items[1][1])]
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (5, 2), (9, 6), (None, 2)}
    whole = next(r for r in found if r.doc_id == 1)
    assert (whole.start_word, whole.n_words, whole.equal_words) == (400, 30, 30)
    assert decontaminate.benchmark_overlaps(odd_docs, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(odd_docs, benchmark.limit(0)).count() == 0
