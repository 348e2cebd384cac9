"""Ancestors of every element, and rollups to them, against a walk in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from netpulse.operators import aggregate, topology

S0 = dt.datetime(2024, 3, 1)
ROW = "ne_id long, slot_start timestamp, counter string, counter_id long, kind string, time_kind string, value double, s double, c long"


def walk(element, parents):
    found, at = [], element
    while (at := parents.get(at)) is not None and at != element and at not in found:
        found.append(at)
    return found


def made_up_parents():
    """Random trees, a chain of 40, cycles with elements below them, an own parent and an unknown one."""
    rng = random.Random(4)
    parents = {i: rng.choice([None, rng.randrange(max(1, i - 9), i)]) for i in range(2, 120)} | {1: None}
    parents |= {i: i + 1 for i in range(200, 240)} | {240: None}
    parents |= {300: 301, 301: 302, 302: 300, 303: 300, 304: 303, 310: 310, 311: 310, 320: 9999, 321: 320}
    return parents


def test_paths_equal_a_walk(spark):
    parents = made_up_parents()
    got = topology.ancestor_paths(spark.createDataFrame(list(parents.items()), "ne_id long, parent_id long")).collect()
    assert {r.ne_id: r.path for r in got} == {i: walk(i, parents) for i in parents} and len(got) == len(parents)
    assert {r.ne_id for r in got if r.on_cycle} == {300, 301, 302, 310}


def test_rollup_counts_every_element_in_each_ancestor(spark):
    parents, rng = made_up_parents(), random.Random(5)
    rows = [(i, S0, kind, 1, kind, "SUM", float(v), float(2 * v), 2) for i in parents for kind in ("SUM", "MAX", "AVG", "COUNT")
            for v in [rng.randrange(1, 50)]]
    expected = defaultdict(list)
    for i, _, kind, _, _, _, value, s, c in rows:
        for depth, ancestor in enumerate(walk(i, parents), 1):
            expected[ancestor, kind].append((value, s, c, depth))
    merge = {"SUM": lambda m: sum(v for v, *_ in m), "MAX": lambda m: max(v for v, *_ in m), "COUNT": lambda m: sum(c for _, _, c, _ in m),
             "AVG": lambda m: sum(s for _, s, _, _ in m) / sum(c for _, _, c, _ in m)}
    paths = topology.ancestor_paths(spark.createDataFrame(list(parents.items()), "ne_id long, parent_id long"))
    got = aggregate.rollup_ancestors(spark.createDataFrame(rows, ROW), paths).collect()
    assert {(r.ancestor_id, r.counter): (round(r.value, 9), r.members, r.depth) for r in got} == {
        key: (round(merge[key[1]](m), 9), len(m), max(d for *_, d in m)) for key, m in expected.items()}
    assert len(got) == len(expected)
