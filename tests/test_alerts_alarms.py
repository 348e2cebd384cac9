"""Alert rules, baselines and the alarm table on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from netpulse.operators import alarms

S0 = dt.datetime(2024, 3, 1, 0, 0)
Q = dt.timedelta(minutes=15)
ROW_SCHEMA = "vendor string, nodename string, datalevel string, timestamp timestamp, metajson map<string,string>, kv map<string,double>"


def kpi_rows(spark, values):
    rows = [("V", "n1_x", "INTERFACE", S0 + Q * i, {"H1": "n1", "L4": "A"}, None if v is None else {"K": v})
            for i, v in values]
    return spark.createDataFrame(rows, ROW_SCHEMA)


EVENT_SCHEMA = (
    "alarm_external_id string, alarm_code string, subentity string, entity_id long, entity_name string, domain string, "
    "vendor string, technology string, severity string, event_time timestamp, kafka_partition int, kafka_offset long"
)
STATE_SCHEMA = (
    "alarm_external_id string, alarm_code string, subentity string, entity_id long, entity_name string, domain string, "
    "vendor string, technology string, alarm_status string, severity string, occurrence int, open_time timestamp, "
    "change_time timestamp, closure_time timestamp"
)
KEY = ("A1", "C", None, 1, "n", "D", "V", "T")


def events(spark, items, key=KEY):
    rows = [(*key, sev, S0 + Q * t, 0, i) for i, (t, sev) in enumerate(items)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_episodes_example(spark):
    # open t1, open t1, open t2, clear t3, open t4: CLOSED with 2 occurrences, OPEN with 1.
    ev = events(spark, [(1, "MAJOR"), (1, "MAJOR"), (2, "MAJOR"), (3, "CLEARED"), (4, "MINOR")])
    got = [(r.episode, r.status, r.occurrences) for r in alarms.alarm_episodes(ev).orderBy("episode").collect()]
    assert got == [(1, "CLOSED", 2), (2, "OPEN", 1)]


def test_close_before_open_stays_open(spark):
    state = spark.createDataFrame([(*KEY, "OPEN", "MAJOR", 2, S0 + Q * 4, S0 + Q * 5, None)], STATE_SCHEMA)
    out = alarms.close_alarms(state, events(spark, [(2, "CLEARED")])).collect()[0]
    assert out.alarm_status == "OPEN" and out.subentity is None
    out = alarms.close_alarms(state, events(spark, [(2, "CLEARED"), (6, "CLEARED"), (7, "CLEARED")])).collect()[0]
    assert (out.alarm_status, out.closure_time, out.occurrence) == ("CLOSED", S0 + Q * 6, 2)


def fold(state, evs):
    """Brute-force per-key fold of the history (replays: opens not after the last change)."""
    st = dict(state) if state else None
    for t, sev in sorted(evs, key=lambda e: (e[0], e[1] == "CLEARED")):
        if sev != "CLEARED":
            if st and t <= st["change"]:
                continue
            if st and st["status"] == "OPEN":
                st.update(occ=st["occ"] + 1, change=t, sev=sev)
            else:
                st = {"status": "OPEN", "occ": 1, "open": t, "change": t, "closure": None, "sev": sev}
        elif st and st["status"] == "OPEN" and t >= st["open"]:
            st.update(status="CLOSED", change=t, closure=t, sev="CLEARED")
    return st


def test_apply_history_matches_fold_and_is_idempotent(spark):
    rnd = random.Random(7)
    keys, event_rows, state_rows, expected = [], [], [], {}
    for k in range(60):
        key = (f"A{k}", "C", None if k % 3 == 0 else "s", k, "n", "D", "V", "T")
        evs = [(rnd.randint(0, 12), rnd.choice(["MAJOR", "MINOR", "CLEARED"])) for _ in range(rnd.randint(0, 7))]
        st = None
        if k % 4 == 0:
            st = {"status": rnd.choice(["OPEN", "CLOSED"]), "occ": 3, "open": 1, "change": rnd.randint(1, 8), "closure": None, "sev": "MAJOR"}
            state_rows.append((*key, st["status"], st["sev"], st["occ"], S0 + Q * st["open"], S0 + Q * st["change"], None))
        for i, (t, sev) in enumerate(evs):
            event_rows.append((*key, sev, S0 + Q * t, 0, len(event_rows)))
        expected[key[0]] = fold(st, evs)
    state = spark.createDataFrame(state_rows, STATE_SCHEMA)
    ev = spark.createDataFrame(event_rows, EVENT_SCHEMA)
    once = alarms.apply_history(state, ev).cache()
    got = {r.alarm_external_id: r for r in once.collect()}
    for name, st in expected.items():
        if st is None:
            assert name not in got
            continue
        r = got[name]
        assert (r.alarm_status, r.occurrence, r.open_time, r.change_time) == (
            st["status"], st["occ"], S0 + Q * st["open"], S0 + Q * st["change"]), name
    twice = alarms.apply_history(once, ev)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_clear_between_open_and_last_change_closes(spark):
    state = spark.createDataFrame([(*KEY, "OPEN", "MAJOR", 2, S0, S0 + Q * 8, None)], STATE_SCHEMA)
    out = alarms.apply_history(state, events(spark, [(4, "CLEARED")])).collect()[0]
    assert (out.alarm_status, out.severity, out.closure_time, out.change_time) == ("CLOSED", "CLEARED", S0 + Q * 4, S0 + Q * 4)


def test_open_alarms_skip_replay_and_count(spark):
    state = spark.createDataFrame([(*KEY, "OPEN", "MAJOR", 2, S0, S0 + Q, None)], STATE_SCHEMA)
    out = alarms.open_alarms(state, events(spark, [(1, "MAJOR"), (2, "MINOR"), (2, "MINOR"), (3, "CRITICAL")])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.alarm_status, r.occurrence, r.change_time, r.severity, r.open_time) == ("OPEN", 4, S0 + Q * 3, "CRITICAL", S0)


def open_fold(state, evs):
    """Literal open rule per event in time order: skip at the change time, repeat when OPEN, else open."""
    st = dict(state) if state else None
    for t, sev in sorted((e for e in evs if e[1] != "CLEARED"), key=lambda e: e[0]):
        if st and t == st["change"]:
            continue
        if st and st["status"] == "OPEN":
            st.update(occ=st["occ"] + 1, change=t)
        else:
            st = {"status": "OPEN", "occ": 1, "open": t, "change": t}
    return st


def close_fold(state, evs):
    """An OPEN row closes at the earliest clear not before its open time."""
    if not state or state["status"] != "OPEN":
        return state
    clears = sorted(t for t, sev in evs if sev == "CLEARED" and t >= state["open"])
    if not clears:
        return state
    return {**state, "status": "CLOSED", "change": clears[0]}


def test_open_and_close_match_folds(spark):
    rnd = random.Random(11)
    state_rows, event_rows, expected_open, expected_close = [], [], {}, {}
    for k in range(50):
        key = (f"B{k}", "C", None if k % 2 else "s", k, "n", "D", "V", "T")
        evs = [(rnd.randint(0, 10), rnd.choice(["MAJOR", "CLEARED"])) for _ in range(rnd.randint(0, 6))]
        st = None
        if k % 3 == 0:
            st = {"status": rnd.choice(["OPEN", "CLOSED"]), "occ": 2, "open": rnd.randint(0, 4), "change": rnd.randint(4, 6)}
            state_rows.append((*key, st["status"], "MAJOR", st["occ"], S0 + Q * st["open"], S0 + Q * st["change"], None))
        for t, sev in evs:
            event_rows.append((*key, sev, S0 + Q * t, 0, len(event_rows)))
        expected_open[key[0]] = open_fold(st, evs)
        expected_close[key[0]] = close_fold(st, evs)
    state = spark.createDataFrame(state_rows, STATE_SCHEMA)
    ev = spark.createDataFrame(event_rows, EVENT_SCHEMA)
    for fn, expected in ((alarms.open_alarms, expected_open), (alarms.close_alarms, expected_close)):
        got = {r.alarm_external_id: r for r in fn(state, ev).collect()}
        for name, st in expected.items():
            if st is None:
                assert name not in got
                continue
            r = got[name]
            assert (r.alarm_status, r.occurrence, r.open_time, r.change_time) == (
                st["status"], st["occ"], S0 + Q * st["open"], S0 + Q * st["change"]), (fn.__name__, name)
