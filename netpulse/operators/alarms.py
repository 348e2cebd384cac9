"""Fault events and the alarm table.

Events are parsed from broker records, de-duplicated by record coordinates and applied per
alarm key in event-time order (opens before clears at equal times). The ordered fold is written
with window functions: events of a key are first collapsed to distinct (time, open/clear)
points, which a partial aggregation does before any shuffle, so a flood of repeats of one alarm
does not grow the window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.operators.util import keep_where, small_side

PAYLOAD_SCHEMA = (
    "alarmExternalId string, alarmCode string, subentity string, entityId string, entityName string, "
    "domain string, vendor string, technology string, severity string, eventTime string, openTime string, "
    "description string"
)
COORDS = ["topic", "kafka_partition", "kafka_offset"]
KEY = ["alarm_external_id", "alarm_code", "subentity", "entity_id", "entity_name", "domain", "vendor", "technology"]
STATE_COLUMNS = KEY + ["alarm_status", "severity", "occurrence", "open_time", "change_time", "closure_time"]


def _millis(text: Column) -> Column:
    t = F.trim(text)
    ms = t.try_cast("double").try_cast("bigint")
    # Epoch milliseconds between 1970 and 9999 only; anything else is not a usable time.
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][0-9]+)?$") & ms.between(0, 253402300799999), F.timestamp_millis(ms))


def parse_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events and quarantined records (with coordinates and reason), one per record."""
    return _parse(messages.dropDuplicates(COORDS))


def _parse(deduped: DataFrame) -> tuple[DataFrame, DataFrame]:
    j = F.from_json("payload", PAYLOAD_SCHEMA)
    parsed = deduped.withColumn("j", j)

    def present(c: Column) -> Column:
        return c.isNotNull() & (F.trim(c) != "")

    reason = (
        F.when(F.json_object_keys("payload").isNull(), "malformed")
        .when(~present(F.col("j.alarmExternalId")), "no_external_id")
        .when(~present(F.col("j.alarmCode")), "no_alarm_code")
        .when(~present(F.col("j.severity")), "no_severity")
        .when(_millis(F.col("j.eventTime")).isNull(), "no_event_time")
    )
    parsed = parsed.withColumn("reason", reason)
    entity_id = F.when(F.trim("j.entityId").rlike(r"^-?[0-9]+$"), F.trim("j.entityId").try_cast("bigint"))
    good = keep_where(parsed, F.col("reason").isNull()).select(
        "kafka_offset",
        F.col("j.alarmExternalId").alias("alarm_external_id"),
        F.col("j.alarmCode").alias("alarm_code"),
        F.coalesce(F.col("j.subentity"), F.lit("")).alias("subentity"),
        entity_id.alias("entity_id"),
        F.trim("j.entityName").alias("entity_name"),
        F.col("j.domain").alias("domain"),
        F.col("j.vendor").alias("vendor"),
        F.col("j.technology").alias("technology"),
        F.upper(F.trim("j.severity")).alias("severity"),
        _millis(F.col("j.eventTime")).alias("event_time"),
        _millis(F.col("j.openTime")).alias("open_time"),
        "kafka_ts", "topic", "kafka_partition",
    )
    bad = keep_where(parsed, F.col("reason").isNotNull()).select(*COORDS, "kafka_ts", "reason", "payload")
    return good, bad


def _norm(df: DataFrame) -> DataFrame:
    """Key with NULL subentity read as ''."""
    return df.withColumn("subentity", F.coalesce("subentity", F.lit("")))


def _points(events: DataFrame) -> DataFrame:
    """Distinct (key, time, kind) points; kind 0 = open, 1 = clear. Severity of the first event."""
    kind = F.when(F.col("severity") == "CLEARED", F.lit(1)).otherwise(F.lit(0))
    order = F.struct("kafka_partition", "kafka_offset")
    return (
        _norm(events).withColumn("kind", kind)
        .groupBy(*KEY, "event_time", "kind")
        .agg(F.min_by("severity", order).alias("severity"))
    )


def alarm_episodes(events: DataFrame) -> DataFrame:
    """Every episode of every alarm from the whole history: open and close time, occurrences."""
    return _episodes(_points(events), KEY)


def rule_alarm_episodes(events: DataFrame) -> DataFrame:
    """Episodes of the alarms that rules raise: one row per external id and episode, with the alarm's identity.

    ``events`` are those of :func:`netpulse.operators.alerts.build_alarm_events`. Equal events count once.
    """
    key = ["alarm_external_id"]
    kind = F.when(F.col("severity") == "CLEARED", F.lit(1)).otherwise(F.lit(0)).alias("kind")
    about = events.where("severity <> 'CLEARED'").groupBy(*key).agg(
        F.min(F.struct("alarm_code", "entity_name", "subentity", "severity")).alias("about"))
    found = _episodes(events.select(*key, "event_time", kind).distinct(), key)
    return found.join(about, key).select(*key, "episode", "about.*", "status", "open_time", "close_time", "occurrences")


def _episodes(pts: DataFrame, key: list[str]) -> DataFrame:
    """Episodes from distinct (key, event_time, kind) points.

    A clear is effective only when the point before it is an open; the episode number of a
    point is one plus the number of effective clears before it.
    """
    w = Window.partitionBy(*key).orderBy("event_time", "kind")
    prev_kind = F.lag("kind").over(w)
    pts = pts.withColumn("effective", (F.col("kind") == 1) & (prev_kind == 0))
    pts = pts.filter((F.col("kind") == 0) | F.col("effective"))
    before = F.sum(F.col("effective").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    pts = pts.withColumn("episode", (F.coalesce(before, F.lit(0)) + 1).cast("int"))
    ep = pts.groupBy(*key, "episode").agg(
        F.min(F.when(F.col("kind") == 0, F.col("event_time"))).alias("open_time"),
        F.max(F.when(F.col("kind") == 1, F.col("event_time"))).alias("close_time"),
        F.count(F.when(F.col("kind") == 0, F.lit(1))).cast("int").alias("occurrences"),
    )
    return ep.select(
        *key, "episode",
        F.when(F.col("close_time").isNotNull(), F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("status"),
        "open_time", "close_time", "occurrences",
    )


def _key_join(left: DataFrame, right: DataFrame, how: str, right_prefix: str = "s_") -> DataFrame:
    """Join on the alarm key, NULL-safe; the right side's key columns carry ``right_prefix``."""
    cond = None
    for k in KEY:
        c = left[k].eqNullSafe(right[right_prefix + k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def _state_side(state: DataFrame) -> DataFrame:
    """The alarm table with prefixed columns, its key normalised and the raw subentity kept."""
    return state.select(
        *[(F.coalesce("subentity", F.lit("")) if k == "subentity" else F.col(k)).alias("s_" + k) for k in KEY],
        F.col("subentity").alias("s_sub_orig"),
        F.col("alarm_status").alias("s_status"),
        F.col("severity").alias("s_severity"),
        F.col("occurrence").alias("s_occ"),
        F.col("open_time").alias("s_open"),
        F.col("change_time").alias("s_change"),
        F.col("closure_time").alias("s_closure"),
    )


def _merge_state(st: DataFrame, updates: DataFrame, changed_only: bool = False) -> DataFrame:
    """The state side with per-key updates carrying ``n_*`` columns.

    With ``changed_only``, just the rows that have an update, with ``inserted`` (1 for a new key) and ``opened`` (1, 0 or -1).
    """
    merged = _key_join(updates, st, "left" if changed_only else "full")
    hit = F.col("n_status").isNotNull()
    existing = F.col("s_alarm_code").isNotNull()
    key_cols = []
    for k in KEY:
        if k == "subentity":
            key_cols.append(F.when(existing, F.col("s_sub_orig")).otherwise(F.col("subentity")).alias(k))
        else:
            key_cols.append(F.when(existing, F.col("s_" + k)).otherwise(F.col(k)).alias(k))
    is_open = lambda status: F.coalesce(F.col(status) == "OPEN", F.lit(False)).cast("int")
    marks = [(~existing).cast("int").alias("inserted"), (is_open("n_status") - is_open("s_status")).alias("opened")]
    return merged.select(
        *key_cols, *(marks if changed_only else []),
        F.when(hit, F.col("n_status")).otherwise(F.col("s_status")).alias("alarm_status"),
        F.when(hit, F.col("n_severity")).otherwise(F.col("s_severity")).alias("severity"),
        F.when(hit, F.col("n_occ")).otherwise(F.col("s_occ")).cast("int").alias("occurrence"),
        F.when(hit, F.col("n_open")).otherwise(F.col("s_open")).alias("open_time"),
        F.when(hit, F.col("n_change")).otherwise(F.col("s_change")).alias("change_time"),
        F.when(hit, F.col("n_closure")).otherwise(F.col("s_closure")).alias("closure_time"),
    )


def open_alarms(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply open events (severity other than CLEARED) to the alarm table.

    Per key, in time order: an event at the row's change time is skipped; an OPEN row counts a
    repeat; any other row is (re)opened with occurrence 1. With only opens, that is: the
    distinct event times, less the first when it equals the row's change time.
    """
    opens = _points(events.filter(F.col("severity") != "CLEARED"))
    st = _state_side(state)
    j = _key_join(opens, st.select(*["s_" + k for k in KEY], "s_change", "s_status", "s_occ", "s_open"), "left")
    agg = j.groupBy(*KEY).agg(
        F.min("event_time").alias("t_min"),
        F.max("event_time").alias("t_max"),
        F.count_distinct("event_time").alias("t_n"),
        F.min(F.when(F.col("event_time") != F.col("s_change"), F.col("event_time"))).alias("t_min_other"),
        F.min_by("severity", F.struct(-F.unix_micros("event_time"))).alias("last_severity"),
        F.first("s_change", ignorenulls=True).alias("change0"),
        F.first("s_status", ignorenulls=True).alias("status0"),
        F.first("s_occ", ignorenulls=True).alias("occ0"),
        F.first("s_open", ignorenulls=True).alias("open0"),
    )
    skip0 = F.coalesce(F.col("t_min") == F.col("change0"), F.lit(False))
    first_t = F.when(skip0, F.col("t_min_other")).otherwise(F.col("t_min"))
    n = F.col("t_n") - skip0.cast("long")
    was_open = F.coalesce(F.col("status0") == "OPEN", F.lit(False))
    updates = agg.withColumn("n", n).filter(F.col("n") > 0).select(
        *KEY,
        F.lit("OPEN").alias("n_status"),
        F.col("last_severity").alias("n_severity"),
        F.when(was_open, F.col("occ0") + F.col("n")).otherwise(F.col("n")).alias("n_occ"),
        F.when(was_open, F.col("open0")).otherwise(first_t).alias("n_open"),
        F.col("t_max").alias("n_change"),
        F.lit(None).cast("timestamp").alias("n_closure"),
    )
    return _merge_state(st, updates).select(*STATE_COLUMNS)


def close_alarms(state: DataFrame, events: DataFrame) -> DataFrame:
    """Close OPEN rows at the earliest clear of their key that is not before their open time."""
    clears = _points(events.filter(F.col("severity") == "CLEARED"))
    st = _state_side(state)
    open_rows = st.filter(F.col("s_status") == "OPEN").select(*["s_" + k for k in KEY], "s_occ", "s_open")
    hits = _key_join(clears, open_rows, "inner").filter(F.col("event_time") >= F.col("s_open"))
    updates = hits.groupBy(*KEY).agg(
        F.min("event_time").alias("clear_t"), F.first("s_occ").alias("occ0"), F.first("s_open").alias("open0")
    ).select(
        *KEY,
        F.lit("CLOSED").alias("n_status"), F.lit("CLEARED").alias("n_severity"),
        F.col("occ0").alias("n_occ"), F.col("open0").alias("n_open"),
        F.col("clear_t").alias("n_change"), F.col("clear_t").alias("n_closure"),
    )
    return _merge_state(st, updates).select(*STATE_COLUMNS)


def close_matching(state: DataFrame, cleared: DataFrame) -> DataFrame:
    """Close OPEN rows for which ``cleared`` has an event of the same code, entity and sub-entity.

    ``cleared`` are events raised by rules, which know an alarm by these three only.
    """
    key = ["alarm_code", "entity_name", "subentity"]
    times = _norm(cleared).groupBy(*key).agg(F.max("event_time").alias("cleared_at"))
    rows = _norm(state).join(small_side(times), key, "left")
    close = (F.col("alarm_status") == "OPEN") & (F.col("cleared_at") >= F.col("open_time"))
    return rows.withColumns({
        "alarm_status": F.when(close, "CLOSED").otherwise(F.col("alarm_status")),
        "severity": F.when(close, "CLEARED").otherwise(F.col("severity")),
        "change_time": F.when(close, F.col("cleared_at")).otherwise(F.col("change_time")),
        "closure_time": F.when(close, F.col("cleared_at")).otherwise(F.col("closure_time")),
    }).select(*STATE_COLUMNS)


def apply_history(state: DataFrame, events: DataFrame, changed_only: bool = False) -> DataFrame:
    """Apply opens and clears in time order (opens first at equal times) to the alarm table.

    An open not later than its row's last change is a replay. A clear closes an open row unless it
    precedes the row's open time, so a late clear may lie before that change; opens after it then
    count. Applying the same history twice gives the same table. Per key, the remaining points are
    folded with window functions: a clear is effective when the state before it is open, and
    only the last episode decides the final row.

    With ``changed_only``, returns just the rows that differ afterwards, with ``inserted`` (1 for a new alarm) and
    ``opened`` (by how much the row changes the number of open alarms).
    """
    st = _state_side(state)
    pts = _points(events)
    j = _key_join(pts, st.select(*["s_" + k for k in KEY], "s_status", "s_change", "s_occ", "s_open"), "left")
    closes = (F.col("kind") == 1) & (F.col("s_status") == "OPEN") & (F.col("event_time") >= F.col("s_open"))
    j = j.withColumn("first_clear", F.min(F.when(closes, F.col("event_time"))).over(Window.partitionBy(*KEY)))
    j = j.filter(F.col("s_change").isNull() | (F.col("event_time") > F.col("s_change")) | (F.col("event_time") > F.col("first_clear"))
                 | (closes & (F.col("event_time") == F.col("first_clear"))))
    w = Window.partitionBy(*KEY).orderBy("event_time", "kind")
    start_open = F.coalesce(F.col("s_status") == "OPEN", F.lit(False))
    prev_kind = F.lag("kind").over(w)
    prev_open = F.when(prev_kind.isNull(), start_open).otherwise(prev_kind == 0)
    j = j.withColumn("effective", (F.col("kind") == 1) & prev_open)
    j = j.filter((F.col("kind") == 0) | F.col("effective"))
    before = F.coalesce(F.sum(F.col("effective").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    j = j.withColumn("episode", before)
    j = j.withColumn("last_ep", F.max("episode").over(Window.partitionBy(*KEY))).filter(F.col("episode") == F.col("last_ep"))
    agg = j.groupBy(*KEY).agg(
        F.first("s_status", ignorenulls=True).alias("status0"),
        F.first("s_occ", ignorenulls=True).alias("occ0"),
        F.first("s_open", ignorenulls=True).alias("open0"),
        F.max("episode").alias("ep"),
        F.count(F.when(F.col("kind") == 0, F.lit(1))).alias("opens"),
        F.min(F.when(F.col("kind") == 0, F.col("event_time"))).alias("first_open"),
        F.max(F.when(F.col("kind") == 0, F.col("event_time"))).alias("last_open"),
        F.max(F.when(F.col("kind") == 1, F.col("event_time"))).alias("clear_t"),
        F.max_by("severity", F.struct(F.col("kind") == 0, "event_time")).alias("open_sev"),
    )
    continues = (F.col("ep") == 0) & F.coalesce(F.col("status0") == "OPEN", F.lit(False))
    closed = F.col("clear_t").isNotNull()
    updates = agg.filter((F.col("opens") > 0) | continues).select(
        *KEY,
        F.when(closed, F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("n_status"),
        F.when(closed, F.lit("CLEARED")).otherwise(F.col("open_sev")).alias("n_severity"),
        F.when(continues, F.col("occ0") + F.col("opens")).otherwise(F.col("opens")).alias("n_occ"),
        F.when(continues, F.col("open0")).otherwise(F.col("first_open")).alias("n_open"),
        F.when(closed, F.col("clear_t")).otherwise(F.col("last_open")).alias("n_change"),
        F.when(closed, F.col("clear_t")).alias("n_closure"),
    )
    return _merge_state(st, updates, changed_only).select(*STATE_COLUMNS, *(["inserted", "opened"] if changed_only else []))


def alarm_floods(events: DataFrame, window_s: int = 600, threshold: int = 50) -> DataFrame:
    """Sources whose event count in an epoch-aligned tumbling window reaches the threshold."""
    secs = F.unix_seconds("event_time")
    counts = events.groupBy(
        F.col("entity_name").alias("source"),
        F.timestamp_seconds(secs - F.pmod(secs, F.lit(window_s))).alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("source")
    return (
        counts.withColumn("min_events", F.min("events").over(w))
        .withColumn("max_events", F.max("events").over(w))
        .filter(F.col("events") >= threshold)
        .select("source", "window_start", "events", F.lit("BLACKLISTED").alias("status"), "min_events", "max_events")
    )
