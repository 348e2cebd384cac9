"""Telemetry ingestion: landed lines to long samples, collapsed samples and counter deltas.

A landed SNMP line is ``{"name", "tags", "fields", "timestamp"}``. Parsing is one ``from_json``
with a declared map schema, so numbers arrive as their JSON text and every vendor shares one
plan. The long sample layout ``(vendor, category, entity, slot_start, counter, value, text)``
is the common currency of the rest of the library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import (
    FIVE_MINUTE_SECONDS,
    MISSING_TEXT,
    QUARTER_SECONDS,
    finite_number,
    floor_seconds,
    path_arrival_slot,
    path_file_name,
    path_vendor,
)
from netpulse.operators.util import keep_where, small_side, stored_bytes

LINE_SCHEMA = "name string, tags map<string,string>, fields map<string,string>, timestamp string"
SAMPLE_KEYS = ["vendor", "category", "entity", "slot_start", "counter"]
SERIES_KEYS = ["vendor", "category", "entity", "counter"]
# Times first: rows are sorted by these, and times compare faster than names.
SLOT_KEYS = ["slot_start", "entity", "category", "vendor"]
IST_OFFSET = "+05:30"
# Stored bytes of telemetry lines for each task that works on gathered samples, which are many times larger.
GATHER_BYTES = 1024 * 1024
# Spark gives rows that don't come from files an estimate beyond any real size.
UNKNOWN_BYTES = 1 << 50
# Last second of year 9999: larger epoch values cannot be timestamps.
MAX_EPOCH = 253402300799


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(F.length(c) > 0, c) for c in cols])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse landed telemetry lines and give each a rejection ``reason`` (NULL when accepted).

    Reasons, first that applies: ``empty``, ``malformed`` (not a JSON object), ``no_host``,
    ``no_timestamp`` (absent, or neither a JSON number nor a string of digits) and ``no_fields``
    (no field with a non-null value). Adds ``j`` (the parsed line), ``host`` and ``epoch``.
    """
    j = F.from_json("raw", LINE_SCHEMA)
    parsed = lines.withColumn("j", j)
    host = _first_non_empty(F.col("j.tags")["agent_host"], F.col("j.tags")["router_ip"])
    ts_text = F.trim(F.col("j.timestamp"))
    ts_is_text = F.col("raw").rlike(r'"timestamp"\s*:\s*"')
    ts_number = ts_text.try_cast("double")
    raw_epoch = (
        F.when(ts_is_text & ts_text.rlike(r"^[0-9]+$"), ts_text.try_cast("bigint"))
        .when(~ts_is_text & ts_number.between(0, MAX_EPOCH), F.floor(ts_number))
    )
    epoch = F.when(raw_epoch.between(0, MAX_EPOCH), raw_epoch)
    live_fields = F.map_filter(F.col("j.fields"), lambda k, v: v.isNotNull())
    reason = (
        F.when(F.trim(F.col("raw")) == "", "empty")
        .when(F.json_object_keys("raw").isNull(), "malformed")
        .when(host.isNull(), "no_host")
        .when(epoch.isNull(), "no_timestamp")
        .when(F.col("j.fields").isNull() | (F.size(live_fields) == 0), "no_fields")
    )
    return (
        parsed.withColumn("host", host)
        .withColumn("epoch", epoch)
        .withColumn("reason", reason)
    )


def _whole() -> Column:
    """A JSON object with a name, tags, fields and a time; its host and field values may be missing."""
    parts = [F.col(c).isNotNull() for c in ("j.name", "j.tags", "j.fields", "epoch")]
    return parts[0] & parts[1] & parts[2] & parts[3] & F.json_object_keys("raw").isNotNull()


def _accepted() -> Column:
    return F.col("reason").isNull() & F.col("j.name").isNotNull() & F.col("j.tags").isNotNull()


def whole_lines(lines: DataFrame) -> DataFrame:
    """Lines worth keeping as they are: parsed, with name, tags, fields and timestamp."""
    return keep_where(parse_lines(lines), _whole())


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingestion accepts: parsed, named, with host, timestamp and fields objects."""
    return keep_where(parse_lines(lines), _accepted())


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason that applies; accepted lines are not returned."""
    return keep_where(parse_lines(lines), F.col("reason").isNotNull()).select("source_path", "line_no", "reason")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines (parsed) and quarantined lines (with reason) from one parse."""
    parsed = parse_lines(lines)
    good = keep_where(parsed, _accepted())
    bad = keep_where(parsed, F.col("reason").isNotNull()).select("source_path", "line_no", "reason")
    return good, bad


def _category() -> Column:
    name = F.upper(F.col("j.name"))
    return F.when(name == "SNMP", F.lit("DEVICE")).otherwise(name)


def entity_shard(entity: str | Column, shards: int) -> Column:
    """A number below ``shards`` that follows from an entity's name, whatever its case."""
    return F.pmod(F.xxhash64(F.upper(F.trim(entity))), F.lit(shards)).cast("int")


def gather_by_entity(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Bring the rows of an entity together, in partitions whose number grows with the stored size of ``source``.

    The interfaces of a router are spread over them, since one router can have a large part of all rows.
    """
    parts = gather_parts(source)
    return rows.withColumn("shard", entity_shard("entity", parts)).repartition(parts, "shard")


def gather_parts(source: DataFrame) -> int:
    """Partitions in which samples read from ``source`` fit into a task's memory; the session's number if its size is unknown."""
    spark, size = source.sparkSession, stored_bytes(source)
    if size >= UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, size // GATHER_BYTES)


def shard_keys(rows: DataFrame) -> list[str]:
    """``shard`` if ``rows`` were gathered by entity, else nothing.

    The shard follows from the entity, so it adds no groups to a key that holds the entity. Spark then sees that
    the rows of a group are already together and doesn't shuffle them again.
    """
    return [c for c in rows.columns if c == "shard"]


def samples_from_parsed(good: DataFrame, accepted: Column | None = None, gather: bool = False, pack: bool = False) -> DataFrame:
    """Long samples from parsed lines: one row per accepted line and non-null field.

    With ``accepted``, lines failing it are dropped by the explode itself (a NULL map gives no
    rows), so no filter is pushed below the parse. With ``gather``, the lines of an entity are brought together
    while each is still one row, and the samples keep their ``shard``. With ``pack``, each line stays one row, with its
    ``fields`` as a map: ``collapse_samples`` and ``counter_delta`` take such rows too and have far fewer to sort and merge.
    """
    descr = F.col("j.tags")["ifDescr"]
    entity = F.when(
        descr.isNotNull(),
        F.concat(F.col("host"), F.lit("_"), F.trim(F.substring_index(descr, ",", 1))),
    ).otherwise(F.col("host"))
    ts = F.timestamp_seconds(F.col("epoch"))
    fields = F.col("j.fields") if accepted is None else F.when(accepted, F.col("j.fields"))
    # Accepted lines have a name and a host. Saying so spares a check for NULL, for which Spark would parse each line again.
    lines = good.select(
        path_vendor("source_path").alias("vendor"),
        F.coalesce(_category(), F.lit("")).alias("category"),
        F.col("host"),
        F.coalesce(entity, F.lit("")).alias("entity"),
        ts.alias("ts"),
        floor_seconds(ts, QUARTER_SECONDS).alias("slot_start"),
        path_arrival_slot("source_path").alias("arrival_slot"),
        fields.alias("fields"),
    )
    if gather:
        lines = gather_by_entity(lines, good)
    if pack:
        return lines
    known = [c for c in lines.columns if c != "fields"]
    base = lines.select(*known, F.explode(F.map_filter("fields", lambda k, v: v.isNotNull())).alias("counter", "raw_value"))
    value = finite_number("raw_value")
    text = F.when(value.isNull() & ~F.col("raw_value").isin(*MISSING_TEXT), F.col("raw_value"))
    return base.select(
        "vendor", "category", "host", "entity", "ts", "slot_start", "arrival_slot", "counter",
        value.alias("value"), text.alias("text"), *shard_keys(base),
    )


def ingest_snmp_json(lines: DataFrame, gather: bool = False, pack: bool = False) -> DataFrame:
    """SNMP telemetry lines to long samples (invalid lines are dropped; see ``split_lines``).

    With ``gather``, the samples of an entity lie together; with ``pack``, those of a line are one row
    (see ``samples_from_parsed``).
    """
    return samples_from_parsed(parse_lines(lines), _accepted(), gather, pack)


def ingest_five_minute_json(lines: DataFrame) -> DataFrame:
    """Five-minute feed: entity from ``ifName``, tags kept beside fields, slot rounded to the minute.

    The slot adds a minute when the second is 30 or more, then floors to five minutes.
    """
    good = keep_where(parse_lines(lines), _whole() & F.col("host").isNotNull())
    if_name = F.col("j.tags")["ifName"]
    entity = F.when(if_name.isNotNull(), F.concat(F.col("host"), F.lit("_"), if_name)).otherwise(
        F.col("host")
    )
    secs = F.col("epoch")
    rounded = secs + F.when(F.pmod(secs, F.lit(60)) >= 30, F.lit(60)).otherwise(F.lit(0))
    slot = F.timestamp_seconds(rounded - F.pmod(rounded, F.lit(FIVE_MINUTE_SECONDS)))
    fields = F.map_filter(F.col("j.fields"), lambda k, v: v.isNotNull())
    tags = F.map_filter(
        F.col("j.tags"), lambda k, v: v.isNotNull() & ~F.map_contains_key(fields, k)
    )
    return good.select(
        F.upper(F.col("j.name")).alias("category"),
        entity.alias("entity"),
        slot.alias("slot_start"),
        F.map_concat(tags, fields).alias("counters"),
    )


def collapse_samples(samples: DataFrame, cluster_by_series: bool = False) -> DataFrame:
    """One value per (vendor, category, entity, slot_start, counter).

    ``value`` is the mean of the numeric samples; ``text`` is a text value when none is numeric.
    With ``cluster_by_series`` the rows are hash-partitioned by series first, so a following
    per-series window (``counter_delta``) reuses this shuffle instead of adding its own.
    Packed samples give one row per entity and slot, with the numeric counters as a map ``numbers``.
    """
    gathered = shard_keys(samples)
    if "fields" in samples.columns:
        return _collapse_packed(samples, [*SLOT_KEYS, *gathered])
    batch = [F.max("batch").alias("batch")] if "batch" in samples.columns else []
    if cluster_by_series and not gathered:
        samples = samples.repartition(*SERIES_KEYS)
    return (
        samples.groupBy(*SAMPLE_KEYS, *gathered)
        .agg(
            F.avg("value").alias("value"),
            F.max("text").alias("any_text"),
            F.count(F.lit(1)).alias("sample_count"),
            *batch,
        )
        .select(
            *SAMPLE_KEYS,
            "value",
            F.when(F.col("value").isNull(), F.col("any_text")).alias("text"),
            "sample_count",
            *["batch" for _ in batch],
            *gathered,
        )
    )


def _collapse_packed(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Keys and ``numbers``: each numeric counter of the lines with the mean of its values."""
    found = lines.groupBy(*keys).agg(F.flatten(F.collect_list(F.map_entries("fields"))).alias("found"))
    samples = F.transform("found", lambda f: F.struct(f["key"].alias("counter"), finite_number(f["value"]).alias("value")))
    found = found.select(*keys, F.filter(samples, lambda s: s["value"].isNotNull()).alias("samples"))
    found = found.withColumn("names", F.array_distinct("samples.counter"))

    def mean(name: Column) -> Column:
        values = F.filter("samples", lambda s: s["counter"] == name)["value"]
        return F.struct(name.alias("counter"), (F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)).alias("value"))

    single = F.size("names") == F.size("samples")
    return found.select(*keys, F.map_from_entries(F.when(single, F.col("samples")).otherwise(F.transform("names", mean))).alias("numbers"))


def cumulative_counters(catalog: DataFrame) -> DataFrame:
    """Catalogued cumulative counters: (vendor, category, counter)."""
    return (
        catalog.filter(F.col("delta") == 1)
        .select(
            F.col("vendor"),
            F.col("category_name").alias("category"),
            F.col("raw_file_counter_id").alias("counter"),
        )
        .distinct()
    )


def counter_delta(collapsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-slot deltas of cumulative counters; gauges and uncatalogued counters pass through.

    A cumulative sample gives a row only when the same series has a value exactly one slot
    earlier and the counter did not go down (a reset). The previous value is read with a range
    frame on epoch seconds, so a gap is never bridged by an older slot.
    """
    return delta_states(collapsed, catalog).filter("present").select(*SAMPLE_KEYS, "value", "is_delta", *shard_keys(collapsed))


def delta_states(collapsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every numeric sample with its delta and whether it gives one (``present``).

    If ``collapsed`` says in which ``batch`` a sample last changed, so do the rows; a delta also changes with
    the sample before it.
    """
    if "numbers" in collapsed.columns:
        return _packed_delta_states(collapsed, catalog)
    flagged = collapsed.join(
        small_side(cumulative_counters(catalog).withColumn("is_delta", F.lit(True))),
        ["vendor", "category", "counter"],
        "left",
    ).withColumn("is_delta", F.coalesce(F.col("is_delta"), F.lit(False)))
    series = Window.partitionBy(*SERIES_KEYS, *shard_keys(collapsed)).orderBy(F.unix_seconds("slot_start"))
    prev = F.first("value").over(series.rangeBetween(-QUARTER_SECONDS, -QUARTER_SECONDS))
    with_prev = flagged.filter(F.col("value").isNotNull()).withColumn("prev", prev)
    keep = ~F.col("is_delta") | (F.col("prev").isNotNull() & (F.col("value") >= F.col("prev")))
    batch = []
    if "batch" in collapsed.columns:
        with_prev = with_prev.withColumn("prev_batch", F.first("batch").over(series.rangeBetween(-QUARTER_SECONDS, -QUARTER_SECONDS)))
        batch = [F.greatest("batch", "prev_batch").alias("batch")]
    return with_prev.select(
        *SAMPLE_KEYS,
        F.when(F.col("is_delta"), F.col("value") - F.col("prev")).otherwise(F.col("value")).alias("value"),
        "is_delta",
        keep.alias("present"),
        *batch,
        *shard_keys(collapsed),
    )


def _packed_delta_states(collapsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``delta_states`` of packed rows: the slot before is looked up once for all counters of an entity."""
    keys = [*SLOT_KEYS, *shard_keys(collapsed)]
    slots = Window.partitionBy(*[k for k in keys if k != "slot_start"]).orderBy(F.unix_seconds("slot_start"))
    before = F.first("numbers").over(slots.rangeBetween(-QUARTER_SECONDS, -QUARTER_SECONDS))
    samples = collapsed.withColumn("before", before).select(*keys, "before", F.explode("numbers").alias("counter", "value"))
    cumulative = small_side(cumulative_counters(catalog).withColumn("is_delta", F.lit(True)))
    flagged = samples.select(*keys, "counter", "value", F.try_element_at("before", F.col("counter")).alias("prev")).join(
        cumulative, ["vendor", "category", "counter"], "left").withColumn("is_delta", F.coalesce("is_delta", F.lit(False)))
    return flagged.select(
        *SAMPLE_KEYS,
        F.when(F.col("is_delta"), F.col("value") - F.col("prev")).otherwise(F.col("value")).alias("value"),
        "is_delta",
        (~F.col("is_delta") | F.coalesce(F.col("value") >= F.col("prev"), F.lit(False))).alias("present"),
        *shard_keys(collapsed),
    )


def count_by_host(lines: DataFrame) -> DataFrame:
    """Records per reporting host, exact text; unparseable or host-less lines count under NULL."""
    tags = F.from_json("raw", "tags map<string,string>")["tags"]
    host = F.coalesce(tags["agent_host"], tags["router_ip"])
    return lines.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- optical NMS exports


def ingest_long_csv(csv_lines: DataFrame) -> DataFrame:
    """Pipe-delimited long CSV (one counter per line) from the ``nms-adva`` exports.

    Fields from zero: 2 counter, 5 NE, 6 entity, 7 period end (``yyyyMMddHHmmss`` at UTC+05:30),
    8 value. ``OM-`` entities lose their last ``-`` suffix.
    """
    rows = csv_lines.filter(F.col("source_path").startswith("sftp://nms-adva/"))
    rows = rows.filter(
        ~F.col("raw").startswith("#")
        & (F.trim("raw") != "")
        & ~F.col("raw").startswith("Connection|")
    )
    parts = F.split(F.col("raw"), r"\|", -1)
    rows = rows.withColumn("f", parts).filter(F.size("f") == 9)

    def clean(c: Column) -> Column:
        return F.upper(F.trim(F.regexp_replace(c, r"[()]", "")))

    ent = F.col("f")[6]
    ent = F.when(ent.contains("OM-"), F.regexp_extract(ent, r"^(.*)-[^-]*$", 1)).otherwise(ent)
    period_end = _compact_end_time(F.col("f")[7])
    value_text = F.trim(F.col("f")[8])
    return rows.select(
        F.lit("OTN_PM").alias("category"),
        F.concat(clean(F.col("f")[5]), F.lit("_"), clean(ent)).alias("entity"),
        period_end.alias("period_end"),
        clean(F.col("f")[2]).alias("counter"),
        F.when(value_text != "", value_text.try_cast("double")).alias("value"),
    ).filter(F.col("period_end").isNotNull())


def _compact_end_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` (IST) to UTC."""
    return F.when(text.rlike(r"^\d{14}$"), F.try_to_timestamp(F.concat(text, F.lit(IST_OFFSET)), F.lit("yyyyMMddHHmmssXXX")))


def _ist_end_time(text: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss IST yyyy`` or ``dd-MM-yyyy HH:mm:ss`` (both IST) to UTC."""
    t = F.trim(text)
    long_form = r"^[A-Za-z]{3} ([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) IST (\d{4})$"
    long_text = F.concat_ws(
        " ",
        F.regexp_extract(t, long_form, 1),
        F.lpad(F.regexp_extract(t, long_form, 2), 2, "0"),
        F.regexp_extract(t, long_form, 4),
        F.regexp_extract(t, long_form, 3),
        F.lit(IST_OFFSET),
    )
    return (
        F.when(t.rlike(long_form), F.try_to_timestamp(long_text, F.lit("MMM dd yyyy HH:mm:ss XXX")))
        .when(
            t.rlike(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"),
            F.try_to_timestamp(F.concat(t, F.lit(" " + IST_OFFSET)), F.lit("dd-MM-yyyy HH:mm:ss XXX")),
        )
    )


def ingest_wide_csv(csv_lines: DataFrame) -> DataFrame:
    """Wide CSV from the ``nms-tejas`` exports: one column per counter after ``End Time``.

    The category comes from the file name (``PMReport_<category>_...``); each file's first line
    is its header, joined back to the data lines of the same file.
    """
    rows = csv_lines.filter(F.col("source_path").startswith("sftp://nms-tejas/"))
    headers = (
        rows.filter(F.col("line_no") == 1)
        .groupBy("source_path")
        .agg(F.min("raw").alias("header"))
    )
    data = rows.filter((F.col("line_no") > 1) & (F.trim("raw") != ""))
    joined = data.join(headers, "source_path")
    names = F.split(F.col("header"), ",", -1)
    cells = F.split(F.col("raw"), ",", -1)
    category = F.regexp_extract(path_file_name("source_path"), r"PMReport_([^_]+)_", 1)
    def cell(i: int | Column) -> Column:
        # A short line has fewer cells than its header; a missing cell is NULL, not an error.
        return F.try_element_at(cells, i if isinstance(i, Column) else F.lit(i))

    exploded = joined.select(
        category.alias("category"),
        F.concat(F.trim(cell(1)), F.lit("_"), F.trim(cell(2))).alias("entity"),
        _ist_end_time(cell(3)).alias("period_end"),
        F.posexplode(F.slice(names, 4, F.size(names))).alias("pos", "counter"),
        cells.alias("cells"),
    )
    value = finite_number(F.trim(F.try_element_at("cells", (F.col("pos") + 4).cast("int"))))
    return (
        exploded.filter(F.col("period_end").isNotNull())
        .select("category", "entity", "period_end", F.trim("counter").alias("counter"), value.alias("value"))
        .filter(F.col("value").isNotNull())
    )


def quarantine_optical_lines(csv_lines: DataFrame) -> DataFrame:
    """Data lines of both exports that give no sample, with the reason: (source_path, line_no, raw, reason)."""
    long = F.col("source_path").startswith("sftp://nms-adva/")
    wide = F.col("source_path").startswith("sftp://nms-tejas/")
    fields, cells = F.split("raw", r"\|", -1), F.split("raw", ",", -1)
    header = F.when(long, F.col("raw").startswith("#") | F.col("raw").startswith("Connection|")).otherwise(F.col("line_no") == 1)
    end = F.when(long, _compact_end_time(F.try_element_at(fields, F.lit(8)))).otherwise(_ist_end_time(F.try_element_at(cells, F.lit(3))))
    reason = F.when(long & (F.size(fields) != 9), F.lit("number of fields")).when(end.isNull(), F.lit("period end"))
    rows = csv_lines.filter((long | wide) & (F.trim("raw") != "") & ~header).dropDuplicates(["source_path", "line_no"])
    return keep_where(rows.select("source_path", "line_no", "raw", reason.alias("reason")), F.col("reason").isNotNull())


# ---------------------------------------------------------------- distinguished-name attributes


def extract_dn_attributes(df: DataFrame, dn_col: str, names: list[str]) -> DataFrame:
    """Add one column per attribute read from a distinguished name: ``name=value`` or ``name-value/``."""
    out = df
    for n in names:
        eq = F.regexp_extract(F.col(dn_col), rf"(?:^|[,/]){n}=([^,/]+)", 1)
        dash = F.regexp_extract(F.col(dn_col), rf"(?:^|[,/]){n}-([^,/]+)/", 1)
        out = out.withColumn(n, F.coalesce(F.nullif(eq, F.lit("")), F.nullif(dash, F.lit(""))))
    return out
