"""Counter aggregation across elements (node aggregation) and across time (time aggregation).

Every counter carries a node kind and a time kind from the catalog: SUM, MIN, MAX, COUNT, AVG
or EXCLUDE_ZERO_AVG. The first stage keeps a sum ``s`` and a count ``c`` beside the value, so
averages merge by weight at every later level instead of averaging averages. All stages are
plain ``groupBy`` aggregates: their partial (map-side) aggregation keeps a hot group, such as a
whole vendor's network, from landing on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.operators.ingest import shard_keys
from netpulse.operators.util import small_side

ENTITY_DIMENSIONS = [
    "vendor", "category", "parent_ne_id", "parent_name", "band", "ne_status",
    "l1_name", "l2_name", "l3_name", "l4_name", "ne_name",
]


DEFAULT_KIND = "AVG"


def catalog_kinds(catalog: DataFrame) -> DataFrame:
    """Numeric catalogued counters with their node and time kinds and counter id.

    A numeric counter without a kind is averaged, the default aggregation.
    """
    return catalog.filter(F.col("attribute") == 0).select(
        "vendor",
        F.col("category_name").alias("category"),
        F.col("raw_file_counter_id").alias("counter"),
        F.col("counter_id"),
        F.coalesce(F.upper("node_aggregation"), F.lit(DEFAULT_KIND)).alias("kind"),
        F.coalesce(F.upper("time_aggregation"), F.lit(DEFAULT_KIND)).alias("time_kind"),
    )


def override_kinds(catalog: DataFrame, node_kind: str) -> DataFrame:
    """The catalog with one node aggregation for every numeric counter."""
    return catalog.withColumn("node_aggregation", F.when(F.col("attribute") == 0, F.lit(node_kind.upper())))


def _pick(kind: Column, total: Column, low: Column, high: Column, count: Column, avg: Column) -> Column:
    return (
        F.when(kind == "SUM", total)
        .when(kind == "MIN", low)
        .when(kind == "MAX", high)
        .when(kind == "COUNT", count.cast("double"))
        .when(kind.isin("AVG", "EXCLUDE_ZERO_AVG"), avg)
    )


def aggregate_entity(enriched: DataFrame, catalog: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """First stage: one row per (ne_id, slot_start, counter) with value, ``s`` and ``c``.

    Only catalogued numeric counters take part. For EXCLUDE_ZERO_AVG, ``s`` and ``c`` cover the
    non-zero values only. ``attributes`` names the columns of the element to keep, by default all; the rows are the
    same, and the fewer they carry the faster they are merged.
    """
    dimensions = [d for d in ENTITY_DIMENSIONS if attributes is None or d in ("vendor", "category", *attributes)]
    kinds = small_side(catalog_kinds(catalog))
    e = enriched.withColumn("ne_name", F.coalesce("element_name", "entity")).join(kinds, ["vendor", "category", "counter"])
    nz = F.when(F.col("value") != 0, F.col("value"))
    ez = F.col("kind") == "EXCLUDE_ZERO_AVG"
    # The element's dimensions depend on ne_id alone, so grouping on them adds no groups and
    # keeps every aggregate buffer fixed-width (hash aggregation, no sort).
    agg = e.groupBy("ne_id", "slot_start", "counter", "counter_id", "kind", "time_kind", *dimensions, *shard_keys(e)).agg(
        F.sum("value").alias("_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.count("value").alias("_cnt"),
        F.sum(nz).alias("_sum_nz"),
        F.count(nz).alias("_cnt_nz"),
    )
    s = F.when(ez, F.col("_sum_nz")).otherwise(F.col("_sum"))
    c = F.when(ez, F.col("_cnt_nz")).otherwise(F.col("_cnt"))
    avg = F.try_divide(s, c)
    value = _pick(F.col("kind"), F.col("_sum"), F.col("_min"), F.col("_max"), c, avg)
    return agg.select(
        "ne_id", "slot_start", "counter", "counter_id", "kind", "time_kind",
        value.alias("value"), s.cast("double").alias("s"), c.cast("bigint").alias("c"),
        *dimensions, *shard_keys(e),
    )


def merge_members(rows: DataFrame, keys: list[str], across_vendors: bool = False, count_samples: bool = False,
                  also: dict[str, Column] | None = None) -> DataFrame:
    """Node aggregation of first-stage rows over ``keys``: weighted averages from ``s`` and ``c``.

    With ``across_vendors``, counters of one name merge even if each vendor's catalog defines its own.
    COUNT gives the members with a value, or with ``count_samples`` the samples of all members.
    ``also`` holds further aggregates by name.
    """
    also = {"members": F.count(F.lit(1))} | (also or {})
    definition = ["counter_id", "kind", "time_kind"]
    shared = [F.min(c).alias(c) for c in definition] if across_vendors else []
    agg = rows.groupBy(*keys, *([] if across_vendors else definition)).agg(
        *shared,
        F.sum("value").alias("_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.count("value").alias("_cnt"),
        F.sum("s").alias("s"),
        F.sum("c").alias("c"),
        *[column.alias(name) for name, column in also.items()],
    )
    value = _pick(
        F.col("kind"), F.col("_sum"), F.col("_min"), F.col("_max"), F.col("c" if count_samples else "_cnt"),
        F.try_divide(F.col("s"), F.col("c")),
    )
    return agg.select(*keys, "counter_id", "kind", "time_kind", value.alias("value"), "s", "c", *also)


def merge_by_shard(rows: DataFrame, keys: list[str], together: list[str] | None = None) -> DataFrame:
    """``merge_members`` over ``keys`` that leaves all counters of a key together: (keys, counter_id, kind, time_kind, value, c).

    Rows with a ``shard`` are merged within it, where they already lie together. The counters of a key then
    go on as one row from each shard and are merged again. ``together`` names some of the keys: rows that are equal in
    these then lie together, so that aggregating them further needs no shuffle.
    """
    definition = ["counter_id", "kind", "time_kind"]
    if not shard_keys(rows):
        return merge_members(rows, keys).select(*keys, *definition, "value", "c")
    kind = F.col("kind")
    # x is what the counter's kind merges: values, or for averages their sums.
    x = F.when(kind.isin("AVG", "EXCLUDE_ZERO_AVG"), F.col("s")).otherwise(F.col("value"))
    merged = F.when(kind == "MIN", F.col("low")).when(kind == "MAX", F.col("high")).otherwise(F.col("total"))
    spread = [F.sum("x").alias("total"), F.min("x").alias("low"), F.max("x").alias("high"), F.sum("n").alias("n"), F.sum("c").alias("c")]
    own = rows.select("shard", *keys, *definition, x.alias("x"), F.col("value").isNotNull().cast("bigint").alias("n"), "c").groupBy(
        "shard", *keys, *definition).agg(*spread)
    packed = own.groupBy("shard", *keys).agg(F.collect_list(F.struct(*definition, merged.alias("x"), "n", "c")).alias("counters"))
    agg = packed.repartition(*(together or keys)).select(*keys, F.inline("counters")).groupBy(*keys, *definition).agg(*spread)
    value = _pick(kind, F.col("total"), F.col("low"), F.col("high"), F.col("n"), F.try_divide(F.col("total"), F.col("c")))
    return agg.select(*keys, *definition, value.alias("value"), "c")


def rollup_nodes(entity_rows: DataFrame) -> DataFrame:
    """Elements to their parent router per slot (rows without a parent stay out)."""
    rows = entity_rows.filter(F.col("parent_ne_id").isNotNull())
    return merge_members(rows, ["parent_ne_id", "parent_name", "vendor", "slot_start", "counter"], count_samples=True)


def rollup_ancestors(entity_rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Elements to all their ancestors per slot: (ancestor_id, slot_start, counter, kind, value, s, c, members, depth).

    ``paths`` comes from :func:`netpulse.operators.topology.ancestor_paths`. Rows are first merged by direct parent, so that
    only routers and not interfaces are repeated for each ancestor. An element on a cycle has ancestors of its own
    (its parent's less itself) and is merged alone. ``depth`` is the most steps up from a member.
    """
    own = F.when(F.col("on_cycle"), F.col("ne_id")).otherwise(F.try_element_at("path", F.lit(1)))
    starts = paths.select("ne_id", own.alias("start"), "on_cycle").where("start is not null")
    merged = merge_members(entity_rows.join(starts, "ne_id"), ["start", "on_cycle", "slot_start", "counter"], across_vendors=True,
                           count_samples=True)
    above = F.coalesce("path", F.array().cast("array<bigint>"))
    chain = F.when(F.col("on_cycle"), above).otherwise(F.concat(F.array("start"), above))
    fanned = merged.join(paths.select(F.col("ne_id").alias("start"), "path"), "start", "left").select(
        "slot_start", "counter", "counter_id", "kind", "time_kind", "value", "s", "c", F.col("members").alias("merged"),
        F.posexplode(chain).alias("below", "ancestor_id"))
    return merge_members(fanned, ["ancestor_id", "slot_start", "counter"], across_vendors=True, count_samples=True,
                         also={"members": F.sum("merged"), "depth": F.max(F.col("below") + 1)})


def geography_levels() -> Column:
    """The candidate levels of a row: L4..L1 by area name and L0 'ALL'.

    After exploding, rows whose area is NULL are dropped: a row joins a level only when that
    level's name is known, and L0 always.
    """
    return F.array(
        *[F.struct(F.lit(f"L{i}").alias("level"), F.col(f"l{i}_name").alias("area")) for i in (4, 3, 2, 1)],
        F.struct(F.lit("L0").alias("level"), F.lit("ALL").alias("area")),
    )


def rollup_geography(entity_rows: DataFrame) -> DataFrame:
    """Per vendor, L4..L1 areas and the L0 network in one pass (one shuffle for all levels)."""
    exploded = entity_rows.select("*", F.explode(geography_levels()).alias("lvl")).select(
        "*", F.col("lvl.level").alias("level"), F.col("lvl.area").alias("area")
    ).drop("lvl").filter(F.col("area").isNotNull())
    return merge_members(exploded, ["vendor", "level", "area", "slot_start", "counter"])


def rollup_subgroups(entity_rows: DataFrame) -> DataFrame:
    """Network totals per slot by band, by on-air status and by both (interfaces only)."""
    rows = entity_rows.filter(F.col("category") == "INTERFACE").withColumn(
        "onair", F.coalesce(F.col("ne_status") == "ONAIR", F.lit(False))
    )
    null_bool = F.lit(None).cast("boolean")
    null_text = F.lit(None).cast("string")
    sets = F.array(
        F.struct(F.lit("BAND").alias("g"), F.col("band").alias("b"), null_bool.alias("o")),
        F.struct(F.lit("STATUS").alias("g"), null_text.alias("b"), F.col("onair").alias("o")),
        F.struct(F.lit("BAND_STATUS").alias("g"), F.col("band").alias("b"), F.col("onair").alias("o")),
    )
    exploded = rows.select("*", F.explode(sets).alias("gs")).select(
        "vendor", "slot_start", "counter", "counter_id", "kind", "time_kind", "value", "s", "c",
        F.col("gs.g").alias("grouping"), F.col("gs.b").alias("sub_band"), F.col("gs.o").alias("sub_onair"),
    ).filter((F.col("grouping") == "STATUS") | F.col("sub_band").isNotNull())
    merged = merge_members(exploded, ["vendor", "grouping", "sub_band", "sub_onair", "slot_start", "counter"])
    return merged.withColumnRenamed("sub_band", "band").withColumnRenamed("sub_onair", "onair")


def time_aggregate(kind: Column, value: Column) -> dict[str, Column]:
    """Aggregates needed to apply a time kind over slot values (see ``pick_time``)."""
    nz = F.when(value != 0, value)
    return {
        "_sum": F.sum(value), "_min": F.min(value), "_max": F.max(value),
        "_cnt": F.count(value), "_avg": F.avg(value), "_avg_nz": F.avg(nz),
    }


def pick_time(kind: Column) -> Column:
    return (
        F.when(kind == "SUM", F.col("_sum"))
        .when(kind == "MIN", F.col("_min"))
        .when(kind == "MAX", F.col("_max"))
        .when(kind == "COUNT", F.col("_cnt").cast("double"))
        .when(kind == "AVG", F.col("_avg"))
        .when(kind == "EXCLUDE_ZERO_AVG", F.col("_avg_nz"))
    )


def over_time(rows: DataFrame, keys: list[str], kind_col: str = "time_kind", value_col: str = "value") -> DataFrame:
    """Apply each row's time kind over its slot values within ``keys``."""
    aggs = time_aggregate(F.col(kind_col), F.col(value_col))
    agg = rows.groupBy(*keys, kind_col).agg(
        *[c.alias(n) for n, c in aggs.items()], F.count(F.lit(1)).alias("slots")
    )
    return agg.select(*keys, kind_col, pick_time(F.col(kind_col)).alias("value"), "slots")


GRAINS = {"HOUR": "hour", "DAY": "day", "WEEK": "week", "MONTH": "month", "YEAR": "year"}


def bucket_start(ts: Column, grain: str) -> Column:
    """Start of the hour, day, ISO week (Monday) or calendar month of a UTC timestamp."""
    return F.date_trunc(GRAINS[grain.upper()], ts)


def rollup_time(entity_rows: DataFrame, grain: str = "DAY") -> DataFrame:
    """Per element and counter, slot values rolled into hour, day, week or month buckets."""
    rows = entity_rows.withColumn("bucket_start", bucket_start(F.col("slot_start"), grain))
    out = over_time(rows, ["bucket_start", "ne_id", "counter"])
    return out.select(F.lit(grain.upper()).alias("grain"), "bucket_start", "ne_id", "counter", "value", "slots")


def aggregate_node_then_time(node_rows: DataFrame, time_override: str | None = None) -> DataFrame:
    """``rollup_nodes`` rows to one value per router, UTC day and counter by its time kind.

    ``time_override`` replaces the time kind of every counter. To replace the node kind, aggregate the
    elements with ``override_kinds`` first: an average without zeros needs the single values.
    """
    from netpulse.functions.columns import utc_date

    rows = node_rows.withColumn("day", utc_date("slot_start"))
    if time_override:
        rows = rows.withColumn("time_kind", F.lit(time_override.upper()))
    return over_time(rows, ["parent_ne_id", "day", "counter"]).select("parent_ne_id", "day", "counter", "value")


def aggregate_custom_group(entity_rows: DataFrame, names: list[str], group_name: str = "CUSTOM_GROUP") -> DataFrame:
    """A user's list of routers as one named entity per slot (names matched ignoring case)."""
    keys = sorted({n.strip().upper() for n in names})
    rows = entity_rows.filter(F.upper(F.trim("parent_name")).isin(*keys))
    # Vendors number the same counter differently; for the group it is one counter.
    return merge_members(rows.withColumn("group_name", F.lit(group_name)), ["group_name", "slot_start", "counter"],
                         across_vendors=True)


def aggregate_exclude_zero(enriched_numeric: DataFrame, category: str = "DEVICE", counter: str = "bgpDownPeers") -> DataFrame:
    """Mean of non-zero values per area and slot, and the number of non-null members."""
    rows = enriched_numeric.filter(
        (F.col("category") == category) & (F.col("counter") == counter) & F.col("l4_name").isNotNull()
    )
    return rows.groupBy("l4_name", "slot_start").agg(
        F.avg(F.when(F.col("value") != 0, F.col("value"))).alias("value"),
        F.count("value").alias("members"),
    )


@dataclass(frozen=True)
class CounterVariable:
    """A counter over the elements whose attributes (columns of first-stage rows) are in the given lists.

    A list that holds 'Individual' doesn't restrict; a missing attribute is in no list.
    """

    counter: str
    within: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def counts(self) -> Column:
        found = F.col("counter") == self.counter
        for attribute, values in self.within:
            if "Individual" not in values:
                found = found & F.coalesce(F.col(attribute).isin(*values), F.lit(False))
        return found


def filter_subcategories(entity_rows: DataFrame, variables: dict[str, CounterVariable]) -> DataFrame:
    """All variables per router and slot in one pass: each row goes to every variable that counts it."""
    names = F.array_compact(F.array(*[F.when(v.counts(), F.lit(name)) for name, v in variables.items()]))
    rows = entity_rows.where(F.col("parent_ne_id").isNotNull() & F.col("counter").isin(*{v.counter for v in variables.values()}))
    return merge_members(rows.withColumn("variable", F.explode(names)), ["parent_ne_id", "slot_start", "variable"], across_vendors=True,
                         count_samples=True)


CLUBBED, INDIVIDUAL = "CLUBBED", "INDIVIDUAL"


@dataclass(frozen=True)
class LevelChoice:
    """What a report or rule keeps apart: for each geography tier, router and interface one of
    ``CLUBBED`` (merged), ``INDIVIDUAL`` (kept apart) or a tuple of names (only those, kept apart).

    ``group`` lists routers that count as one node.
    """

    l1: str | tuple[str, ...] = CLUBBED
    l2: str | tuple[str, ...] = CLUBBED
    l3: str | tuple[str, ...] = CLUBBED
    l4: str | tuple[str, ...] = CLUBBED
    node: str | tuple[str, ...] = CLUBBED
    cells: str | tuple[str, ...] = CLUBBED
    group: tuple[str, ...] = ()

    def parts(self) -> dict[str, Column]:
        """The name of each tier that is kept apart; a device is its own router."""
        names = {f"l{i}": F.col(f"l{i}_name") for i in range(1, 5)}
        names |= {"node": F.coalesce("parent_name", "ne_name"), "cells": F.col("ne_name")}
        return {tier: name for tier, name in names.items() if getattr(self, tier) != CLUBBED}

    def attributes(self) -> list[str]:
        """The columns of first-stage rows that ``label`` reads, besides those that every row has."""
        tiers = [f"l{i}_name" for i in range(1, 5) if getattr(self, f"l{i}") != CLUBBED]
        return tiers + (["parent_name", "ne_name"] if self.group or (self.node, self.cells) != (CLUBBED, CLUBBED) else [])

    def label(self) -> Column:
        """The node that a first-stage row belongs to; NULL if it belongs to none."""
        parts = self.parts()
        keep = F.lit(True)
        for tier, name in parts.items():
            chosen = getattr(self, tier)
            keep = keep & (name.isNotNull() if chosen == INDIVIDUAL else _among(name, chosen))
        if self.group:
            keep = keep & _among(F.coalesce("parent_name", "ne_name"), self.group)
        if "cells" in parts:  # an interface's name begins with its router's
            parts.pop("node", None)
        return F.when(keep, F.concat_ws("/", *parts.values()) if parts else F.lit("GROUP" if self.group else "ALL"))


def _among(name: Column, chosen: tuple[str, ...]) -> Column:
    return F.coalesce(F.upper(F.trim(name)).isin(*sorted({c.strip().upper() for c in chosen})), F.lit(False))


def rollup_choices(entity_rows: DataFrame, choices: list[LevelChoice], period: str | None = None) -> DataFrame:
    """First-stage rows merged by every choice at once: (vendor, level, node, slot_start, counter_id, value, ...).

    ``level`` is the position of the choice in the list, as text. With a ``period`` such as ``hour``, rows also have its
    start as ``period_start``, and the slots of a node and period lie together.
    """
    nodes = F.array(*[F.struct(F.lit(str(i)).alias("level"), c.label().alias("node")) for i, c in enumerate(choices)])
    rows = entity_rows.select("vendor", "slot_start", "counter_id", "kind", "time_kind", "value", "s", "c", *shard_keys(entity_rows),
                              F.explode(nodes).alias("n")).select("*", "n.level", "n.node").drop("n").filter(F.col("node").isNotNull())
    return merge_slots(rows, ["vendor", "level", "node"], period)


def merge_slots(rows: DataFrame, series: list[str], period: str | None = None) -> DataFrame:
    """``merge_by_shard`` per slot of each series; with a ``period``, its start is added and its slots lie together."""
    if not period:
        return merge_by_shard(rows, [*series, "slot_start"])
    rows = rows.withColumn("period_start", F.date_trunc(period, "slot_start"))
    return merge_by_shard(rows, [*series, "period_start", "slot_start"], [*series, "period_start"])
