"""Counters of optical equipment: samples of both vendors' exports, rolled up from port to network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.columns import QUARTER_SECONDS, floor_seconds
from netpulse.operators import aggregate, ingest
from netpulse.operators.util import small_side


def _plain_name(counter: Column) -> Column:
    return F.upper(F.trim(F.regexp_replace(counter, r"[()]", "")))


def optical_samples(csv_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One value per (vendor, entity, slot_start, counter_id), with the counter's aggregation kinds.

    The exports write counter names with and without parentheses and in either case, so both sides are compared
    without them. Copies of a landed line count once; other repeats within a quarter hour are averaged. Counters
    outside the catalog are dropped. Values belong to their period and are never differenced.
    """
    lines = csv_lines.dropDuplicates(["source_path", "line_no"])
    samples = ingest.ingest_long_csv(lines).withColumn("vendor", F.lit("ADVA")).unionByName(
        ingest.ingest_wide_csv(lines).withColumn("vendor", F.lit("TEJAS"))).where("value is not null")
    kinds = aggregate.catalog_kinds(catalog).withColumn("counter", _plain_name(F.col("counter")))
    known = samples.withColumn("counter", _plain_name(F.col("counter"))).join(small_side(kinds), ["vendor", "category", "counter"])
    return known.groupBy("vendor", "entity", floor_seconds("period_end", QUARTER_SECONDS).alias("slot_start"),
                         "counter_id", "kind", "time_kind").agg(F.avg("value").alias("value"))


def optical_levels(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Counters per port (MO), node, area (L4 to L1) and network (L0), in one aggregation.

    A port's node is its name up to the first ``_``; the inventory element of that name gives the areas. A node that
    the inventory lacks still counts for its network. Above the port every value weighs the same.
    """
    named = inventory.groupBy("name_key").agg(F.min_by(F.struct("ne_id", "l1_name", "l2_name", "l3_name", "l4_name"), "ne_id").alias("e"))
    rows = samples.withColumn("node_name", F.substring_index("entity", "_", 1))
    for name, found in (("entity", "port"), ("node_name", "owner")):
        side = named.select(F.col("name_key").alias(f"{found}_key"), F.col("e").alias(found))
        rows = rows.join(small_side(side), F.upper(name) == F.col(f"{found}_key"), "left")
    no_id = F.lit(None).cast("bigint")
    levels = [("MO", F.col("entity"), F.col("port.ne_id")), ("NODE", F.col("node_name"), F.col("owner.ne_id")),
              *[(f"L{i}", F.col(f"owner.l{i}_name"), no_id) for i in (4, 3, 2, 1)], ("L0", F.lit("ALL"), no_id)]
    counted = F.when((F.col("kind") != "EXCLUDE_ZERO_AVG") | (F.col("value") != 0), F.col("value"))
    fanned = rows.select(
        "vendor", "slot_start", "counter_id", "kind", "time_kind", "value", counted.alias("s"), counted.isNotNull().cast("bigint").alias("c"),
        F.inline(F.array(*[F.struct(F.lit(level).alias("level"), node.alias("node"), key.alias("node_id")) for level, node, key in levels]))
    ).where("node is not null")
    merged = aggregate.merge_members(fanned, ["vendor", "level", "node", "node_id", "slot_start"], also={"own": F.max("value")})
    return merged.withColumn("value", F.when(F.col("level") == "MO", F.col("own")).otherwise(F.col("value"))).select(
        "vendor", "level", "node", "node_id", "slot_start", "counter_id", "kind", "time_kind", "value")
