"""Topology: the flat element dimension, enrichment of samples and scope selection.

The inventory is one flat row per live element with its parent and four geography tiers, so a
rollup to any level is a ``groupBy`` on one of its columns rather than a chain of lookups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.operators.util import BROADCAST_BYTE_LIMIT, small_side, stored_bytes
from netpulse.session import stored

INVENTORY_COLUMNS = [
    "ne_id", "ne_name", "name_key", "ne_type", "vendor", "technology", "ne_status", "band",
    "parent_ne_id", "parent_name", "l1_name", "l2_name", "l3_name", "l4_name",
]


def build_inventory(elements: DataFrame, geographies: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Live, named elements with parent name and geography names L1..L4.

    Parent names come from any element with that id, deleted or not. Geography names are
    trimmed; an unknown or NULL key gives NULL. ``keep_extra`` keeps pm_emsid, latitude and
    longitude for the inventory snapshot.
    """
    live = elements.filter(
        (F.col("deleted") == 0) & F.col("ne_name").isNotNull() & (F.trim("ne_name") != "")
    )
    parents = elements.select(
        F.col("ne_id").alias("parent_ne_id"), F.trim("ne_name").alias("parent_name")
    )
    geo = small_side(geographies.select("geo_id", F.trim("geo_name").alias("geo_name")))
    inv = live.select(
        "ne_id",
        F.trim("ne_name").alias("ne_name"),
        F.upper(F.trim("ne_name")).alias("name_key"),
        "ne_type", "vendor", "technology", "ne_status", "band",
        F.col("parent_ne_id_fk").alias("parent_ne_id"),
        *[F.col(f"geography_l{i}_id_fk").alias(f"l{i}_id") for i in range(1, 5)],
        "pm_emsid", "latitude", "longitude",
    ).join(parents, "parent_ne_id", "left")
    for i in range(1, 5):
        tier = geo.select(F.col("geo_id").alias(f"l{i}_id"), F.col("geo_name").alias(f"l{i}_name"))
        inv = inv.join(tier, f"l{i}_id", "left")
    extra = ["pm_emsid", "latitude", "longitude"] if keep_extra else []
    found = inv.select(*INVENTORY_COLUMNS, *extra)
    # Spark can't estimate the size of joined tables. Broadcast, the inventory leaves samples where they lie.
    return F.broadcast(found) if stored_bytes(elements) <= BROADCAST_BYTE_LIMIT else found


def enrich_counters(deltas: DataFrame, inventory: DataFrame) -> DataFrame:
    """Attach inventory to samples by case-folded, trimmed entity name; unknown entities drop.

    An inventory too large to broadcast (see ``build_inventory``) is joined by sorting, for which the samples are
    shuffled once more.
    """
    inv = inventory.select(
        "name_key", "ne_id", F.col("ne_name").alias("element_name"), "parent_ne_id", "parent_name", "ne_type", "band", "ne_status",
        "l1_name", "l2_name", "l3_name", "l4_name",
    )
    return deltas.join(inv, F.upper(F.trim(deltas["entity"])) == inv["name_key"]).drop("name_key")


def _norm_list(values: Iterable[str] | None) -> list[str]:
    vals = [v.strip().upper() for v in (values or []) if v is not None]
    return [] if (not vals or "ALL" in vals) else sorted(set(vals))


def select_scope(
    inventory: DataFrame,
    l1: Iterable[str] | None = None,
    l2: Iterable[str] | None = None,
    l3: Iterable[str] | None = None,
    l4: Iterable[str] | None = None,
    nodes: Iterable[str] | None = None,
    ne_types: Iterable[str] | None = None,
) -> DataFrame:
    """Elements inside every non-empty selection list (case and blanks ignored; 'ALL' = any).

    The node list matches an element's own name or its parent's name.
    """
    cond = F.lit(True)
    for name, values in (("l1_name", l1), ("l2_name", l2), ("l3_name", l3), ("l4_name", l4), ("ne_type", ne_types)):
        vals = _norm_list(values)
        if vals:
            cond = cond & F.coalesce(F.upper(F.trim(F.col(name))).isin(*vals), F.lit(False))
    node_vals = _norm_list(nodes)
    if node_vals:
        own = F.upper(F.trim("ne_name")).isin(*node_vals)
        parent = F.upper(F.trim("parent_name")).isin(*node_vals)
        cond = cond & F.coalesce(own | parent, own, parent, F.lit(False))
    return inventory.filter(cond)


def expand_children(inventory: DataFrame, nodes: Iterable[str]) -> DataFrame:
    """Live children of the chosen nodes: one row per (chosen name, child)."""
    return children_of(inventory, inventory.sparkSession.createDataFrame([(n,) for n in dict.fromkeys(nodes)], "node string"))


def children_of(inventory: DataFrame, nodes: DataFrame) -> DataFrame:
    """Live children of a table of node names (node), however long."""
    chosen = nodes.withColumn("node_key", F.upper(F.trim("node")))
    kids = inventory.filter(F.col("parent_name").isNotNull()).withColumn(
        "node_key", F.upper(F.trim("parent_name"))
    )
    return kids.join(small_side(chosen), "node_key").select(
        "node",
        F.col("ne_id").alias("child_ne_id"),
        F.col("ne_name").alias("child_name"),
        F.col("ne_type").alias("child_type"),
    ).dropDuplicates(["node", "child_ne_id"])


def ancestor_paths(parents: DataFrame) -> DataFrame:
    """(ne_id, path, on_cycle) of every element of (ne_id, parent_id): its ancestors from the parent up.

    ``path`` holds every id reached by following parents once, also a last one that has no row. It ends where the
    walk meets a cycle again; ``on_cycle`` tells whether the element itself lies on one. Every round
    appends to each path that of its last ancestor and so doubles it: ten rounds are enough for a thousand tiers.
    """
    none = F.array().cast("array<bigint>")
    direct = F.when(F.col("parent_id").isNull(), none).when(F.col("parent_id") == F.col("ne_id"), none).otherwise(F.array("parent_id"))
    loop = F.coalesce(F.col("parent_id") == F.col("ne_id"), F.lit(False))
    paths, steps = stored(parents.select("ne_id", direct.alias("path"), loop.alias("on_cycle")), "ancestor-paths"), 1
    # A path shorter than the steps made so far has reached its end.
    while not (growing := paths.where(F.size("path") == steps)).isEmpty():
        further = paths.select(F.col("ne_id").alias("last"), F.col("path").alias("further"))
        walk = F.concat("path", F.coalesce("further", none))
        longer = growing.join(further, F.try_element_at("path", F.lit(-1)) == F.col("last"), "left").select(
            "ne_id", F.array_distinct(F.array_remove(walk, F.col("ne_id"))).alias("path"),
            (F.col("on_cycle") | F.array_contains(walk, F.col("ne_id"))).alias("on_cycle"))
        paths, steps = stored(longer.union(paths.where(F.size("path") < steps)), "ancestor-paths"), steps * 2
    return paths


def expand_geography(geographies: DataFrame, roots: Iterable[int], to_tier: int = 4) -> DataFrame:
    """Areas at ``to_tier`` that are a chosen area or descend from one through parent links.

    Each step is a join of the frontier with the child table; the number of steps is bounded by
    the number of tiers, and a chain that reaches an unknown parent simply stops.
    """
    spark = geographies.sparkSession
    geo = geographies.select("geo_id", F.trim("geo_name").alias("geo_name"), "tier", "parent_geo_id")
    root_df = spark.createDataFrame([(int(r),) for r in dict.fromkeys(roots)], "root_id bigint")
    frontier = root_df.join(geo, root_df["root_id"] == geo["geo_id"]).select(
        "root_id", "geo_id", "geo_name", "tier"
    )
    found = frontier
    max_tier = geo.agg(F.max("tier")).first()[0] or 0
    for _ in range(int(max_tier)):
        children = geo.select(
            F.col("parent_geo_id").alias("from_id"), "geo_id", "geo_name", "tier"
        )
        frontier = frontier.select("root_id", F.col("geo_id").alias("from_id")).join(
            children, "from_id"
        ).drop("from_id")
        found = found.unionByName(frontier)
    return found.filter(F.col("tier") == to_tier).dropDuplicates(["root_id", "geo_id"])


def inventory_snapshot(inventory: DataFrame, snapshot_date: str) -> DataFrame:
    """Daily snapshot rows: hierarchy, geography and extra attributes as a text map."""
    attrs = F.map_filter(
        F.create_map(
            F.lit("pm_emsid"), F.col("pm_emsid"),
            F.lit("latitude"), F.col("latitude").cast("string"),
            F.lit("longitude"), F.col("longitude").cast("string"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return inventory.select(
        F.col("ne_id").alias("neid"),
        F.col("ne_name").alias("nam"),
        F.col("ne_type").alias("net"),
        F.col("ne_status").alias("ns"),
        F.col("band").alias("bnd"),
        F.col("parent_name").alias("h1"),
        F.col("parent_ne_id").alias("h1_neid"),
        F.col("l1_name").alias("l1"),
        F.col("l2_name").alias("l2"),
        F.col("l3_name").alias("l3"),
        F.col("l4_name").alias("l4"),
        attrs.alias("attrs"),
        F.lit(snapshot_date.replace("-", "")).alias("date"),
    )
