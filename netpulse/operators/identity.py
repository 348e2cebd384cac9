"""Finding the inventory element behind a record by a chain of fallbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.operators.util import small_side

NOT_FOUND = "NONE"
TIERS = ["l1", "l2", "l3", "l4"]


def folded(name: str) -> Column:
    """A name without outer blanks and case."""
    return F.upper(F.trim(name))


def match_by_chain(rows: DataFrame, elements: DataFrame, links: list[tuple[str, Column, Column]]) -> DataFrame:
    """``rows`` with ``matched_by`` and ``element``, settled by the first link with a matching element.

    A link is a name, a key of the row and the key of an element that must equal it; NULL matches nothing. Of
    several elements with one key the smallest ``ne_id`` counts, so no row is repeated, and none is dropped:
    without a match, ``matched_by`` is NONE and ``element`` is NULL.
    """
    found = []
    for i, (name, row_key, element_key) in enumerate(links):
        keyed = elements.select(element_key.alias(f"_key{i}"), F.struct(*elements.columns).alias("element")).where(F.col(f"_key{i}").isNotNull())
        unique = keyed.groupBy(f"_key{i}").agg(F.min_by("element", "element.ne_id").alias(f"_match{i}"))
        # Rows that an earlier link has settled look for nothing.
        open_key = F.when(F.coalesce(*found).isNull(), row_key) if found else row_key
        rows = rows.withColumn(f"_own{i}", open_key).join(small_side(unique), F.col(f"_own{i}") == F.col(f"_key{i}"), "left").drop(
            f"_own{i}", f"_key{i}")
        found.append(F.col(f"_match{i}"))
    names = F.coalesce(*[F.when(column.isNotNull(), F.lit(link[0])) for column, link in zip(found, links)], F.lit(NOT_FOUND))
    return rows.withColumns({"matched_by": names, "element": F.coalesce(*found)}).drop(*[f"_match{i}" for i in range(len(links))])


def masked_tiers() -> list[Column]:
    """Area names of ``element`` as l1..l4: ``-`` where a name or the one directly above it is missing."""
    names = [F.col(f"element.{tier}_name") for tier in TIERS]
    return [F.coalesce(name if i == 0 else F.when(names[i - 1].isNotNull(), name), F.lit("-")).alias(tier)
            for i, (tier, name) in enumerate(zip(TIERS, names))]


def event_elements(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Fault events with their element: by interface name, then element id, then element name."""
    child = F.when(F.trim("subentity") != "", F.concat(folded("entity_name"), F.lit("_"), folded("subentity")))
    elements = inventory.select("ne_id", "name_key", "ne_name", "ne_type", "parent_ne_id", *[f"{tier}_name" for tier in TIERS])
    return match_by_chain(events, elements, [
        ("CHILD", child, F.col("name_key")), ("ID", F.col("entity_id"), F.col("ne_id")), ("NAME", folded("entity_name"), F.col("name_key"))])
