"""The shared stages of the counter pipeline, each a lazily built DataFrame.

landed lines -> samples -> collapsed samples -> deltas -> enriched rows -> first-stage
aggregates. Query functions compose these; nothing is collected or materialised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.operators import aggregate, ingest, topology
from netpulse.session import use_utc
from netpulse.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def snmp_samples(spark: SparkSession, root: str, gather: bool = False) -> DataFrame:
    return ingest.ingest_snmp_json(table(spark, root, "snmp_lines"), gather)


def collapsed(spark: SparkSession, root: str, cluster_by_series: bool = True) -> DataFrame:
    return ingest.collapse_samples(snmp_samples(spark, root, gather=cluster_by_series), cluster_by_series=cluster_by_series)


def deltas(spark: SparkSession, root: str) -> DataFrame:
    samples = ingest.ingest_snmp_json(table(spark, root, "snmp_lines"), gather=True, pack=True)
    return ingest.counter_delta(ingest.collapse_samples(samples), table(spark, root, "counter_catalog"))


def inventory(spark: SparkSession, root: str, keep_extra: bool = False) -> DataFrame:
    return topology.build_inventory(
        table(spark, root, "network_elements"), table(spark, root, "geographies"), keep_extra
    )


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return topology.enrich_counters(deltas(spark, root), inventory(spark, root))


def entity_rows(spark: SparkSession, root: str, attributes: list[str] | None = None) -> DataFrame:
    return aggregate.aggregate_entity(enriched(spark, root), table(spark, root, "counter_catalog"), attributes)


def enriched_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows of catalogued numeric counters (attribute = 0)."""
    from pyspark.sql import functions as F

    from netpulse.operators.util import small_side

    kinds = small_side(aggregate.catalog_kinds(table(spark, root, "counter_catalog")).select("vendor", "category", "counter"))
    return enriched(spark, root).join(kinds, ["vendor", "category", "counter"]).withColumn(
        "value", F.col("value")
    )
