"""Readers for the landed tables, each with a declared schema.

Declaring the schema keeps a scan from sampling files, pins the types the jobs rely on and lets
Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the inputs, by table name.
SCHEMAS: dict[str, str] = {
    "snmp_lines": "source_path string, line_no int, raw string",
    "csv_lines": "source_path string, line_no int, raw string",
    "network_elements": (
        "ne_id bigint, ne_name string, ne_type string, ne_status string, ne_frequency string, "
        "pm_emsid string, domain string, vendor string, technology string, parent_ne_id_fk bigint, "
        "geography_l1_id_fk bigint, geography_l2_id_fk bigint, geography_l3_id_fk bigint, "
        "geography_l4_id_fk bigint, latitude double, longitude double, band string, deleted int"
    ),
    "geographies": "geo_id bigint, geo_name string, tier int, parent_geo_id bigint",
    "counter_catalog": (
        "counter_id bigint, vendor string, technology string, category_name string, "
        "raw_file_counter_id string, counter_header_name string, sequence_no int, attribute int, "
        "delta int, node_aggregation string, time_aggregation string"
    ),
    "kpi_formulas": (
        "kpi_code string, kpi_name string, kpi_formula_desc string, kpi_type string, domain string, "
        "vendor string, technology string, deleted int"
    ),
    "kpi_records": (
        "nodename string, domain string, vendor string, technology string, datalevel string, "
        "frequency string, date string, timestamp timestamp, networktype string, "
        "kpijson map<string,string>, metajson map<string,string>"
    ),
    "alert_rules": (
        "alertid bigint, name string, expression string, description string, domain string, "
        "vendor string, technology string, configuration string"
    ),
    "alarm_library": (
        "alarm_identifier string, alarm_id bigint, classification string, default_severity string, "
        "service_affecting int, manual_cleared int, alarm_group string, enabled int"
    ),
    "alarm_messages": (
        "kafka_offset bigint, kafka_partition int, topic string, kafka_ts timestamp, payload string"
    ),
    "alarm_state": (
        "alarm_external_id string, alarm_code string, subentity string, entity_id bigint, "
        "entity_name string, domain string, vendor string, technology string, alarm_status string, "
        "severity string, occurrence int, open_time timestamp, change_time timestamp, "
        "closure_time timestamp"
    ),
    "counter_rules": (
        "alertid bigint, name string, expression string, description string, domain string, "
        "vendor string, technology string, configuration string"
    ),
    "radio_cells": "cell_id bigint, pmemsid string, cell_name string",
    "cell_counters": "category string, meas_obj string, end_time timestamp, counters map<string,string>",
    "processing_audit": (
        "audit_time timestamp, data_level string, domain string, vendor string, technology string, "
        "module string, ems_type string, processed int"
    ),
}


# Tables that grow with the network; a scan of one of them is spread across the cluster.
FACT_TABLES = {"snmp_lines", "csv_lines", "kpi_records", "alarm_messages", "network_elements", "alarm_state",
               "cell_counters"}


_SPLITS: dict[tuple[str, str], int] = {}


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Round-robin a scan over the cluster's cores when its splits leave more than half of them idle.

    A landed file written as one row group is read by one task; spreading it before per-row
    parsing lets every core work. An input with more splits is left as it is: shuffling all its raw
    lines costs more than the few idle cores would save.
    ``key`` (the path) memoises the split count for the session.
    """
    context = df.sparkSession.sparkContext
    cores = context.defaultParallelism
    memo = (context.applicationId, key) if key else None
    splits = _SPLITS.get(memo) if memo else None
    if splits is None:
        splits = df.rdd.getNumPartitions()
        if memo:
            _SPLITS[memo] = splits
    if splits * 2 < cores:
        return df.repartition(cores)
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return spread(df, table_path(root, name)) if name in FACT_TABLES else df


def read_stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files, with the same declared schema.

    A table landed as ``<name>.parquet`` files in ``root`` is streamed from the folder, keeping
    only that table's files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
