"""File sources: object listings, landed archives, lake reads with fallback, JDBC and the KPI store.

Archives are expanded on the executors: ``binaryFile`` reads each archive as one row and a
``mapInArrow`` step opens it with the standard ``zipfile``/``gzip`` modules, yielding one row per
member, so no archive passes through the driver.
"""

from __future__ import annotations

import gzip
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Ship this module's worker code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive_path string, member string, archive_id string, content binary"
SYSTEM_FOLDERS = ("__MACOSX/",)


def list_files(spark: SparkSession, prefixes: Iterable[str], recursive: bool = True, glob: str | None = None) -> DataFrame:
    """One row per object under the prefixes: path, size and modification time (no content read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(list(prefixes)).select("path", "length", "modificationTime")


def archive_id(name: str) -> str:
    """The id of an archive or member: the text between the last '=' and the extension."""
    base = name.rsplit("/", 1)[-1]
    stem = re.sub(r"(\.[A-Za-z0-9]+)+$", "", base)
    return stem.rsplit("=", 1)[-1]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every member as a batch of its own, so that a worker holds one unpacked member at a time."""
    schema = pa.schema([("archive_path", pa.string()), ("member", pa.string()), ("archive_id", pa.string()), ("content", pa.binary())])
    for batch in batches:
        for path, data in zip(batch.column("path"), batch.column("content")):
            with zipfile.ZipFile(pa.BufferReader(data.as_buffer())) as zf:
                for info in zf.infolist():
                    if info.is_dir() or any(info.filename.startswith(f) or f"/{f}" in info.filename for f in SYSTEM_FOLDERS):
                        continue
                    body = zf.read(info)
                    name = info.filename
                    if name.endswith(".gz"):
                        body = gzip.decompress(body)
                        name = name[:-3]
                    yield pa.RecordBatch.from_pydict(
                        {"archive_path": [path.as_py()], "member": [name], "archive_id": [archive_id(name)], "content": [body]}, schema=schema)


def read_archives(spark: SparkSession, paths: Iterable[str], allowed_ids: DataFrame | None = None) -> DataFrame:
    """One row per ZIP member (``.gz`` members gunzipped, system folders skipped).

    ``allowed_ids`` (a one-column frame of ids) keeps only members whose id is listed; it is a
    semi-join, so the allow-list may be as large as the landing itself.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(list(paths))
    members = raw.select("path", "content").mapInArrow(_members, MEMBER_SCHEMA)
    if allowed_ids is not None:
        ids = allowed_ids.select(F.col(allowed_ids.columns[0]).alias("archive_id"))
        members = members.join(ids, "archive_id", "left_semi")
    return members.select("archive_path", "member", "archive_id", "content")


def member_lines(members: DataFrame) -> DataFrame:
    """Archive members as text lines: (source_path, line_no, raw), source_path = archive!member."""
    lines = members.select(
        F.concat("archive_path", F.lit("!"), "member").alias("source_path"),
        F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("pos", "raw"),
    )
    return lines.filter(F.col("raw") != "").select("source_path", (F.col("pos") + 1).cast("int").alias("line_no"), "raw")


def read_with_fallback(spark: SparkSession, primary: str, fallback: str, fmt: str = "parquet",
                       schema: str | None = None, streaming: bool = False) -> DataFrame:
    """Read ``primary``; when it is missing or unreadable, read ``fallback`` instead."""
    def read(path: str) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.format(fmt).load(path)

    try:
        df = read(primary)
        if not streaming:
            _ = df.schema
        return df
    except AnalysisException:
        return read(fallback)


def read_lake(spark: SparkSession, base_path: str, paths: list[str] | None = None, schema: str | None = None,
              fmt: str = "orc") -> DataFrame:
    """Read lake partitions; ``time``/``ptime`` keys keep their 4-digit text (e.g. ``0015``).

    Reading from ``base_path`` with partition filters lets Spark prune; explicit ``paths`` with
    the ``basePath`` option keep the partition columns.
    """
    reader = spark.read.option("basePath", base_path).option("mergeSchema", "true").option("ignoreMissingFiles", "true")
    if schema:
        reader = reader.schema(schema)
    df = reader.format(fmt).load(paths or [base_path])
    for c in ("time", "ptime"):
        if c in df.columns:
            df = df.withColumn(c, F.lpad(F.col(c).cast("string"), 4, "0"))
    return df


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, fetchsize: int = 10000) -> DataFrame:
    """Catalog, rule or inventory tables from a database; a numeric column splits the read."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetchsize)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions or 8))
    else:
        reader = reader.option("query", query)
    return reader.load()


def read_kpi_store(spark: SparkSession, path: str, frequency: str, levels: list[str] | None = None,
                   start: str | None = None, end: str | None = None, nodes: DataFrame | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """KPI store rows of one frequency, optional levels, inclusive time range and node list.

    Frequency, level and date are partition columns of the written store, so these filters prune
    directories; a node list is a semi-join rather than an ``IN`` list.
    """
    df = spark.read.format(fmt).load(path).filter(F.col("frequency") == frequency)
    if levels:
        df = df.filter(F.col("datalevel").isin(*levels))
    if start:
        df = df.filter(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
        df = df.filter(F.col("date") >= F.date_format(F.to_timestamp(F.lit(start)), "yyyyMMdd"))
    if end:
        df = df.filter(F.col("timestamp") <= F.to_timestamp(F.lit(end)))
        df = df.filter(F.col("date") <= F.date_format(F.to_timestamp(F.lit(end)), "yyyyMMdd"))
    if nodes is not None:
        df = df.join(nodes.select(F.col(nodes.columns[0]).alias("nodename")), "nodename", "left_semi")
    return df
