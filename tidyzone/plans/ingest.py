"""Landing the CSV zone as the raw Parquet zone, and loading a Parquet zone back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.sources import csv_lake, parquet_zone


def ingest_job(
    spark: SparkSession,
    lake_root: str,
    raw_root: str,
    explicit: Mapping[str, str] | None = None,
) -> DataFrame:
    """CSV lake -> one all-text Snappy Parquet folder per table under ``raw_root``.

    Steps: find CSV files at any depth, detect each file's delimiter from its header,
    read each table (its files unioned, header padding trimmed) and overwrite
    ``<raw_root>/<table>``.  Rerunning after a stop rewrites the same folders.

    Returns one row per table: ``table_name, delimiter, row_count, column_count``, with
    the row count read back from the written folder.
    """
    files = csv_lake.list_files(spark, lake_root, explicit)
    used: dict[str, set[str]] = {}
    for f in files:
        used.setdefault(f["table_name"], set()).add(f["delimiter"])
    delimiters = spark.createDataFrame(
        [(name, "".join(sorted(marks))) for name, marks in used.items()],
        "table_name string, delimiter string",
    )
    tables = csv_lake.read_listed(spark, files)
    parquet_zone.csv_to_parquet(tables, raw_root)
    shapes = []
    for name in tables:
        back = spark.read.parquet(f"{raw_root}/{name}")
        shapes.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(back.columns)).cast("int").alias("column_count"),
            )
        )
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out.join(delimiters, "table_name", "left").select(
        "table_name", "delimiter", "row_count", "column_count"
    )


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _bare_path(path: str) -> str:
    """A path without its URI scheme and authority, and without a trailing slash."""
    import re

    return re.sub(_SCHEME, "", path).rstrip("/")


def table_folders(spark: SparkSession, zone_root: str) -> list[str]:
    """Names of the table folders directly under ``zone_root``, from the file listing.

    Lists Parquet files at any depth without reading them and keeps the first path
    component below the root; ``col=value`` folders deeper down are partitions.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(zone_root)
        .select(F.regexp_replace("path", _SCHEME, "").alias("p"))
    )
    prefix = _bare_path(zone_root) + "/"
    below = F.substring(F.col("p"), len(prefix) + 1, 1 << 30)
    names = (
        files.where(F.col("p").startswith(prefix))
        .select(F.substring_index(below, "/", 1).alias("t"), below.contains("/").alias("in_folder"))
        .where(F.col("in_folder"))
        .select("t")
        .distinct()
        .collect()
    )
    return sorted(r["t"] for r in names)


def read_parquet_tables(spark: SparkSession, zone_root: str) -> dict[str, DataFrame]:
    """Every table folder of a Parquet zone, whole, named by its folder.

    All files under a folder belong to its table, and ``col=value`` subfolders are read as
    its partitions (a NULL partition reads back as NULL).
    """
    return {
        name: spark.read.parquet(f"{zone_root.rstrip('/')}/{name}")
        for name in table_folders(spark, zone_root)
    }


def zone_row_counts(spark: SparkSession, zone_root: str) -> DataFrame:
    """``table_name, row_count`` for every table folder of a Parquet zone."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in read_parquet_tables(spark, zone_root).items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
