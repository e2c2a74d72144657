"""Landing only what changed in the CSV lake since the last run.

Every CSV file is read once and kept as a Parquet folder of its own beside the raw zone.  The
state folder logs which files a complete run had landed, and for each raw table which files
it was being given and whether that had finished.  A table that only gained files is appended
to; one that lost or replaced files, or whose last write may not have finished, is written
anew from the kept Parquet, never from the lake.  So a run that stopped can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyzone.sources import csv_lake


class LandedFile(NamedTuple):
    """One version of a CSV file, and the folder that keeps its rows."""

    path: str
    stamp: str  # size and time of change; another value means another file
    table_name: str
    kept: str


FILES = "run long, path string, stamp string, table_name string, kept string"
WRITES = "seq long, table_name string, kept array<string>, finished boolean"


def _log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _append(spark: SparkSession, folder: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def stamps(spark: SparkSession, root: str, pattern: str = "*.csv") -> dict[str, str]:
    """Size and time of change of every CSV file, from the file listing alone."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", F.concat_ws(" ", "length", "modificationTime").alias("stamp"))
    )
    return {r["path"]: r["stamp"] for r in listed.collect()}


def landed_files(spark: SparkSession, state_root: str) -> tuple[int, list[LandedFile]]:
    """Number of the last complete run, and the files that the raw zone holds since."""
    log = _log(spark, f"{state_root}/files", FILES)
    last = log.agg(F.max("run")).first()[0] or 0
    rows = log.where((F.col("run") == last) & F.col("path").isNotNull()).drop("run").collect()
    return last, [LandedFile(*r) for r in rows]


def read_kept(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    frames = [spark.read.parquet(folder) for folder in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_raw_table(
    spark: SparkSession, raw_root: str, state_root: str, name: str, kept: list[str], columns: StructType
) -> None:
    """Make ``<raw_root>/<name>`` hold the rows of the ``kept`` folders, and log it.

    ``columns`` gives an empty table its columns when no folder is left.
    """
    log = f"{state_root}/writes"
    before = _log(spark, log, WRITES).where(F.col("table_name") == name).orderBy(F.desc("seq"), F.desc("finished"))
    last = before.first()
    if last and last["finished"] and set(last["kept"]) == set(kept):
        return
    seq = last["seq"] + 1 if last else 1
    new = sorted(set(kept) - set(last["kept"])) if last else kept
    grown = bool(last and last["finished"] and kept and set(last["kept"]) <= set(kept))
    folder = f"{raw_root}/{name}"
    if grown:
        # Files with other columns need the whole table written with the columns of all.
        grown = set(read_kept(spark, new).columns) == set(spark.read.parquet(folder).columns)
    _append(spark, log, [(seq, name, kept, False)], WRITES)
    rows = read_kept(spark, new if grown else kept) if kept else spark.createDataFrame([], columns)
    rows.write.mode("append" if grown else "overwrite").option("compression", "snappy").parquet(folder)
    _append(spark, log, [(seq, name, kept, True)], WRITES)


def written_tables(spark: SparkSession, state_root: str) -> list[str]:
    """Tables that have been written at any time."""
    log = _log(spark, f"{state_root}/writes", WRITES)
    return [r["table_name"] for r in log.select("table_name").distinct().collect()]


def land_new_files(spark: SparkSession, lake_root: str, raw_root: str, state_root: str) -> DataFrame:
    """Bring the raw zone up to date with the lake: ``table_name, files_read, row_count``.

    ``files_read`` counts the CSV files of each table that were read in this run, because they
    are new or were replaced since the last one; ``row_count`` is what the table's folder holds
    afterwards.  Rows of replaced and removed files disappear; a table that lost all its files
    stays, without rows.  The raw zone ends up as after landing the whole lake.
    """
    run, landed = landed_files(spark, state_root)
    now = stamps(spark, lake_root)
    staying = [f for f in landed if now.get(f.path) == f.stamp]
    known = {f.path for f in staying}
    fresh = csv_lake.list_files(spark, lake_root, only=set(now) - known)
    read = []
    for file in fresh:
        kept = f"{state_root}/kept/{file['table_name']}/{uuid.uuid4().hex}"
        csv_lake.read_csv_table(spark, [file]).write.option("compression", "snappy").parquet(kept)
        read.append(LandedFile(file["path"], now[file["path"]], file["table_name"], kept))
    current = [*staying, *read]
    tables = sorted({f.table_name for f in [*landed, *current]} | set(written_tables(spark, state_root)))
    counts = []
    for name in tables:
        kept = [f.kept for f in sorted(current) if f.table_name == name]
        earlier = [f.kept for f in landed if f.table_name == name]
        like = read_kept(spark, kept or earlier) if kept or earlier else spark.read.parquet(f"{raw_root}/{name}")
        write_raw_table(spark, raw_root, state_root, name, kept, like.schema)
        rows = spark.read.parquet(f"{raw_root}/{name}").agg(F.count("*").alias("row_count"))
        files_read = sum(f.table_name == name for f in read)
        counts.append(rows.select(F.lit(name).alias("table_name"), F.lit(files_read).alias("files_read"), "row_count"))
    entries = [(run + 1, *f) for f in current] or [(run + 1, None, None, None, None)]
    _append(spark, f"{state_root}/files", entries, FILES)
    return reduce(DataFrame.unionByName, counts)
