"""The CSV landing zone: find files, detect each file's delimiter, read tables as text.

A table's name is its file name up to the first dot, so ``venta.1.csv`` and
``venta.2.csv`` are two parts of table ``venta`` and are unioned, never overwritten.
Files are found at any depth; ``col=value`` folders are not tables of their own.

Only file metadata reaches the driver (paths, names, delimiters); file contents are read
by executors.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidyzone.operators.clean import trim_headers

# Candidate delimiters, in priority order: the first one found in the header wins.
DELIMITERS = (",", ";", "|")


def table_name_of(path) -> F.Column:
    """File name up to its first dot."""
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.substring_index(file_name, ".", 1)


def discover_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every file matching ``pattern`` under ``root`` at any depth: ``path, table_name``.

    The paths come from Spark's own file listing, so contents are never read and files
    without any content are listed too.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .inputFiles()
    )
    paths = [(unquote(p).replace("file:///", "file:/", 1),) for p in sorted(listed)]
    files = spark.createDataFrame(paths, "path string")
    return files.select("path", table_name_of(F.col("path")).alias("table_name"))


def exact_path(path: str) -> str:
    """A path that Spark's readers take as it is, also with characters of a file pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def header_lines(spark: SparkSession, paths: Collection[str], parallel: int = 16) -> dict[str, str | None]:
    """The first line of each file, None for an empty one.

    A task stops reading a file after the line it is asked for, so only the start of each file
    is read, whatever its size.  Up to ``parallel`` files are read at a time.
    """

    def first_line(path: str) -> str | None:
        lines = spark.read.text(exact_path(path)).where(F.col("_metadata.file_block_start") == 0)
        row = lines.select("value").head()
        return row["value"].removeprefix("\ufeff") if row else None

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(zip(paths, pool.map(first_line, paths)))


def delimiter_of(header: str | None) -> str | None:
    """The first of comma, semicolon and pipe that occurs in the header, else None."""
    return next((d for d in DELIMITERS if d in (header or "")), None)


def list_files(
    spark: SparkSession,
    root: str,
    explicit: Mapping[str, str] | None = None,
    pattern: str = "*.csv",
    only: Collection[str] | None = None,
) -> list[Row]:
    """``path, table_name, header, delimiter`` of every CSV file under ``root``.

    ``explicit`` maps paths (as listed by :func:`discover_files`) to a delimiter to use as
    given; ``only`` leaves out, unread, all files but these.  Raises ``ValueError`` naming every
    file that is empty, and every other file whose header holds none of the candidates, so no
    file is ever left out silently.
    """
    found = discover_files(spark, root, pattern).orderBy("path").collect()
    chosen = [r for r in found if only is None or r["path"] in only]
    headers, given = header_lines(spark, [r["path"] for r in chosen]), explicit or {}
    files = [
        Row(**r.asDict(), header=headers[r["path"]], delimiter=given.get(r["path"], delimiter_of(headers[r["path"]])))
        for r in chosen
    ]
    empty = [r["path"] for r in files if r["header"] is None]
    if empty:
        raise ValueError(f"no header, the file is empty: {', '.join(empty)}")
    missing = [r["path"] for r in files if r["delimiter"] is None]
    if missing:
        raise ValueError(f"no delimiter (',', ';' or '|') in the header of: {', '.join(missing)}")
    return files


def detect_delimiter(
    spark: SparkSession,
    root: str,
    explicit: Mapping[str, str] | None = None,
    pattern: str = "*.csv",
) -> DataFrame:
    """``path, delimiter`` for every CSV file under ``root``; see :func:`list_files`."""
    files = list_files(spark, root, explicit, pattern)
    return spark.createDataFrame(
        [(r["path"], r["delimiter"]) for r in files], "path string, delimiter string"
    )


def read_csv_table(spark: SparkSession, parts: Sequence[Row]) -> DataFrame:
    """One table from its listed files: all columns text, named by the header (padding
    trimmed), values exactly as written, empty fields NULL, no quoting.

    Files are read together only if they share delimiter and header, and united by column
    name, so a file with reordered columns keeps its values in the right ones.
    """
    alike: dict[tuple[str, str], list[str]] = {}
    for part in parts:
        alike.setdefault((part["delimiter"], part["header"]), []).append(part["path"])
    frames = []
    for (delim, _), paths in sorted(alike.items()):
        df = (
            spark.read.option("header", "true")
            .option("sep", delim)
            .option("inferSchema", "false")
            .option("quote", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .csv([exact_path(p) for p in sorted(paths)])
        )
        frames.append(trim_headers(df))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_listed(spark: SparkSession, files: Sequence[Row]) -> dict[str, DataFrame]:
    """Every table of a file listing as an all-text DataFrame, files of one table unioned."""
    grouped: dict[str, list[Row]] = {}
    for r in files:
        grouped.setdefault(r["table_name"], []).append(r)
    return {name: read_csv_table(spark, parts) for name, parts in sorted(grouped.items())}


def read_csv_tables(
    spark: SparkSession, root: str, explicit: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Every table under ``root``, listed and read."""
    return read_listed(spark, list_files(spark, root, explicit))
