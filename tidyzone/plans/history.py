"""Every version of a table's rows, kept as new lists of them are loaded.

A history folder holds one folder per load: the rows that are current after it, and those that
it ended, in a partition of their own.  A load reads the rows that were current before it and
the new list, nothing else, and writes only its own folder.  The log names the complete loads,
so a load that stopped midway is invisible and can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FROM, TO = "valid_from", "valid_to"


def loads(spark: SparkSession, root: str) -> dict[dt.date, StructType]:
    """Dates of all complete loads, oldest first, with the columns that each one wrote."""
    try:
        log = spark.read.schema("load date, columns string").parquet(f"{root}/log")
    except AnalysisException:
        return {}
    rows = log.groupBy("load").agg(F.max("columns").alias("columns")).orderBy("load").collect()
    return {r["load"]: StructType.fromJson(json.loads(r["columns"])) for r in rows}


def _folder(root: str, load: dt.date) -> str:
    return f"{root}/versions/{load.isoformat()}"


def _versions(spark: SparkSession, root: str, load: dt.date, columns: StructType) -> DataFrame:
    return spark.read.schema(columns).parquet(_folder(root, load))


def apply_load(spark: SparkSession, root: str, rows: DataFrame, load: dt.date) -> None:
    """Bring the history up to date with ``rows``, the whole list as of ``load``.

    Rows are compared as a whole and exactly, NULL equal to NULL.  An unchanged row keeps its
    version; one that is new, changed or back again starts a version on ``load``; one that is
    missing or changed ends its version then.  Repeated rows count once.  Loading the latest
    date again replaces that load; an earlier one is refused.
    """
    known = loads(spark, root)
    if known and load < max(known):
        raise ValueError(f"{root} is already loaded up to {max(known)}, which is after {load}")
    listed = rows.withColumns({FROM: F.lit(None).cast("date"), "_listed": F.lit(True)})
    earlier = [k for k in known if k < load]
    if earlier:
        current = _versions(spark, root, earlier[-1], known[earlier[-1]]).where(F.col(TO).isNull()).drop(TO)
        listed = listed.unionByName(current.withColumn("_listed", F.lit(False)))
    versions = listed.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(
        F.max(FROM).alias(FROM), F.bool_or("_listed").alias("_listed")
    )
    day = F.lit(load)
    dated = versions.withColumns({FROM: F.coalesce(FROM, day), TO: F.when(~F.col("_listed"), day)})
    written = dated.drop("_listed")
    written.write.mode("overwrite").partitionBy(TO).parquet(_folder(root, load))
    if load not in known:
        entry = spark.createDataFrame([(load, written.schema.json())], "load date, columns string")
        entry.coalesce(1).write.mode("append").parquet(f"{root}/log")


def history(spark: SparkSession, root: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to``, which is NULL for current ones."""
    known = loads(spark, root)
    if not known:
        raise ValueError(f"{root} holds no complete load")
    *ended, latest = known
    found = _versions(spark, root, latest, known[latest])
    for load in ended:
        found = found.unionByName(_versions(spark, root, load, known[load]).where(F.col(TO).isNotNull()))
    return found


def as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """The list as it was on ``day``."""
    held = (F.col(FROM) <= F.lit(day)) & (F.col(TO).isNull() | (F.col(TO) > F.lit(day)))
    return versions.where(held).drop(FROM, TO)
