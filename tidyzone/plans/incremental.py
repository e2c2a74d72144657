"""Adding batches of raw sales to the curated sales without cleaning everything again.

How a sale is repaired depends on all sales of its product, so a batch changes only rows of
products that it brings new sales of.  The store keeps every curated row together with the raw
row it came from, in folders by groups of products.  A batch reads and rewrites only the groups
it touches; the log says which batch wrote a group last, so a stopped batch can be repeated.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidyzone.plans.retail import VENTA, clean_table
from tidyzone.session import fresh_folder
from tidyzone.sources.parquet_zone import spec_schema

GROUPS = 256
LOG = "batch int, written array<int>, raw string"


def _log(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(LOG).parquet(f"{root}/log").orderBy("batch").collect()
    except AnalysisException:
        return []


def _group(product: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(product), F.lit(GROUPS)).cast("int")


def stored_sales(spark: SparkSession, root: str, groups: set[int] | None = None) -> DataFrame | None:
    """Curated columns, ``batch``, ``raw`` and ``product_group``, of all or some groups; None
    before the first batch."""
    log = _log(spark, root)
    if not log:
        return None
    latest = {group: entry["batch"] for entry in log for group in entry["written"]}
    raw = StructType.fromJson(json.loads(log[-1]["raw"]))
    extra = [StructField("batch", IntegerType()), StructField("raw", raw), StructField("product_group", IntegerType())]
    schema = StructType([*spec_schema(VENTA).fields, *extra])
    frames = [spark.createDataFrame([], schema)]
    for batch in sorted(set(latest.values())):
        mine = [g for g, b in latest.items() if b == batch and (groups is None or g in groups)]
        if mine:
            written = spark.read.schema(schema).parquet(f"{root}/batches/{batch}")
            frames.append(written.where(F.col("product_group").isin(mine)))
    return reduce(DataFrame.unionByName, frames)


def add_sales(spark: SparkSession, root: str, rows: DataFrame, batch: int) -> None:
    """Add a batch of raw sale lines, numbered higher than those before it.

    Afterwards the store holds what cleaning all rows received so far would give.  Raw rows that
    arrived before add nothing.  ``batch`` of a row is the number of the batch that added it or
    last changed any of its values; loading a batch again changes nothing.
    """
    work = fresh_folder(spark, "arrived-sales")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    def groups_of(table: DataFrame) -> set[int]:
        return {r["product_group"] for r in table.select("product_group").distinct().collect()}

    product = F.col("raw.IdProducto").cast("long")
    arrived = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("raw")).distinct()
    fresh = arrived = kept(arrived.withColumns({"product": product, "product_group": _group(product)}), "all")
    before = stored_sales(spark, root, groups_of(arrived))
    if before is not None:
        again = arrived.select(F.col("raw").alias("known"))
        known = before.select("raw").join(again, F.col("raw").eqNullSafe(F.col("known")), "left_semi")
        known = kept(known.withColumnRenamed("raw", "known"), "known")
        fresh = kept(arrived.join(known, F.col("raw").eqNullSafe(F.col("known")), "left_anti"), "fresh")
    groups = groups_of(fresh)
    if not groups:
        return
    last = max((entry["batch"] for entry in _log(spark, root)), default=None)
    if last is not None and batch <= last:
        raise ValueError(f"batch {batch} has new rows, but batch {last} is already stored in {root}")
    # What other columns hold depends on the raw row alone.
    repaired = sorted({*VENTA.repair, *VENTA.impute})
    earlier = StructType([f for f in spec_schema(VENTA).fields if f.name in repaired])
    every = fresh.select("raw", F.lit(None).cast("int").alias("_batch"), F.lit(None).cast(earlier).alias("_earlier"))
    old = stored_sales(spark, root, groups)
    if old is not None:
        # Products are few beside their sales, which stay where they are.
        touched = F.broadcast(fresh.select(F.col("product").alias("touched")).distinct())
        same_product = F.col("IdProducto").eqNullSafe(F.col("touched"))
        affected = old.join(touched, same_product, "left_semi")
        values = F.struct(*[F.col(f.name) for f in earlier.fields])
        every = every.unionByName(affected.select("raw", F.col("batch").alias("_batch"), values.alias("_earlier")))
    # Stored rows and fresh ones all differ, so there are no repeats to look for.
    cleaned = clean_table(every.select("raw.*", "raw", "_batch", "_earlier"), replace(VENTA, dedup=False))
    unchanged = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_earlier.{c}")) for c in repaired))
    number = F.when(F.col("_batch").isNotNull() & unchanged, F.col("_batch")).otherwise(batch)
    group = _group(F.col("IdProducto")).alias("product_group")
    written = cleaned.select(*VENTA.column_names, number.alias("batch"), "raw", group)
    if old is not None:
        written = written.unionByName(old.join(touched, same_product, "left_anti"))
    written.write.mode("overwrite").partitionBy("product_group").parquet(f"{root}/batches/{batch}")
    entry = [(batch, sorted(groups), arrived.schema["raw"].dataType.json())]
    spark.createDataFrame(entry, LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def curated_sales(spark: SparkSession, root: str) -> DataFrame:
    """The curated sales after all batches, with ``batch``."""
    found = stored_sales(spark, root)
    if found is None:
        raise ValueError(f"{root} holds no complete batch")
    return found.select(*VENTA.column_names, "batch")
