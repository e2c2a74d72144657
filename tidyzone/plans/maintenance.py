"""Table maintenance jobs: batch upserts into a published table, restartable cleans and what
a run changed in the curated zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.operators import merge
from tidyzone.plans import retail
from tidyzone.session import fresh_folder
from tidyzone.sources.parquet_zone import read_table, write_table


def merge_batch(
    spark: SparkSession,
    target: DataFrame,
    batch: DataFrame,
    key: str,
    output_root: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``target`` by ``key``; returns (merged, rejects) read back.

    The merged table is written as a new version folder (``<output_root>/table``) beside
    the rejects (``<output_root>/rejects``); readers switch to it only after the write has
    committed, so a failed merge leaves the previous version untouched.
    """
    output_root = output_root or fresh_folder(spark, "merge")
    merged, rejects = merge.merge_by_key(target, batch, key)
    write_table(rejects, f"{output_root}/rejects")
    write_table(merged, f"{output_root}/table")
    return spark.read.parquet(f"{output_root}/table"), spark.read.parquet(f"{output_root}/rejects")


def restart_clean(spark: SparkSession, raw_root: str, curated_root: str) -> DataFrame:
    """Rerun the clean job into a curated zone a stopped run left half written.

    Every table folder is overwritten whole, so files of the stopped attempt are replaced
    and nothing is appended twice; returns the curated sales read back.
    """
    retail.clean_job(spark, raw_root, curated_root).collect()
    return read_table(spark, f"{curated_root}/venta", retail.VENTA)


def zone_changes(spark: SparkSession, before_root: str, after_root: str) -> DataFrame:
    """``table_name, previous_rows, current_rows, added, removed, changed`` between two curated zones.

    Equal rows of the two zones pair off one to one, NULL being equal to NULL.  Of the rows
    left under one id, a table's first column, as many as both zones have are changed ones; the
    others were added or removed.  Every table appears, also where nothing differs.
    """

    def changes(name: str) -> DataFrame:
        spec = retail.RETAIL_SPECS[name]

        def side(root: str, previous: int) -> DataFrame:
            rows = read_table(spark, f"{root}/{name}", spec).select(*spec.column_names)
            return rows.withColumns({"_previous": F.lit(previous), "_current": F.lit(1 - previous)})

        both = side(before_root, 1).unionByName(side(after_root, 0))
        counted = both.groupBy(*spec.column_names).agg(
            F.sum("_previous").alias("_previous"), F.sum("_current").alias("_current")
        )
        surplus = F.col("_current") - F.col("_previous")
        by_id = counted.groupBy(spec.column_names[0]).agg(
            F.sum("_previous").alias("previous_rows"),
            F.sum("_current").alias("current_rows"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("_came"),
            F.sum(F.greatest(-surplus, F.lit(0))).alias("_went"),
        )
        changed = F.least("_came", "_went")
        totals = {
            "previous_rows": F.col("previous_rows"),
            "current_rows": F.col("current_rows"),
            "added": F.col("_came") - changed,
            "removed": F.col("_went") - changed,
            "changed": changed,
        }
        sums = [F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias(total) for total, rows in totals.items()]
        return by_id.agg(*sums).select(F.lit(name).alias("table_name"), *totals)

    return reduce(DataFrame.unionByName, map(changes, retail.RETAIL_SPECS))
