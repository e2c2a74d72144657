"""From the CSV lake to warehouse tables in one run, with every table's rows accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyzone.operators import profile
from tidyzone.plans import retail, warehouse
from tidyzone.sources import csv_lake, parquet_zone


def lake_to_warehouse(
    spark: SparkSession,
    lake_root: str,
    raw_root: str,
    curated_root: str,
    database: str = warehouse.DATABASE,
    database_location: str | None = None,
) -> DataFrame:
    """Land, clean and publish all tables; return how many rows each stage had.

    Columns: ``table_name`` as the CSV files name it; ``csv_rows``, counted while the files
    were read and written; ``raw_rows`` in the raw folder; ``repeated_rows``, raw rows beyond the
    distinct ones; ``curated_rows`` in the curated folder; and ``warehouse_rows`` through the
    catalog.  If nothing got lost, ``csv_rows`` equals ``raw_rows``, and both others equal
    ``raw_rows`` without the repeated ones.
    """
    tables = csv_lake.read_csv_tables(spark, lake_root)
    read = {name: Observation() for name in tables}
    watched = {name: df.observe(read[name], F.count(F.lit(1)).alias("n")) for name, df in tables.items()}
    parquet_zone.csv_to_parquet(watched, raw_root)
    raw = {name: spark.read.parquet(f"{raw_root}/{name}") for name in retail.RETAIL_SPECS}
    curated = retail.clean_job(spark, raw_root, curated_root)
    published = warehouse.publish(spark, curated_root, database, database_location)
    names = [(n, spec.warehouse_name, read[n].get["n"]) for n, spec in retail.RETAIL_SPECS.items()]
    listed = spark.createDataFrame(names, "table_name string, published_name string, csv_rows long")
    stages = [
        profile.table_shape(raw).select("table_name", F.col("row_count").alias("raw_rows")),
        profile.duplicate_count(raw).select("table_name", F.col("surplus_rows").alias("repeated_rows")),
        curated.select("table_name", F.col("row_count").alias("curated_rows")),
    ]
    for counts in stages:
        listed = listed.join(counts, "table_name")
    rows = published.select(F.col("table_name").alias("published_name"), F.col("row_count").alias("warehouse_rows"))
    return listed.join(rows, "published_name").drop("published_name")
