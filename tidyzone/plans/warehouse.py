"""Publish the curated zone as a queryable warehouse schema.

Tables are external: they point at the curated folders, so dropping a registration never
deletes data, and re-registering is safe to repeat.  Column names and types come from the
same :class:`~tidyzone.plans.spec.TableSpec` that wrote the files, so the declared schema
always matches them.  Partitioned tables have their existing partitions registered, so
every partition (a NULL one included) is visible and filters on the partition column
prune folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.plans import retail
from tidyzone.plans.spec import TableSpec
from tidyzone.session import fresh_folder

DATABASE = "retail_dw"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str = DATABASE, location: str | None = None) -> None:
    """Create the namespace if it is absent (safe to repeat)."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{where}")


def ddl(spec: TableSpec, database: str, location: str) -> str:
    """``CREATE TABLE`` for a spec's curated folder (partition column declared last)."""
    columns = spec.ddl_columns()
    partition = ""
    if spec.partition_by:
        columns += f", {_ident(spec.partition_by)} {spec.spark_type(spec.partition_by)}"
        partition = f" PARTITIONED BY ({_ident(spec.partition_by)})"
    return (
        f"CREATE TABLE {_ident(database)}.{_ident(spec.warehouse_name)} ({columns}) "
        f"USING parquet{partition} LOCATION {_literal(location)}"
    )


def register_table(spark: SparkSession, spec: TableSpec, location: str, database: str = DATABASE) -> str:
    """Drop any earlier registration (files stay) and register the table over ``location``.

    For a partitioned spec the partitions present in the folder are registered too.
    Returns the qualified table name.
    """
    name = f"{_ident(database)}.{_ident(spec.warehouse_name)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(ddl(spec, database, location))
    if spec.partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def external_table(spark: SparkSession, spec: TableSpec, location: str, database: str = DATABASE) -> DataFrame:
    """Register an unpartitioned table and return its rows read through the catalog."""
    return spark.table(register_table(spark, spec, location, database))


def partitioned_table(spark: SparkSession, spec: TableSpec, location: str, database: str = DATABASE) -> DataFrame:
    """Register a partitioned table (partitions recovered) and return it via the catalog."""
    if not spec.partition_by:
        raise ValueError(f"table {spec.name!r} has no partition column")
    return spark.table(register_table(spark, spec, location, database))


def publish(
    spark: SparkSession,
    curated_root: str,
    database: str = DATABASE,
    database_location: str | None = None,
) -> DataFrame:
    """Register every curated table of ``curated_root``; return ``table_name, row_count``
    with counts read through the catalog."""
    create_database(spark, database, database_location)
    frames = []
    for spec in retail.RETAIL_SPECS.values():
        name = register_table(spark, spec, f"{curated_root}/{spec.name}", database)
        frames.append(
            spark.table(name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(spec.warehouse_name).alias("table_name"), "row_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_existing(
    spark: SparkSession,
    curated_root: str,
    database: str = DATABASE,
    database_location: str | None = None,
) -> DataFrame:
    """Register a zone that is already written, whose files stay as they are.

    Returns ``table_name, row_count, distinct_ids`` as read through the catalog; an id is a
    table's first column.
    """
    create_database(spark, database, database_location)
    frames = []
    for spec in retail.RETAIL_SPECS.values():
        rows = spark.table(register_table(spark, spec, f"{curated_root}/{spec.name}", database))
        counts = rows.agg(F.count("*").alias("row_count"), F.count_distinct(spec.column_names[0]).alias("distinct_ids"))
        frames.append(counts.select(F.lit(spec.warehouse_name).alias("table_name"), "row_count", "distinct_ids"))
    return reduce(DataFrame.unionByName, frames)


def _workspace(spark: SparkSession) -> tuple[str, str]:
    base = fresh_folder(spark, "warehouse")
    return f"{base}/curated", f"{base}/{DATABASE}.db"


def publish_job(spark: SparkSession, raw_root: str, curated_root: str | None = None) -> DataFrame:
    """Publish a curated zone as ``retail_dw``: the one at ``curated_root`` as it is, or else
    a fresh one cleaned from the raw zone."""
    fresh_root, db_location = _workspace(spark)
    if curated_root is None:
        curated_root = fresh_root
        retail.clean_job(spark, raw_root, curated_root).collect()
    return publish(spark, curated_root, DATABASE, db_location)


def external_sucursal(spark: SparkSession, raw_root: str) -> DataFrame:
    """Curated branches written to a folder and read back through ``retail_dw.sucursal``."""
    curated_root, db_location = _workspace(spark)
    retail.clean_sucursal(spark, raw_root, curated_root)
    create_database(spark, DATABASE, db_location)
    return external_table(spark, retail.SUCURSAL, f"{curated_root}/sucursal")


def partitioned_producto(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products per ``Tipo`` read through the partitioned ``retail_dw.producto`` table."""
    curated_root, db_location = _workspace(spark)
    retail.clean_producto(spark, raw_root, curated_root)
    create_database(spark, DATABASE, db_location)
    table = partitioned_table(spark, retail.PRODUCTO, f"{curated_root}/producto")
    return table.groupBy("Tipo").agg(F.count(F.lit(1)).alias("products"))
