"""Parquet zones of the lake: one folder per table, Snappy compressed.

Writers always overwrite the table's folder, so a job restarted after a failure replaces
whatever a stopped attempt left behind instead of adding to it.  Readers take whole
folders: every file under a table folder belongs to it, and ``col=value`` subfolders are
its partitions (a NULL partition value reads back as NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tidyzone.plans.spec import TableSpec


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Snappy Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def spec_schema(spec: TableSpec, df: DataFrame | None = None) -> StructType:
    """The curated schema of a spec (plus any extra columns ``df`` carries)."""
    fields = [
        StructField(c, _parse_datatype_string(spec.spark_type(c)), True) for c in spec.column_names
    ]
    if df is not None:
        fields += [f for f in df.schema.fields if f.name not in spec.column_names]
    return StructType(fields)


def read_table(
    spark: SparkSession, path: str, spec: TableSpec | None = None, extra: DataFrame | None = None
) -> DataFrame:
    """Read a table folder; with a spec, use its declared schema and column order."""
    if spec is None:
        return spark.read.parquet(path)
    schema = spec_schema(spec, extra)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_curated(
    spark: SparkSession, df: DataFrame, curated_root: str, spec: TableSpec
) -> DataFrame:
    """Overwrite ``<curated_root>/<table>`` with the cleaned rows, partitioned as the spec
    says, and return the rows read back in the declared column order."""
    path = f"{curated_root}/{spec.name}"
    write_table(df, path, spec.partition_by)
    return read_table(spark, path, spec, df)


def partition_counts(spark: SparkSession, path: str, column: str, dtype: str) -> DataFrame:
    """Row count per partition value of a partitioned folder, NULL included."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.groupBy(F.col(column).cast(dtype).alias(column)).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def csv_to_parquet(
    tables: dict[str, DataFrame],
    zone_root: str,
    names: Sequence[str] | None = None,
    parallel: int = 4,
) -> list[str]:
    """Write each raw table to ``<zone_root>/<table>`` as Snappy Parquet, replacing what was
    there; returns the folders written.  Up to ``parallel`` tables are written as
    concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    chosen = list(names or tables)

    def write(name: str) -> str:
        path = f"{zone_root}/{name}"
        write_table(tables[name], path)
        return path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(write, chosen))
