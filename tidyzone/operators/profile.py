"""Profiling operators: shape, schema, missing values, duplicates, stray characters,
distinct values.

Every report is a DataFrame in long format, so reports of many tables union into one.
Each report reads a table once: per-column measures are folded into a single aggregate
(or a single ``unpivot`` followed by one ``groupBy``), never one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tidyzone.functions.parse import reads_as_nan


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(df: DataFrame, order_by: Sequence, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count, column_count``."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
            for name, df in tables.items()
        ]
    )


_COLUMN_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: 1-based position, name as stored, simple type name and
    nullability.  Built from table metadata only; no data is read."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, _COLUMN_SCHEMA)


def column_names(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: ``table_name, position, column_name``."""
    return schema_report(spark, tables).select("table_name", "position", "column_name")


def _missing(df: DataFrame, column: str):
    field = df.schema[column]
    c = F.col(_q(column))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(field.dataType, StringType):
        return c.isNull() | F.coalesce(reads_as_nan(c), F.lit(False))
    return c.isNull()


def column_missing_counts(name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, missing_count, row_count`` for every column, one scan.

    Missing means NULL, NaN in a floating column, or text that reads as the number NaN.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(
        F.lit(name).alias("table_name"), F.inline(pairs), F.col("_rows").alias("row_count")
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column with at least one missing value: the count and the percentage
    of the table's rows (half-up to 2 places).  Filtered on the count, so rare misses stay."""
    counts = _union_all([column_missing_counts(n, df) for n, df in tables.items()])
    from tidyzone.operators.stats import half_up_mean

    pct = half_up_mean(F.col("missing_count") * 100, F.col("row_count"), 2).cast("decimal(5,2)")
    return counts.where(F.col("missing_count") > 0).select(
        "table_name", "column_name", "missing_count", pct.alias("missing_pct")
    )


def null_count_expr(df: DataFrame):
    """Number of NULLs across a row's columns (only NULL counts)."""
    return F.aggregate(
        F.array(*[F.col(_q(c)).isNull().cast("int") for c in df.columns]),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def sparse_rows(df: DataFrame, min_nulls: int = 2) -> DataFrame:
    """Rows with at least ``min_nulls`` NULLs, with their ``null_count``; repeats kept."""
    return df.withColumn("null_count", null_count_expr(df)).where(
        F.col("null_count") >= min_nulls
    )


def sparse_row_counts(tables: Mapping[str, DataFrame], min_nulls: int = 2) -> DataFrame:
    """Per table with any: how many rows hold at least ``min_nulls`` NULLs."""
    frames = [
        df.agg(F.count_if(null_count_expr(df) >= min_nulls).alias("sparse_rows")).select(
            F.lit(name).alias("table_name"), "sparse_rows"
        )
        for name, df in tables.items()
    ]
    return _union_all(frames).where(F.col("sparse_rows") > 0)


def duplicate_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``duplicate_groups`` (distinct rows occurring more than once) and
    ``surplus_rows`` (rows minus distinct rows).  NULLs compare equal.

    The grouping on all columns is one shuffle with map-side combining.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(
            F.count(F.lit(1)).alias("_copies")
        )
        frames.append(
            groups.agg(
                F.count_if(F.col("_copies") > 1).alias("duplicate_groups"),
                F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias(
                    "surplus_rows"
                ),
            ).select(F.lit(name).alias("table_name"), "duplicate_groups", "surplus_rows")
        )
    return _union_all(frames)


def _long_text(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, value`` (as text) for the given columns, one scan."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")
            )
            for c in columns
        ]
    )
    return df.select(F.lit(name).alias("table_name"), F.inline(pairs))


STRAY_PATTERN = r"[^0-9.\-]+"


def special_chars(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Tally the first maximal run of characters other than digits, dot and minus in each
    non-NULL value of the listed columns; values without such a run are skipped."""
    long = _union_all([_long_text(t, tables[t], cols) for t, cols in columns.items()])
    runs = long.where(F.col("value").isNotNull()).select(
        "table_name", "column_name", F.regexp_extract("value", STRAY_PATTERN, 0).alias("stray")
    )
    return (
        runs.where(F.col("stray") != "")
        .groupBy("table_name", "column_name", "stray")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def distinct_counts(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct values per listed column, NULL counting as one value, compared exactly."""
    long = _union_all([_long_text(t, tables[t], cols) for t, cols in columns.items()])
    return (
        long.distinct()
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )


def distinct_values(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], limit: int = 600
) -> DataFrame:
    """The first ``limit`` distinct values of each listed column, ascending by code point
    with NULL first, with their 1-based rank.

    Values are made distinct first (map-side), then ranked per column; only the kept
    ranks leave the window stage.
    """
    from pyspark.sql import Window

    long = _union_all([_long_text(t, tables[t], cols) for t, cols in columns.items()]).distinct()
    order = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("value").asc_nulls_first()
    )
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "table_name", "column_name", "rank", "value"
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, copies, rows, repeated``: every value, as text, of each column.

    ``copies`` counts rows and ``rows`` distinct whole rows with that value.  One line per table
    has no column name and counts all its rows; there, ``repeated`` is the number of distinct
    rows that occur more than once.

    Each table is read once.  Its rows are grouped as a whole; every distinct row then counts
    for itself and, with its number of copies, for each of its values.
    """
    frames = []
    for name, df in tables.items():
        rows = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count("*").alias("_copies"))

        def cell(column: str | None, value: Column, repeated: Column) -> Column:
            return F.struct(
                F.lit(column).cast("string").alias("column_name"),
                value.cast("string").alias("value"),
                F.col("_copies").alias("copies"),
                repeated.cast("long").alias("repeated"),
            )

        whole = cell(None, F.lit(None), F.col("_copies") > 1)
        cells = [cell(c, F.col(_q(c)), F.lit(0)) for c in df.columns]
        frames.append(rows.select(F.lit(name).alias("table_name"), F.inline(F.array(whole, *cells))))
    return _union_all(frames).groupBy("table_name", "column_name", "value").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"), F.sum("repeated").alias("repeated")
    )


def profile_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The long profile report: ``table_name, column_name, metric, value``.

    Table metrics (column NULL): ``row_count``, ``column_count``, ``duplicate_groups``,
    ``surplus_rows``.  Column metrics: ``null_count`` (NULL, NaN or NaN text) and
    ``distinct_count`` (NULL one value).  Each table is read once.
    """
    values = value_counts(tables)
    missing = F.col("value").isNull() | F.coalesce(reads_as_nan("value"), F.lit(False))
    counted = values.groupBy(F.col("table_name").alias("_table"), F.col("column_name").alias("_column")).agg(
        F.sum("copies").alias("row_count"),
        F.sum("repeated").alias("duplicate_groups"),
        F.sum(F.col("copies") - F.col("rows")).alias("surplus_rows"),
        F.sum(F.when(missing, F.col("copies"))).alias("null_count"),
        F.count("*").alias("distinct_count"),
    )
    # Empty tables have no rows to count, but appear with zeros.
    known = [(name, c, len(df.columns)) for name, df in tables.items() for c in (None, *df.columns)]
    listed = counted.sparkSession.createDataFrame(known, "table_name string, column_name string, column_count long")
    same = (F.col("table_name") == F.col("_table")) & F.col("column_name").eqNullSafe(F.col("_column"))

    def metrics(*names: str) -> Column:
        pairs = [F.struct(F.lit(n).alias("metric"), F.coalesce(n, F.lit(0)).cast("long").alias("value")) for n in names]
        return F.array(*pairs)

    of_table = metrics("row_count", "column_count", "duplicate_groups", "surplus_rows")
    of_column = metrics("null_count", "distinct_count")
    both = F.when(F.col("column_name").isNull(), of_table).otherwise(of_column)
    return listed.join(counted, same, "left").select("table_name", "column_name", F.inline(both))
