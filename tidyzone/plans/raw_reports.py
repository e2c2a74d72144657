"""Reports over the raw zone: profiles, outlier statistics and single cleaning steps.

Every function takes the session and the raw zone root (tables stored as
``<root>/<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.functions.parse import parse_decimal, parse_int
from tidyzone.operators import clean, keys, profile, stats
from tidyzone.plans.retail import PROVINCE_ALIASES, RAW_TABLES, VENTA, read_raw
from tidyzone.session import fresh_folder
from tidyzone.sources.parquet_zone import write_table

# Columns that should hold numbers or dates, checked for stray characters.
NUMERIC_TEXT_COLUMNS = {
    "venta": ("Fecha", "Fecha_Entrega", "Precio", "Cantidad"),
    "compra": ("Fecha", "Cantidad", "Precio"),
    "gasto": ("Fecha", "Monto"),
    "cliente": ("Edad", "X", "Y"),
    "producto": ("Precio",),
    "empleado": ("Salario",),
    "sucursal": ("Latitud", "Longitud"),
}

# Place columns whose spellings are profiled.
PLACE_COLUMNS = {
    "cliente": ("Provincia", "Localidad"),
    "sucursal": ("Provincia", "Localidad"),
    "proveedor": ("City", "State", "Country", "departamen"),
}

# (table, value column, segment column) pairs profiled for outliers.
OUTLIER_PAIRS = (
    ("producto", "Precio", "Tipo"),
    ("empleado", "Salario", "Cargo"),
    ("gasto", "Monto", "IdTipoGasto"),
    ("venta", "Precio", "IdProducto"),
    ("venta", "Cantidad", "IdProducto"),
)


def raw_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def _sales_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale lines (repeats included) with the parsed price as ``Precio``."""
    return read_raw(spark, root, "venta").select(
        "IdVenta", "IdProducto", parse_decimal("Precio").alias("Precio")
    )


def _deduped_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw sale lines with parsed ``Precio`` (decimal) and ``Cantidad`` (int)."""
    distinct = clean.dedup_rows(read_raw(spark, root, "venta"))
    return distinct.select(
        "IdVenta",
        "IdProducto",
        parse_decimal("Precio").alias("Precio"),
        parse_int("Cantidad").alias("Cantidad"),
    )


# ---- profiles -------------------------------------------------------------------------


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First ``n`` raw sale lines by IdVenta, then raw Cantidad text (NULL first)."""
    venta = read_raw(spark, root, "venta")
    return profile.preview(venta, [F.col("IdVenta"), F.col("Cantidad").asc_nulls_first()], n)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_shape(raw_tables(spark, root))


def column_names(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_names(spark, raw_tables(spark, root))


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.schema_report(spark, raw_tables(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(raw_tables(spark, root))


def sparse_rows(spark: SparkSession, root: str, min_nulls: int = 2) -> DataFrame:
    return profile.sparse_rows(read_raw(spark, root, "venta"), min_nulls)


def sparse_row_counts(spark: SparkSession, root: str, min_nulls: int = 2) -> DataFrame:
    return profile.sparse_row_counts(raw_tables(spark, root), min_nulls)


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_count(raw_tables(spark, root))


def special_chars(spark: SparkSession, root: str) -> DataFrame:
    tables = raw_tables(spark, root, tuple(NUMERIC_TEXT_COLUMNS))
    return profile.special_chars(tables, NUMERIC_TEXT_COLUMNS)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = raw_tables(spark, root, tuple(PLACE_COLUMNS))
    return profile.distinct_counts(tables, PLACE_COLUMNS)


def distinct_values(spark: SparkSession, root: str, limit: int = 600) -> DataFrame:
    tables = raw_tables(spark, root, tuple(PLACE_COLUMNS))
    return profile.distinct_values(tables, PLACE_COLUMNS, limit)


# ---- outlier statistics ---------------------------------------------------------------


def iqr_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quartiles and 1.5 IQR bounds per product (lower floored at 0)."""
    return stats.iqr_bounds(_sales_prices(spark, root), "IdProducto", "Precio", floor=0.0)


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale lines whose price lies strictly outside its product's bounds."""
    return stats.outlier_rows(
        _sales_prices(spark, root), "IdProducto", "Precio", keep=["IdVenta"], floor=0.0
    )


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Price outliers per product, plus a total row."""
    return stats.outlier_counts(outlier_rows(spark, root), "IdProducto")


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated sale lines with ``is_outlier`` for quantity (no floor)."""
    sales = _deduped_sales(spark, root).select("IdVenta", "IdProducto", "Cantidad")
    return stats.flag_outliers(sales, "IdProducto", "Cantidad", floor=None)


def segment_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent quantity per product (smallest on ties)."""
    sales = _deduped_sales(spark, root)
    return stats.segment_mode(sales, "IdProducto", "Cantidad").select(
        "IdProducto", F.col("mode_value").cast("int").alias("mode_value")
    )


def replace_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Outlying prices replaced by their product's most frequent price."""
    sales = _deduped_sales(spark, root).select("IdVenta", "IdProducto", "Precio")
    return stats.replace_outliers(sales, "IdProducto", "Precio", floor=None)


def impute_mean_int(spark: SparkSession, root: str) -> DataFrame:
    """NULL and zero quantities filled with the product's rounded mean quantity."""
    sales = _deduped_sales(spark, root).select("IdVenta", "IdProducto", "Cantidad")
    return stats.impute_mean(sales, "IdProducto", "Cantidad")


def impute_mean_decimal(spark: SparkSession, root: str) -> DataFrame:
    """NULL and zero prices filled with the product's mean price, rounded to cents."""
    sales = _deduped_sales(spark, root).select("IdVenta", "IdProducto", "Precio")
    return stats.impute_mean(sales, "IdProducto", "Precio")


def outlier_report_retail(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts for every profiled (table, value, segment) pair, in one pass.

    All pairs are stacked into one long table ``(table, column, segment text, value)``
    so a single value-count aggregation and window serve them all.
    """
    frames = []
    for table, value, segment in OUTLIER_PAIRS:
        df = read_raw(spark, root, table)
        frames.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(value).alias("value_column"),
                F.col(segment).cast("string").alias("segment"),
                parse_decimal(value, 28, 6).alias("value"),
            )
        )
    long = frames[0]
    for f in frames[1:]:
        long = long.unionByName(f)
    segs = ["table_name", "value_column", "segment"]
    result = stats.column_statistics(long, segs, ["value"], floor=0.0)
    return result.select(*segs, "n", F.col("outliers").cast("bigint").alias("outliers"))


def repair_outliers_until_stable(
    spark: SparkSession, root: str, max_passes: int = 50
) -> DataFrame:
    """Repeat price outlier replacement per product until a pass changes nothing.

    Each pass recomputes bounds and modes from the current prices.  A product whose prices
    did not change in a pass would get the same bounds and mode again, so it is final:
    later passes only revisit the products that changed in the pass before.
    ``passes`` counts the passes that changed something.

    Passes work on the distinct prices of a product and how often each occurs, not on sale
    lines.  Replacing outliers never makes another price the most frequent one, so a price ends
    as its product's mode if it lies outside the bounds of any pass, and else stays.  The sale
    lines are therefore repaired once, by the tightest bounds.

    Every pass is written and read back.  A checkpoint would also cut its lineage, but keeps what
    the optimizer inferred about the rows, which makes planning slower with every pass.
    """
    work = fresh_folder(spark, "price-repair")

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    sales = stored(_deduped_sales(spark, root).select("IdVenta", "IdProducto", "Precio"), "sales")
    prices = sales.groupBy("IdProducto", "Precio").agg(F.count("*").alias("n"))
    limits: list[DataFrame] = []
    for number in range(max_passes):
        moved = stored(_one_repair_pass(prices), f"prices-{number}")
        changed = moved.where("_changed").groupBy("IdProducto").agg(
            *[F.first(c).alias(c) for c in ("lower", "upper", "mode")]
        )
        changed = stored(changed, f"changed-{number}")
        if changed.isEmpty():
            break
        limits.append(changed)
        again = changed.select(F.col("IdProducto").alias("_k"))
        prices = moved.join(again, F.col("IdProducto").eqNullSafe(F.col("_k")), "left_semi")
        prices = prices.select("IdProducto", "Precio", "n")
    passes = F.lit(len(limits)).cast("int").alias("passes")
    if not limits:
        return sales.select("*", passes)
    tightest = reduce(DataFrame.unionByName, limits).groupBy("IdProducto").agg(
        F.max("lower").alias("lower"), F.min("upper").alias("upper"), F.first("mode").alias("mode")
    )
    joined = stats.join_segment_stats(sales, tightest, "IdProducto")
    return joined.select("IdVenta", "IdProducto", _repaired_price().alias("Precio"), passes)


def _repaired_price() -> Column:
    outside = (F.col("Precio") < F.col("lower")) | (F.col("Precio") > F.col("upper"))
    return F.when(outside, F.col("mode")).otherwise(F.col("Precio"))


def _one_repair_pass(prices: DataFrame) -> DataFrame:
    """Prices after one replacement pass, with their product's bounds and mode, and
    ``_changed`` marking those that moved.  Each price stands for ``n`` sale lines."""
    st = stats.column_statistics(prices, "IdProducto", ["Precio"], floor=None, weight="n").select(
        "IdProducto", "lower", "upper", F.col("mode").cast("decimal(18,2)").alias("mode")
    )
    joined = stats.join_segment_stats(prices, st, "IdProducto")
    moved = F.coalesce(_repaired_price() != F.col("Precio"), F.lit(False))
    return joined.select(
        "IdProducto", _repaired_price().alias("Precio"), "n", "lower", "upper", "mode", moved.alias("_changed")
    )


# ---- single cleaning steps on raw tables ----------------------------------------------


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedup_rows(read_raw(spark, root, "venta"))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_empty_columns(read_raw(spark, root, "cliente"))


CUSTOMER_RENAMES = (
    ("ID", "IdCliente"),
    ("Nombre_y_Apellido", "NombreCompleto"),
    ("X", "Longitud"),
    ("Y", "Latitud"),
    ("Fax", "Telefax"),
)


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.rename_columns(read_raw(spark, root, "cliente"), CUSTOMER_RENAMES)


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return clean.blank_to_null(read_raw(spark, root, "cliente"))


def decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    return clean.decimal_comma(read_raw(spark, root, "sucursal"), ["Latitud", "Longitud"])


def canonicalize_values(spark: SparkSession, root: str) -> DataFrame:
    customers = read_raw(spark, root, "cliente").select("ID", "Provincia")
    return clean.canonicalize_values(customers, "Provincia", PROVINCE_ALIASES)


def cast_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale columns cast to warehouse types; text with decimal commas is not a number."""
    venta = read_raw(spark, root, "venta")
    types = {"Fecha": "date", "Fecha_Entrega": "date"}
    out = clean.cast_schema(venta, types)
    return out.withColumns(
        {
            "Precio": parse_decimal("Precio", decimal_comma=False),
            "Cantidad": parse_int("Cantidad", decimal_comma=False),
        }
    )


def trim_headers(spark: SparkSession, root: str) -> DataFrame:
    return clean.trim_headers(read_raw(spark, root, "producto"))


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of columns that tells a raw table's rows apart."""
    return keys.candidate_keys(raw_tables(spark, root))


def find_table_links(spark: SparkSession, root: str) -> DataFrame:
    """Columns of raw tables that refer to another table's identifying column, by their values."""
    return keys.find_links(raw_tables(spark, root))
