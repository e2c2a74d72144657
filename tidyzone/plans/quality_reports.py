"""Data-quality jobs over the raw zone: spelling reviews, name links, foreign-key checks and
the quarantine of sale lines that cannot be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.operators import quality
from tidyzone.plans.retail import PROVINCE_ALIASES, read_raw
from tidyzone.session import fresh_folder
from tidyzone.sources.parquet_zone import write_table

# Foreign keys of the fact tables: (fact, column, dimension, dimension column).
REFERENCES = (
    ("venta", "IdCanal", "canaldeventa", "CODIGO"),
    ("venta", "IdCliente", "cliente", "ID"),
    ("venta", "IdSucursal", "sucursal", "ID"),
    ("venta", "IdEmpleado", "empleado", "ID_empleado"),
    ("venta", "IdProducto", "producto", "ID_PRODUCTO"),
    ("venta", "Fecha", "calendario", "fecha"),
    ("compra", "IdProducto", "producto", "ID_PRODUCTO"),
    ("compra", "IdProveedor", "proveedor", "IDProveedor"),
    ("compra", "Fecha", "calendario", "fecha"),
    ("gasto", "IdSucursal", "sucursal", "ID"),
    ("gasto", "IdTipoGasto", "tiposdegasto", "IdTipoGasto"),
    ("gasto", "Fecha", "calendario", "fecha"),
)


def province_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: read_raw(spark, root, t).select("Provincia") for t in ("cliente", "sucursal")}
    return quality.spelling_report(tables, "Provincia", PROVINCE_ALIASES)


def employee_branch_match(spark: SparkSession, root: str) -> DataFrame:
    employees = read_raw(spark, root, "empleado").select("Sucursal")
    branches = read_raw(spark, root, "sucursal").select("ID", "Sucursal")
    matched = quality.match_names(employees, "Sucursal", branches, "Sucursal", "ID")
    return matched.withColumnRenamed("ID", "IdSucursal")


def validate_references(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for fact, col, dim, dim_col in REFERENCES:
        frames.append(
            quality.reference_check(
                read_raw(spark, root, fact).select(col), fact, col,
                read_raw(spark, root, dim).select(dim_col), dim_col,
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cleaning_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column that the specs type (not text): how many non-NULL raw values do not
    parse and become NULL in the curated zone, and their share of the non-NULL values.

    One aggregate per table; renames follow the specs, so the report names raw columns.
    """

    from tidyzone.functions.parse import parse_as
    from tidyzone.plans.retail import RETAIL_SPECS

    frames = []
    for name, spec in RETAIL_SPECS.items():
        raw = read_raw(spark, root, name)
        back = {new: old for old, new in spec.renames}
        typed = [
            (back.get(c, c), kind)
            for c, kind in spec.columns
            if kind != "string" and back.get(c, c) in raw.columns
            and dict(raw.dtypes)[back.get(c, c)] == "string"
        ]
        if not typed:
            continue
        aggs = []
        for col, kind in typed:
            present = F.col(col).isNotNull()
            aggs += [
                F.count_if(present).alias(f"{col}__present"),
                F.count_if(present & parse_as(F.col(col), kind).isNull()).alias(f"{col}__lost"),
            ]
        row_frame = raw.agg(*aggs)
        pairs = F.array(*[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(kind).alias("target_type"),
                F.col(f"{col}__present").alias("non_null_values"),
                F.col(f"{col}__lost").alias("unparsed_values"),
            )
            for col, kind in typed
        ])
        frames.append(row_frame.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    share = F.when(F.col("non_null_values") > 0, F.col("unparsed_values") / F.col("non_null_values"))
    return out.withColumn("unparsed_share", share.cast("double"))


def quarantine_sales(
    spark: SparkSession, root: str, output_root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split raw sale lines into the folders ``outcome=accepted`` and ``outcome=quarantined``.

    One pass over the sales writes both folders of ``output_root``, which is overwritten.
    Returns the accepted lines and the quarantined ones, read back; of the latter IdVenta, the
    reason and the raw Fecha, Precio, Cantidad and IdProducto.
    """
    output_root = output_root or fresh_folder(spark, "quarantine")
    checked = quality.sale_rule_violation(read_raw(spark, root, "venta"), read_raw(spark, root, "producto"))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    write_table(checked.withColumn("outcome", outcome), output_root, "outcome")
    written = spark.read.schema(checked.schema.add("outcome", "string")).parquet(output_root)
    return (
        written.where("outcome = 'accepted'").drop("reason", "outcome"),
        written.where("outcome = 'quarantined'").select(
            "IdVenta", "reason", "Fecha", "Precio", "Cantidad", "IdProducto"
        ),
    )


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined sale lines, each with the first rule it breaks."""
    return quarantine_sales(spark, root)[1]
