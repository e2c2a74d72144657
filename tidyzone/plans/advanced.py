"""Estimates, samples, record linkage, geography and models on the retail tables.

Every function takes the session and the raw zone root and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyzone.functions.parse import parse_decimal
from tidyzone.operators import approx, clean, geo, graph, learn, profile, stats
from tidyzone.operators import sales as sales_ops
from tidyzone.plans import raw_reports, retail
from tidyzone.plans.retail import GASTO, RETAIL_SPECS, clean_table, curated, read_raw
from tidyzone.session import fresh_folder
from tidyzone.sources import parquet_zone


def approx_quartiles_by_product(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Price quartiles and bounds per product from a quantile sketch; ``n`` exact.

    The sketch's rank error is at most n / ``accuracy`` and its memory per product is
    bounded, so a product holding a large share of the sales costs no more than any other.
    """
    prices = read_raw(spark, root, "venta").select(
        "IdProducto", parse_decimal("Precio").alias("Precio")
    )
    bounds = stats.iqr_bounds(prices, "IdProducto", "Precio", floor=0.0, exact=False, accuracy=accuracy)
    return bounds.select("IdProducto", "n", "q1", "q3", "lower", "upper")


def heavy_hitter_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the raw sale lines with a product."""
    return approx.heavy_hitters(read_raw(spark, root, "venta"), "IdProducto", min_share)


def stratified_sample_venta(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """A reproducible Bernoulli sample of the distinct sale lines, the same rate in every
    product."""
    distinct = clean.dedup_rows(read_raw(spark, root, "venta"))
    return approx.bernoulli_sample(distinct, fraction, seed)


def profile_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The profile of every raw table: the long metric report plus the detailed reports
    (previews, schemas, stray characters, distinct values, outliers)."""
    tables = raw_reports.raw_tables(spark, root)
    report = profile.profile_metrics(tables)
    previews = {
        name: df.limit(10) for name, df in tables.items()
    }
    return {
        "metrics": report,
        "schemas": profile.schema_report(spark, tables),
        "stray_characters": raw_reports.special_chars(spark, root),
        "distinct_values": raw_reports.distinct_values(spark, root),
        "outliers": raw_reports.outlier_report_retail(spark, root),
        **{f"preview_{n}": p for n, p in previews.items()},
    }


def profile_job(spark: SparkSession, root: str) -> DataFrame:
    """The long metric report of the profile: per-table and per-column counts."""
    return profile_reports(spark, root)["metrics"]


def curated_profile(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    """The long profile report (row, column, duplicate, missing and distinct counts) of the
    curated zone as written by the clean job, to compare with the raw zone's profile."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    retail.clean_job(spark, root, curated_root).collect()
    tables = {
        name: parquet_zone.read_table(spark, f"{curated_root}/{name}", spec)
        for name, spec in RETAIL_SPECS.items()
    }
    return profile.profile_metrics(tables)


def customer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each customer record with the smallest id of the group of records that share a
    phone or an address with it, directly or through other records."""
    customers = read_raw(spark, root, "cliente").select("ID", "Telefono", "Domicilio", "Localidad")
    return graph.customer_groups(customers)


def nearest_branch_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each located customer with its nearest branch and the distance in km."""
    customers = curated(spark, root, "cliente").where(
        F.col("Latitud").isNotNull()
        & F.col("Longitud").isNotNull()
        & ~((F.col("Latitud") == 0) & (F.col("Longitud") == 0))
    )
    branches = curated(spark, root, "sucursal").where(
        F.col("Latitud").isNotNull() & F.col("Longitud").isNotNull()
    )
    return geo.nearest_site(customers, branches, "IdCliente", "IdSucursal")


def predict_product_type(spark: SparkSession, root: str) -> DataFrame:
    """A type for every untyped product, learned from the typed products' descriptions."""
    return learn.predict_product_type(curated(spark, root, "producto"))


def impute_quantity_model(spark: SparkSession, root: str) -> DataFrame:
    """Model-based quantities for curated sale lines whose quantity is missing or zero.

    Reads the curated sales after outlier repair but before mean imputation; those rows
    feed several model tables, so they are checkpointed once to the shared checkpoint
    folder rather than recomputed for each.
    """
    from tidyzone.session import ensure_checkpoint_dir

    spec = RETAIL_SPECS["venta"]
    repaired_only = clean_table(
        read_raw(spark, root, "venta"),
        type(spec)(**{**spec.__dict__, "impute": ()}),
    ).select("IdVenta", "IdProducto", "IdCanal", "IdSucursal", "Precio", "Cantidad")
    ensure_checkpoint_dir(spark)
    return learn.impute_quantity_model(repaired_only.checkpoint())


def forecast_branch_revenue(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Each branch's revenue for the ``horizon`` months after its last month of sales,
    from a least-squares trend over its monthly revenue."""
    monthly = sales_ops.revenue_by_branch_month(curated(spark, root, "venta")).where(
        F.col("IdSucursal").isNotNull()
    )
    return learn.forecast_monthly(monthly.select("IdSucursal", "month", "revenue"), "IdSucursal", horizon)


def cluster_customer_locations(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Located customers in ``k`` geographic clusters, with each cluster's centre."""
    return learn.cluster_locations(curated(spark, root, "cliente"), "IdCliente", k)


def expense_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Each curated expense scored for how unusual it is for its branch, type and quarter."""
    return learn.expense_anomaly_scores(curated(spark, root, "gasto"))


def write_curated(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    """Write the cleaned expenses partitioned by type; row count per partition read back."""
    curated_root = curated_root or fresh_folder(spark, "curated")
    cleaned = clean_table(read_raw(spark, root, "gasto"), GASTO)
    parquet_zone.write_table(cleaned, f"{curated_root}/gasto", GASTO.partition_by)
    return parquet_zone.partition_counts(spark, f"{curated_root}/gasto", "IdTipoGasto", "bigint")


__all__ = [
    "approx_quartiles_by_product",
    "heavy_hitter_products",
    "stratified_sample_venta",
    "profile_job",
    "profile_reports",
    "curated_profile",
    "customer_entity_resolution",
    "nearest_branch_per_customer",
    "predict_product_type",
    "impute_quantity_model",
    "forecast_branch_revenue",
    "cluster_customer_locations",
    "expense_anomaly_score",
    "write_curated",
]
