"""Business reports on the curated sales, each runnable straight from the raw zone.

Each function takes the curated tables it needs from ``curated_root`` when given (the
folders the clean job wrote), and otherwise builds them from the raw zone with the same
spec-driven cleaning as the clean job (nothing is written); then it runs the report
operator from :mod:`tidyzone.operators.sales`.  Reading a written curated zone is the
production path: the cleaning runs once, not once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyzone.operators import baskets, fifo
from tidyzone.operators import sales as ops
from tidyzone.plans.retail import curated, read_raw
from tidyzone.session import fresh_folder
from tidyzone.sources.parquet_zone import write_table


def revenue_by_branch_month(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.revenue_by_branch_month(curated(spark, root, "venta", curated_root))


def revenue_by_province_year(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.revenue_by_province_year(curated(spark, root, "venta", curated_root), curated(spark, root, "sucursal", curated_root))


def product_margin(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.product_margin(curated(spark, root, "venta", curated_root), curated(spark, root, "compra", curated_root))


def branch_profit_month(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.branch_profit_month(curated(spark, root, "venta", curated_root), curated(spark, root, "gasto", curated_root))


def channel_share_year(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.channel_share_year(curated(spark, root, "venta", curated_root), curated(spark, root, "canaldeventa", curated_root))


def employee_sales_rank(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.employee_sales_rank(curated(spark, root, "venta", curated_root))


def top_products_per_type(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.top_products_per_type(curated(spark, root, "venta", curated_root), curated(spark, root, "producto", curated_root))


def delivery_delay_by_channel(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.delivery_delay_by_channel(curated(spark, root, "venta", curated_root))


def supplier_spend_year(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.supplier_spend_year(curated(spark, root, "compra", curated_root), curated(spark, root, "proveedor", curated_root))


def expense_vs_estimate(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.expense_vs_estimate(curated(spark, root, "gasto", curated_root), curated(spark, root, "tiposdegasto", curated_root))


def customer_rfm(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.customer_rfm(curated(spark, root, "venta", curated_root))


def age_band_revenue(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.age_band_revenue(curated(spark, root, "venta", curated_root), curated(spark, root, "cliente", curated_root))


def stock_balance_by_product(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.stock_balance_by_product(curated(spark, root, "venta", curated_root), curated(spark, root, "compra", curated_root))


def yoy_growth_by_type(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.yoy_growth_by_type(curated(spark, root, "venta", curated_root), curated(spark, root, "producto", curated_root))


def running_revenue_by_branch(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.running_revenue_by_branch(curated(spark, root, "venta", curated_root))


def monthly_active_customers(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.monthly_active_customers(curated(spark, root, "venta", curated_root))


def sales_by_weekday(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.sales_by_weekday(curated(spark, root, "venta", curated_root), curated(spark, root, "calendario", curated_root))


def approx_distinct_customers_month(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return ops.approx_distinct_customers_month(curated(spark, root, "venta", curated_root))


def fifo_profit_month(spark: SparkSession, root: str, curated_root: str | None = None) -> DataFrame:
    return fifo.fifo_profit_month(curated(spark, root, "venta", curated_root), curated(spark, root, "compra", curated_root))


def product_pairs_top_products(spark: SparkSession, root: str, min_percent: int = 1) -> DataFrame:
    """Product pairs that at least ``min_percent`` percent of the customers bought, from all raw sales."""
    return baskets.frequent_pairs(read_raw(spark, root, "venta"), "IdCliente", "IdProducto", min_percent)


def sales_mart_job(
    spark: SparkSession, root: str, curated_root: str | None = None, mart_root: str | None = None
) -> DataFrame:
    """Write the wide sales table to ``<mart_root>/sales``, replacing it, and return it read back."""
    names = ("venta", "calendario", "canaldeventa", "producto", "cliente", "sucursal", "empleado")
    wide = ops.sales_mart(*[curated(spark, root, name, curated_root) for name in names])
    folder = f"{mart_root or fresh_folder(spark, 'mart')}/sales"
    write_table(wide, folder)
    return spark.read.parquet(folder)
