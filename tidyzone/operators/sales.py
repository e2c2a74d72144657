"""Business reports over the curated retail tables.

Inputs are curated DataFrames (see :mod:`tidyzone.plans.retail`).  Reports aggregate
first and join dimensions afterwards, so joins see one row per group rather than one per
sale line; dimension joins are plain equi-joins that adaptive execution turns into
broadcasts once it has measured the (small) dimension side.  Money is summed exactly as
``decimal(38,2)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def counted_sales(sales: DataFrame) -> DataFrame:
    """Sale lines that count for revenue (non-NULL Fecha, Precio, Cantidad), with
    ``amount = Precio * Cantidad``."""
    return sales.where(
        F.col("Fecha").isNotNull() & F.col("Precio").isNotNull() & F.col("Cantidad").isNotNull()
    ).withColumn("amount", F.col("Precio") * F.col("Cantidad"))


def month_of(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def revenue(c: str = "amount") -> Column:
    return F.sum(c).cast(MONEY)


def mean(c: str) -> Column:
    """Mean as a double from the exact decimal sum (``avg`` on decimals rounds to 6 places)."""
    return F.sum(c).cast("double") / F.count(c)


def revenue_by_branch_month(sales: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    return s.groupBy("IdSucursal", month_of("Fecha").alias("month")).agg(
        revenue().alias("revenue"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum("Cantidad").cast("bigint").alias("units"),
    )


def revenue_by_province_year(sales: DataFrame, branches: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    per_branch = s.groupBy("IdSucursal", F.year("Fecha").alias("year"), "IdCliente").agg(
        F.sum("amount").alias("amount")
    )
    dim = branches.select(F.col("IdSucursal").alias("_branch"), "Provincia")
    joined = per_branch.join(dim, per_branch["IdSucursal"] == dim["_branch"], "left")
    return joined.groupBy("Provincia", "year").agg(
        revenue().alias("revenue"), F.count_distinct("IdCliente").alias("customers")
    )


def product_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    def mean_price(df: DataFrame, name: str) -> DataFrame:
        kept = df.where(
            F.col("IdProducto").isNotNull()
            & F.col("Precio").isNotNull()
            & (F.col("Precio") != 0)
        )
        return kept.groupBy("IdProducto").agg(mean("Precio").alias(name))

    price = mean_price(sales, "avg_price")
    cost = mean_price(purchases, "avg_cost")
    both = price.join(cost, "IdProducto", "inner")
    margin = F.col("avg_price") - F.col("avg_cost")
    return both.select(
        "IdProducto",
        "avg_price",
        "avg_cost",
        margin.alias("margin"),
        (F.lit(100.0) * margin / F.col("avg_price")).alias("margin_pct"),
    )


def branch_profit_month(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    rev = (
        revenue_by_branch_month(sales)
        .where(F.col("IdSucursal").isNotNull())
        .select("IdSucursal", "month", "revenue")
    )
    exp = (
        expenses.where(
            F.col("IdSucursal").isNotNull() & F.col("Fecha").isNotNull() & F.col("Monto").isNotNull()
        )
        .groupBy("IdSucursal", month_of("Fecha").alias("month"))
        .agg(F.sum("Monto").cast(MONEY).alias("expenses"))
    )
    both = rev.join(exp, ["IdSucursal", "month"], "full")
    zero = F.lit(0).cast(MONEY)
    r = F.coalesce(F.col("revenue"), zero)
    e = F.coalesce(F.col("expenses"), zero)
    return both.select(
        "IdSucursal",
        "month",
        r.alias("revenue"),
        e.alias("expenses"),
        (r - e).cast(MONEY).alias("profit"),
    )


def channel_share_year(sales: DataFrame, channels: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    per = s.groupBy(F.year("Fecha").alias("year"), "IdCanal").agg(revenue().alias("revenue"))
    dim = channels.select(F.col("IdCanalVenta").alias("_canal"), "Descripcion")
    named = per.join(dim, per["IdCanal"] == dim["_canal"], "left")
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return named.select(
        "year",
        "IdCanal",
        "Descripcion",
        "revenue",
        (F.col("revenue").cast("double") / year_total.cast("double")).alias("share"),
    )


def employee_sales_rank(sales: DataFrame, top: int = 3) -> DataFrame:
    s = counted_sales(sales).where(
        F.col("IdSucursal").isNotNull() & F.col("IdEmpleado").isNotNull()
    )
    per = s.groupBy("IdSucursal", "IdEmpleado").agg(revenue().alias("revenue"))
    order = Window.partitionBy("IdSucursal").orderBy(F.col("revenue").desc())
    ranked = per.withColumn("rank", F.dense_rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top)


def top_products_per_type(sales: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    units = (
        sales.where(F.col("IdProducto").isNotNull() & F.col("Cantidad").isNotNull())
        .groupBy("IdProducto")
        .agg(F.sum("Cantidad").cast("bigint").alias("units"))
    )
    dim = products.select(F.col("IdProducto").alias("_product"), "Tipo", "Concepto")
    typed = units.join(dim, units["IdProducto"] == dim["_product"], "inner")
    order = Window.partitionBy("Tipo").orderBy(F.col("units").desc())
    ranked = typed.withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.where((F.col("units") > 0) & (F.col("rank") <= top)).select(
        "Tipo", "IdProducto", "Concepto", "units", "rank"
    )


def delivery_delay_by_channel(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("Fecha").isNotNull() & F.col("FechaEntrega").isNotNull())
    delay = F.datediff("FechaEntrega", "Fecha")
    return dated.withColumn("_delay", delay).groupBy("IdCanal").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("_delay").cast("double").alias("avg_delay_days"),
        F.max("_delay").cast("int").alias("max_delay_days"),
        F.count_if(F.col("_delay") < 0).alias("negative_delays"),
    )


def supplier_spend_year(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    p = purchases.where(
        F.col("Fecha").isNotNull() & F.col("Precio").isNotNull() & F.col("Cantidad").isNotNull()
    )
    per = p.groupBy("IdProveedor", F.year("Fecha").alias("year")).agg(
        F.sum(F.col("Precio") * F.col("Cantidad")).cast(MONEY).alias("spend"),
        F.sum("Cantidad").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("purchases"),
    )
    dim = suppliers.select(F.col("IdProveedor").alias("_supplier"), "Nombre")
    named = per.join(dim, per["IdProveedor"] == dim["_supplier"], "left")
    return named.select("IdProveedor", "year", "Nombre", "spend", "units", "purchases")


def expense_vs_estimate(expenses: DataFrame, expense_types: DataFrame) -> DataFrame:
    e = expenses.where(
        F.col("IdTipoGasto").isNotNull() & F.col("Fecha").isNotNull() & F.col("Monto").isNotNull()
    )
    per = e.groupBy("IdTipoGasto", F.year("Fecha").alias("year")).agg(
        F.count(F.lit(1)).alias("expenses"), mean("Monto").alias("avg_monto")
    )
    dim = expense_types.select(
        F.col("IdTipoGasto").alias("_type"), "Descripcion", "MontoAproximado"
    )
    named = per.join(dim, per["IdTipoGasto"] == dim["_type"], "left")
    estimate = F.col("MontoAproximado")
    ratio = F.when(estimate.isNull() | (estimate == 0), F.lit(None)).otherwise(
        F.col("avg_monto") / estimate.cast("double")
    )
    return named.select(
        "IdTipoGasto",
        "year",
        "Descripcion",
        "MontoAproximado",
        "expenses",
        "avg_monto",
        ratio.cast("double").alias("ratio"),
    )


def customer_rfm(sales: DataFrame, reference_date: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    s = counted_sales(sales).where(F.col("IdCliente").isNotNull())
    per = s.groupBy("IdCliente").agg(
        F.max("Fecha").alias("last_purchase"),
        F.count_distinct("IdVenta").alias("frequency"),
        revenue().alias("monetary"),
    )
    return per.select(
        "IdCliente",
        "last_purchase",
        F.datediff(F.lit(reference_date), F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


AGE_BANDS = ((16, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 100))


def age_band(age: Column) -> Column:
    expr = None
    for lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        label = F.lit(f"{lo}-{hi}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("unknown"))


def age_band_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    per_customer = s.groupBy("IdCliente").agg(F.sum("amount").alias("amount"))
    dim = customers.select(F.col("IdCliente").alias("_customer"), "Edad")
    joined = per_customer.join(dim, per_customer["IdCliente"] == dim["_customer"], "left")
    banded = joined.withColumn("age_band", age_band(F.col("Edad")))
    return banded.groupBy("age_band").agg(
        revenue().alias("revenue"), F.count_distinct("IdCliente").alias("customers")
    )


def stock_balance_by_product(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    def monthly(df: DataFrame, name: str) -> DataFrame:
        kept = df.where(
            F.col("IdProducto").isNotNull() & F.col("Fecha").isNotNull() & F.col("Cantidad").isNotNull()
        )
        return kept.groupBy("IdProducto", month_of("Fecha").alias("month")).agg(
            F.sum("Cantidad").cast("bigint").alias(name)
        )

    both = monthly(purchases, "purchased").join(
        monthly(sales, "sold"), ["IdProducto", "month"], "full"
    )
    filled = both.select(
        "IdProducto",
        "month",
        F.coalesce("purchased", F.lit(0).cast("bigint")).alias("purchased"),
        F.coalesce("sold", F.lit(0).cast("bigint")).alias("sold"),
    )
    running = (
        Window.partitionBy("IdProducto")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.withColumn(
        "balance", F.sum(F.col("purchased") - F.col("sold")).over(running).cast("bigint")
    )


def yoy_growth_by_type(sales: DataFrame, products: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    per_product = s.groupBy("IdProducto", F.year("Fecha").alias("year")).agg(
        F.sum("amount").alias("amount")
    )
    dim = products.select(F.col("IdProducto").alias("_product"), "Tipo")
    typed = per_product.join(dim, per_product["IdProducto"] == dim["_product"], "left")
    per = typed.groupBy("Tipo", "year").agg(revenue().alias("revenue"))
    prev = per.select(
        F.col("Tipo").alias("_tipo"),
        (F.col("year") + 1).alias("_year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = per.join(
        prev, per["Tipo"].eqNullSafe(prev["_tipo"]) & (per["year"] == prev["_year"]), "left"
    )
    p = F.col("prev_revenue")
    growth = F.when(p.isNull() | (p == 0), F.lit(None)).otherwise(
        (F.col("revenue") - p).cast("double") / p.cast("double")
    )
    return joined.select("Tipo", "year", "revenue", "prev_revenue", growth.alias("growth"))


def running_revenue_by_branch(sales: DataFrame) -> DataFrame:
    s = counted_sales(sales).where(F.col("IdSucursal").isNotNull())
    per = s.groupBy("IdSucursal", "Fecha").agg(revenue().alias("day_revenue"))
    running = (
        Window.partitionBy("IdSucursal")
        .orderBy("Fecha")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.withColumn("running_revenue", F.sum("day_revenue").over(running).cast(MONEY))


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    s = counted_sales(sales).where(F.col("IdCliente").isNotNull())
    months = s.select("IdCliente", month_of("Fecha").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("IdCliente"))
    flagged = months.withColumn("_first", first)
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("month") == F.col("_first")).alias("new"),
    )


def sales_by_weekday(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    s = counted_sales(sales)
    per_day = s.groupBy("Fecha").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    dim = calendar.select(F.col("Fecha").alias("_day"), "DiaNombre")
    joined = per_day.join(dim, per_day["Fecha"] == dim["_day"], "left")
    return joined.groupBy("DiaNombre").agg(
        revenue().alias("revenue"), F.sum("lines").cast("bigint").alias("sale_lines")
    )


def approx_distinct_customers_month(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct customers per branch and month from mergeable HLL sketches.

    Each group keeps one DataSketches HLL sketch of at most 2^lg_config_k registers (about
    4 KB at the default), merged map-side, so memory per group is fixed whatever the
    group's size.  Small groups stay in the sketch's exact list mode; large ones have a
    relative standard error of about 1.04 / sqrt(2^lg_config_k), 1.6% by default.
    """
    s = counted_sales(sales).where(F.col("IdCliente").isNotNull())
    return s.groupBy("IdSucursal", month_of("Fecha").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("IdCliente", lg_config_k)).cast("double").alias("customers_estimate")
    )


def sales_mart(
    sales: DataFrame,
    calendar: DataFrame,
    channels: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Every sale line with what the dimensions tell about it, in one wide row.

    Row count and sums stay those of the sales: an id or date that is NULL or unknown leaves
    that dimension's columns NULL, and so does an employee id that several people share.
    """
    one_person = employees.groupBy("IdEmpleado").agg(
        F.count("*").alias("_people"), F.first("Apellido").alias("Apellido"), F.first("Nombre").alias("Nombre")
    )
    day = F.date_format("Fecha", "yyyyMMdd").cast("long")
    wide = sales.withColumns({"Importe": F.col("Precio") * F.col("Cantidad"), "_day": day})
    dimensions = [
        (calendar, "IdFecha", "_day", {c: c for c in ("Anio", "Mes", "Trimestre", "DiaNombre")}),
        (channels, "IdCanalVenta", "IdCanal", {"Descripcion": "Canal"}),
        (products, "IdProducto", "IdProducto", {"Concepto": "Concepto", "Tipo": "Tipo"}),
        (customers, "IdCliente", "IdCliente", {"Provincia": "ProvinciaCliente", "Localidad": "LocalidadCliente"}),
        (branches, "IdSucursal", "IdSucursal", {"Sucursal": "Sucursal", "Provincia": "ProvinciaSucursal"}),
        (
            one_person.where("_people = 1"),
            "IdEmpleado",
            "IdEmpleado",
            {"Apellido": "ApellidoEmpleado", "Nombre": "NombreEmpleado"},
        ),
    ]
    told = []
    for rows, key, own, columns in dimensions:
        named = rows.select(F.col(key).alias("_key"), *[F.col(c).alias(new) for c, new in columns.items()])
        wide = wide.join(named, wide[own] == named["_key"], "left").drop("_key")
        told += columns.values()
    return wide.select(*sales.columns, "Importe", *told)
