"""First-in, first-out costing: which purchased unit each sold unit was.

Units are numbered by running totals, so the k-th unit sold is the k-th unit bought.  What the
first k purchased units cost rises with k, and a month's cost is the difference between two
points of that curve.  Only the points at month ends are worked out: a running total over a
product's days finds the day that holds the point, and that day's purchases give the rest.  So
no window or join ever sees all purchases of a busy product together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyzone.operators.sales import MONEY, month_of, revenue

PRODUCT = "IdProducto"


def _counted(rows: DataFrame) -> DataFrame:
    known = F.col(PRODUCT).isNotNull() & F.col("Fecha").isNotNull() & F.col("Precio").isNotNull()
    return rows.where(known & (F.col("Cantidad") > 0)).withColumn("units", F.col("Cantidad").cast("long"))


def _before(total: str, order: str) -> F.Column:
    """Running total of a product's earlier rows."""
    earlier = Window.partitionBy(PRODUCT).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(earlier), F.lit(0))


def cost_of_first_units(purchases: DataFrame, points: DataFrame) -> DataFrame:
    """``IdProducto, point, cost``: what each product's first ``point`` purchased units cost.

    Units are numbered by date, then by purchase id.  ``points`` beyond the last purchased unit
    cost what all of them do; products without purchases are left out.
    """
    bought = _counted(purchases).withColumn("spent", (F.col("Precio") * F.col("units")).cast(MONEY))
    days = bought.groupBy(PRODUCT, "Fecha").agg(F.sum("units").alias("units"), F.sum("spent").alias("spent"))
    days = days.select(
        PRODUCT,
        "Fecha",
        _before("units", "Fecha").cast("long").alias("day_start"),
        _before("spent", "Fecha").cast(MONEY).alias("day_spent"),
    )
    # Each point falls on the last day that starts at or before it.
    marks = days.select(PRODUCT, F.col("day_start").alias("at"), F.lit(0).alias("is_point"), F.struct("*").alias("day"))
    asked = points.select(PRODUCT, F.col("point").alias("at"), F.lit(1).alias("is_point")).distinct()
    along = Window.partitionBy(PRODUCT).orderBy("at", "is_point")
    placed = marks.unionByName(asked, allowMissingColumns=True).withColumn(
        "day", F.last("day", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0))
    )
    placed = placed.where((F.col("is_point") == 1) & F.col("day").isNotNull()).select(
        PRODUCT, F.col("at").alias("point"), "day.Fecha", "day.day_start", "day.day_spent"
    )
    within = Window.partitionBy(PRODUCT, "Fecha").orderBy("IdCompra", "Precio", "units")
    upto = F.sum("units").over(within.rowsBetween(Window.unboundedPreceding, 0))
    lots = bought.select(PRODUCT, "Fecha", "Precio", "units", (upto - F.col("units")).alias("lot_start"))
    taken = F.least(F.greatest(F.col("point") - F.col("day_start") - F.col("lot_start"), F.lit(0)), F.col("units"))
    return (
        placed.join(lots, [PRODUCT, "Fecha"])
        .groupBy(PRODUCT, "point")
        .agg((F.first("day_spent") + F.sum((F.col("Precio") * taken).cast(MONEY))).cast(MONEY).alias("cost"))
    )


def fifo_profit_month(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Monthly gross profit per product, units leaving stock in the order they were bought.

    The k-th unit sold costs what the k-th unit purchased did, even if that was bought later;
    there is no stock before the first purchase.  Sold units beyond the last purchased one have
    no cost; a month with any has no profit.  Rows without product, date or price, or with a
    quantity that isn't above 0, don't count.
    """
    sold = _counted(sales).withColumn("amount", F.col("Precio") * F.col("units"))
    months = sold.groupBy(PRODUCT, month_of("Fecha").alias("month")).agg(
        F.sum("units").cast("long").alias("units"), revenue().alias("revenue")
    )
    stock = _counted(purchases).groupBy(PRODUCT).agg(F.sum("units").alias("stock"))
    months = months.withColumn("start", _before("units", "month").cast("long")).join(stock, PRODUCT, "left")
    held = F.coalesce("stock", F.lit(0))
    months = months.withColumns(
        {"first": F.least("start", held), "last": F.least(F.col("start") + F.col("units"), held)}
    )
    points = months.select(PRODUCT, F.explode(F.array("first", "last")).alias("point"))
    costs = cost_of_first_units(purchases, points)
    found = months
    for end in ("first", "last"):
        named = costs.select(PRODUCT, F.col("point").alias(end), F.col("cost").alias(f"cost_{end}"))
        found = found.join(named, [PRODUCT, end], "left")
    zero = F.lit(0).cast(MONEY)
    cost = (F.coalesce("cost_last", zero) - F.coalesce("cost_first", zero)).cast(MONEY)
    uncosted = F.col("units") - (F.col("last") - F.col("first"))
    return found.select(
        PRODUCT,
        "month",
        "units",
        "revenue",
        cost.alias("cost"),
        uncosted.cast("long").alias("uncosted_units"),
        F.when(uncosted == 0, F.col("revenue") - cost).cast(MONEY).alias("profit"),
    )
