"""Products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(
    purchases: DataFrame, customer: str, product: str, min_percent: int = 1
) -> DataFrame:
    """``product_a, product_b, customers, lift``: pairs that many customers bought both of.

    A pair counts if at least ``min_percent`` percent of all customers bought both products, at
    any time.  Each product of such a pair has at least as many buyers, so all others are left
    out before pairs are formed; counts stay exact.  What remains per customer is at most one
    entry per frequent product, and there are at most ``100 / min_percent`` times as many of
    these as an average customer buys, so no customer makes a large group.

    ``lift`` is how many times more often the two are bought together than by chance.  Rows
    without customer or product don't count; repeated rows and quantities change nothing.
    """
    bought = purchases.select(F.col(customer).alias("c"), F.col(product).alias("p")).dropna().distinct()
    total = bought.agg(F.count_distinct("c")).first()[0]
    enough = F.lit(total * min_percent)
    frequent = bought.groupBy("p").agg(F.count("*").alias("buyers")).where(F.col("buyers") * 100 >= enough)
    baskets = bought.join(frequent.select("p"), "p").groupBy("c").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    firsts = baskets.select("ps", F.posexplode("ps").alias("at", "product_a"))
    rest = F.slice("ps", F.col("at") + 2, F.size("ps"))
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers"))
    a = frequent.select(F.col("p").alias("product_a"), F.col("buyers").alias("buyers_a"))
    b = frequent.select(F.col("p").alias("product_b"), F.col("buyers").alias("buyers_b"))
    known = counted.join(a, "product_a").join(b, "product_b").where(F.col("customers") * 100 >= enough)
    lift = F.col("customers").cast("double") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return known.select("product_a", "product_b", "customers", lift.alias("lift"))
