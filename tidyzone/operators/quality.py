"""Data-quality operators: spelling reviews, name matching, foreign-key checks, quarantine.

Fact-to-dimension checks pre-aggregate the fact side to one row per distinct key before
joining, so the join sees distinct keys (with their row counts), not every fact row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.functions.parse import number_text


def canonical_expr(src: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """The canonical value of a spelling under alias lists; unlisted spellings map to
    themselves and NULL to NULL."""
    expr = None
    for canonical, spellings in aliases.items():
        cond = src.isin(list(spellings))
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return src if expr is None else expr.otherwise(src)


def spelling_report(
    columns: Mapping[str, DataFrame], column: str, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per table and distinct raw spelling (NULL included): its canonical value and rows."""
    frames = []
    for table, df in columns.items():
        frames.append(
            df.groupBy(F.col(column).alias("spelling"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                "spelling",
                canonical_expr(F.col("spelling"), aliases).alias("canonical"),
                "rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def squash(c: Column) -> Column:
    """Lower case with every space removed: the key for loose name matching."""
    return F.lower(F.regexp_replace(c, " ", ""))


def match_names(
    texts: DataFrame, text_col: str, dim: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Link free-text names to dimension ids by :func:`squash` equality.

    One row per distinct text (NULL included) with the matched id (NULL when zero or
    several dimension rows match), whether the text equals the matched name exactly, and
    how many rows carry the text.
    """
    counted = texts.groupBy(F.col(text_col).alias("branch_text")).agg(
        F.count(F.lit(1)).alias("employees")
    )
    keys = dim.where(F.col(name_col).isNotNull()).groupBy(squash(F.col(name_col)).alias("_key")).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.min(id_col).alias("_id"),
        F.min(name_col).alias("_name"),
    )
    unique = keys.where(F.col("_matches") == 1)
    joined = counted.join(
        unique, squash(counted["branch_text"]) == unique["_key"], "left"
    )
    return joined.select(
        "branch_text",
        F.col("_id").alias(id_col),
        F.coalesce(F.col("branch_text") == F.col("_name"), F.lit(False)).alias("exact_match"),
        "employees",
    )


def reference_check(
    fact: DataFrame,
    fact_table: str,
    fact_col: str,
    dim: DataFrame,
    dim_col: str,
) -> DataFrame:
    """Rows with a NULL key, rows whose key has no match, and distinct unmatched keys."""
    keys = fact.groupBy(F.col(fact_col).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    dim_keys = dim.select(F.col(dim_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    matched = keys.join(dim_keys, keys["_k"] == dim_keys["_d"], "left")
    orphan = F.col("_k").isNotNull() & F.col("_d").isNull()
    return matched.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(fact_col).alias("fact_column"),
        "null_rows",
        "orphan_rows",
        "orphan_values",
    )


def is_iso_date(c: Column) -> Column:
    """True when the text is a real calendar date written exactly ``yyyy-MM-dd``."""
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def reads_as_number(c: Column) -> Column:
    """True when the text, trimmed and with commas as dots, parses as a decimal."""
    return number_text(c).try_cast("decimal(38,10)").isNotNull()


def sale_rule_violation(df: DataFrame, known_products: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a raw sale line breaks, NULL when it breaks none.

    Rules in order: ``fecha`` (NULL or not a real ``yyyy-MM-dd`` date), ``precio`` (NULL
    or not a number), ``cantidad`` (NULL, not a number or not above 0), ``producto``
    (NULL or not in the product list).
    """
    products = known_products.select(F.col("ID_PRODUCTO").alias("_p")).where(
        F.col("_p").isNotNull()
    ).distinct()
    joined = df.join(products, df["IdProducto"] == products["_p"], "left")
    qty = number_text(F.col("Cantidad")).try_cast("decimal(38,10)")
    reason = (
        F.when(F.col("Fecha").isNull() | ~is_iso_date(F.col("Fecha")), F.lit("fecha"))
        .when(F.col("Precio").isNull() | ~reads_as_number(F.col("Precio")), F.lit("precio"))
        .when(qty.isNull() | (qty <= 0), F.lit("cantidad"))
        .when(F.col("_p").isNull(), F.lit("producto"))
    )
    return joined.withColumn("reason", reason).drop("_p")
