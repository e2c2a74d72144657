"""Table cleaning operators.

Each operator is ``DataFrame -> DataFrame`` and fits ``df.transform``.  None of them mutates
shared state or prints.  Text rules are literal: only a value of exactly one space is
blank, aliases match exactly (case, accents, Unicode form and padding), and commas become
dots without any other reinterpretation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyzone.functions.parse import blank_to_null as _blank
from tidyzone.functions.parse import comma_to_dot, parse_as


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from every column name; inner spaces stay.

    Raises ``ValueError`` naming the columns when two names collide after trimming.
    """
    stripped = [c.strip(" ") for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, stripped):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both become {new!r} after trimming"
            )
        seen[new] = original
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once; NULL equals NULL, text compared exactly.

    One shuffle hashed on all columns, with map-side pre-deduplication, so a hot value in
    any single column does not concentrate rows.
    """
    return df.dropDuplicates()


def empty_columns(df: DataFrame, candidates: Sequence[str] | None = None) -> list[str]:
    """Names of the columns (among ``candidates``) with no non-NULL value.

    One aggregate over the table, returning one row of counts to the driver.  A table with
    no rows reports no empty columns, so it keeps its columns.
    """
    names = list(candidates) if candidates is not None else list(df.columns)
    if not names:
        return []
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(names)],
    ).first()
    if row is None or row["_rows"] == 0:
        return []
    return [c for i, c in enumerate(names) if row[f"_c{i}"] == 0]


def drop_empty_columns(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns holding no non-NULL value (a single space counts as a value).

    ``protect`` names columns never dropped.  Tables without rows keep all columns.
    """
    candidates = [c for c in df.columns if c not in set(protect)]
    drop = empty_columns(df, candidates)
    return df.drop(*drop) if drop else df


def rename_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ordered ``(old, new)`` renames; pairs whose old name is absent are ignored."""
    out = df
    for old, new in pairs:
        if old in out.columns and old != new:
            out = out.withColumnRenamed(old, new)
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """In text columns, a value of exactly one space becomes NULL; nothing is trimmed."""
    targets = [c for c in (columns or string_columns(df)) if c in string_columns(df)]
    if not targets:
        return df
    return df.withColumns({c: _blank(F.col(f"`{c}`")) for c in targets})


def decimal_comma(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every comma becomes a dot in the given text columns; they stay text."""
    return df.withColumns({c: comma_to_dot(F.col(f"`{c}`")) for c in columns})


def canonicalize_values(
    df: DataFrame, column: str, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace listed exact spellings by their canonical value; others pass unchanged.

    ``aliases`` maps each canonical value to its spellings.  A spelling listed under two
    canonical values takes the first.  The rule is one ``CASE`` expression evaluated in
    the scan's stage.
    """
    src = F.col(f"`{column}`")
    expr = None
    seen: set[str] = set()
    for canonical, spellings in aliases.items():
        wanted = [s for s in spellings if s not in seen]
        seen.update(wanted)
        if not wanted:
            continue
        cond = src.isin(wanted)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(src))


def trim_upper(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove surrounding spaces and upper-case the given text columns."""
    return df.withColumns({c: F.upper(F.trim(F.col(f"`{c}`"))) for c in columns})


def cast_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse text columns to typed ones in one projection; bad values become NULL.

    ``types`` maps column names to ``date``, ``int``, ``bigint``, ``decimal``, ``double`` or
    ``string`` (see :func:`tidyzone.functions.parse.parse_as`).  Columns that are not text
    are cast with ``try_cast`` instead of parsed.  Unknown names are ignored.
    """
    text = set(string_columns(df))
    exprs = {}
    for c, kind in types.items():
        if c not in df.columns:
            continue
        col = F.col(f"`{c}`")
        if c in text:
            exprs[c] = parse_as(col, kind)
        elif kind == "decimal":
            exprs[c] = col.try_cast("decimal(18,2)")
        elif kind != "string":
            exprs[c] = col.try_cast(kind)
    return df.withColumns(exprs) if exprs else df
