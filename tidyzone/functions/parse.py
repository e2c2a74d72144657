"""Safe parsing of raw lake text into typed columns.

All parsers return NULL for text they cannot read and never raise, also under ANSI mode.
They only use built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_to_dot(c: ColumnOrName) -> Column:
    """Every comma becomes a dot; the result is still text (``1.234,5`` gives ``1.234.5``)."""
    return F.translate(_col(c), ",", ".")


def number_text(c: ColumnOrName, decimal_comma: bool = True) -> Column:
    """Surrounding spaces removed and, by default, decimal commas turned into dots."""
    text = F.trim(_col(c))
    return F.translate(text, ",", ".") if decimal_comma else text


def parse_decimal(
    c: ColumnOrName, precision: int = 18, scale: int = 2, decimal_comma: bool = True
) -> Column:
    """Text to ``decimal(precision, scale)``; unparseable or out-of-range text gives NULL."""
    return number_text(c, decimal_comma).try_cast(f"decimal({precision},{scale})")


def parse_int(c: ColumnOrName, decimal_comma: bool = True) -> Column:
    """Text read as a decimal and truncated toward zero to int: ``2.7`` -> 2, ``-2.7`` -> -2."""
    as_decimal = number_text(c, decimal_comma).try_cast("decimal(38,18)")
    return as_decimal.try_cast("int")


def parse_double(c: ColumnOrName, decimal_comma: bool = True) -> Column:
    """Text to double, e.g. coordinates written ``-61,1557290``."""
    return number_text(c, decimal_comma).try_cast("double")


def parse_iso_date(c: ColumnOrName) -> Column:
    """Only real calendar dates written ``yyyy-MM-dd`` (surrounding spaces ignored); else NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")


def blank_to_null(c: ColumnOrName) -> Column:
    """A value of exactly one space becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(" "))


def reads_as_nan(c: ColumnOrName) -> Column:
    """True for text or floating values that read as the number NaN."""
    return F.isnan(_col(c).try_cast("double"))


def parse_as(c: ColumnOrName, kind: str) -> Column:
    """Parse raw text by a type name used in table specs.

    ``date`` (ISO dates only), ``int`` (decimal truncated), ``bigint``, ``decimal`` (18,2),
    ``double`` and ``string`` (unchanged).
    """
    if kind == "date":
        return parse_iso_date(c)
    if kind == "int":
        return parse_int(c)
    if kind == "bigint":
        return number_text(c).try_cast("decimal(38,18)").try_cast("bigint")
    if kind == "decimal":
        return parse_decimal(c)
    if kind == "double":
        return parse_double(c)
    if kind == "string":
        return _col(c)
    raise ValueError(f"unknown column kind {kind!r}")
