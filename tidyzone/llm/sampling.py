"""Bounded, class-balanced samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_hash(doc_id: Column) -> Column:
    """Unsigned CRC-32 of an id written as text; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def balanced_sample(
    rows: DataFrame, label: str, per_class: int, max_classes: int, seed: int = 7
) -> DataFrame:
    """About ``per_class`` random rows of each of the ``max_classes`` most frequent labels.

    The result never exceeds ``per_class * max_classes * 2`` rows, so it may be collected
    or broadcast.  Rows whose label is NULL are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    sizes = (
        known.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    )
    fractions = {r[0]: min(1.0, per_class / r[1]) for r in sizes}
    if not fractions:
        return known.limit(0)
    return known.sampleBy(label, fractions, seed).limit(2 * per_class * len(fractions))
