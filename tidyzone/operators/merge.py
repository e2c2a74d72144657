"""Upserts of a batch of rows into a table by key.

A key that appears in the batch with two or more different rows is a conflict: none of
its rows is applied, and all of them go to the rejects.  Every other batch row replaces
all target rows with its key, or is inserted.  Target rows whose key is not in the batch
stay.  Exact repeats within the batch count once, so merging the same batch twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_batch(batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(applicable, rejects)``: distinct batch rows with an unambiguous key, and all rows
    of conflicting keys."""
    distinct = batch.dropDuplicates()
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    conflicts = per_key.where(F.col("_versions") > 1).select(key)
    applicable = distinct.join(conflicts, key, "left_anti")
    rejects = batch.join(conflicts, key, "left_semi")
    return applicable, rejects


def merge_by_key(target: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(merged, rejects)``; the merged table keeps the target's column order."""
    applicable, rejects = split_batch(batch, key)
    kept = target.join(applicable.select(key).distinct(), key, "left_anti")
    merged = kept.select(*target.columns).unionByName(applicable.select(*target.columns))
    return merged, rejects
