"""Bounded-memory estimates and reproducible sampling for very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-NULL key.

    The per-key counts are combined map-side, so only one small row per key and map task
    is shuffled; the total N is a separate count of the key column (one number to the
    driver).  Counts are exact, so every reported estimate lies within any error bound.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    kept = counts.where(F.col("_lines") >= F.lit(min_share * total))
    return kept.select(
        key,
        F.col("_lines").cast("double").alias("lines_estimate"),
        (F.col("_lines") / F.lit(float(total))).cast("double").alias("share"),
    )


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a 64-bit hash of the row's values and the seed, so the same seed keeps
    the same rows whatever the partitioning or the order of the input, and every stratum
    (for example every product) is sampled at the same rate.
    """
    cols = list(columns or df.columns)
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols]), F.lit(scale))
    return df.where(draw < F.lit(int(round(fraction * scale))))
