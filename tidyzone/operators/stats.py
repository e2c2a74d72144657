"""Per-segment statistics: quartile outlier bounds, modes, means, repair and imputation.

Design for skewed segments.  One segment (a best-selling product, say) may hold a large
share of all rows.  Every exact statistic here is therefore computed from a *value-count
table* ``(column, segment..., value, n)``: a ``groupBy`` whose partial aggregation combines
the hot segment's rows map-side, so after the shuffle a segment costs one row per distinct
value, not one row per sale.  Running counts for the quartiles come from
:func:`running_counts`, which cuts each segment's values into ranges so even a segment with
very many distinct values is spread over many tasks; the mode and the sums behind the post-repair
means are plain aggregations.  Several columns share the same pass.

Statistics go back to the rows through one null-safe equi-join on the segment (NULL is a
segment of its own).  The statistics side has one row per segment, so adaptive execution
broadcasts it when it is small or splits a skewed partition of the row side.

Quartiles are exact *data values*, never interpolated: Q1 (Q3) is the smallest value with
at least 25% (75%) of the segment's non-NULL values at or below it.  ``exact=False``
switches to Spark's mergeable quantile sketch (``percentile_approx``), whose memory per
segment is bounded whatever the segment's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

SegmentCols = str | Sequence[str]

_COL = "_st_column"
_V = "_st_value"
_N = "_st_n"

#: Ranges that the values of one magnitude are cut into for exact running counts.
SLICES = 1024


def _segments(segment: SegmentCols) -> list[str]:
    return [segment] if isinstance(segment, str) else list(segment)


def _scale(df: DataFrame, column: str) -> int:
    dtype = df.schema[column].dataType
    if isinstance(dtype, DecimalType):
        return dtype.scale
    if isinstance(dtype, IntegralType):
        return 0
    raise TypeError(f"column {column!r} must be integral or decimal, not {dtype.simpleString()}")


def _long_values(
    df: DataFrame, segs: list[str], columns: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Stack the non-NULL values of ``columns`` as ``(column, segment..., value)``, after ``keep``."""
    scale = max(_scale(df, c) for c in columns)
    value_type = f"decimal(28,{scale})"
    pairs = F.array(
        *[F.struct(F.lit(c).alias(_COL), F.col(c).cast(value_type).alias(_V)) for c in columns]
    )
    stacked = df.select(*keep, *segs, F.inline(pairs))
    return stacked.where(F.col(_V).isNotNull())


def _bounds(q1: Column, q3: Column, k: float, floor: float | None) -> tuple[Column, Column]:
    kk = F.lit(Decimal(str(k)))
    lower = q1 - kk * (q3 - q1)
    if floor is not None:
        lower = F.greatest(lower, F.lit(Decimal(str(floor))))
    return lower, q3 + kk * (q3 - q1)


def value_ranges(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Adds ``_slice``, the number of a range of values within each key group, in value order.

    Values are first told apart by sign and power of two, and those of one magnitude are cut
    into ``SLICES`` ranges of equal width between the smallest and the largest that occur.  So a
    few extreme values don't push all others into one range.  The ranges follow from the data
    only, so repeated or retried stages always agree.
    """
    number = F.col(value).cast("double")
    power = F.floor(F.log2(F.abs(number))) + 2000
    band = F.when(number > 0, power).when(number < 0, -power).otherwise(0)
    banded = counts.withColumn("_band", band)
    ends = banded.groupBy("_band", *keys).agg(
        F.min(number).alias("_low"), F.max(number).alias("_high")
    )
    renamed = {k: f"_e_{i}" for i, k in enumerate(["_band", *keys])}
    ends = ends.withColumnsRenamed(renamed)
    same = reduce(and_, (banded[k].eqNullSafe(ends[r]) for k, r in renamed.items()))
    place = (number - F.col("_low")) / (F.col("_high") - F.col("_low"))
    inside = F.when(F.col("_high") > F.col("_low"), F.floor(place * (SLICES - 1))).otherwise(0)
    ranged = banded.join(ends, same).withColumn("_slice", F.col("_band") * SLICES + inside)
    return ranged.drop("_band", "_low", "_high", *renamed.values())


def running_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """Adds ``_cum`` (count of values at or below this one in its key group) and ``_tot``
    (the group's count) to a value-count table, without gathering a group in one task.

    Each group's values are cut into ranges.  A small window over the ranges' totals gives
    every range its offset, and the running count inside a range is that offset plus a window
    over the range alone.
    """
    renamed = [F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)]
    sliced = value_ranges(counts, keys, value)
    totals = sliced.groupBy("_slice", *keys).agg(F.sum(count).alias("_slice_n"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *renamed,
        F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_n").over(group).alias("_tot"),
    )
    same_slice = sliced["_slice"] == offsets["_o_slice"]
    same_group = reduce(and_, (sliced[k].eqNullSafe(offsets[f"_o_{i}"]) for i, k in enumerate(keys)))
    placed = sliced.join(offsets, same_slice & same_group)
    inside = Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return placed.withColumn("_cum", F.col("_offset") + F.sum(count).over(inside)).drop(
        "_slice", "_o_slice", "_offset", *[f"_o_{i}" for i in range(len(keys))]
    )


def column_statistics(
    df: DataFrame,
    segment: SegmentCols,
    columns: Sequence[str],
    k: float = 1.5,
    floor: float | None = 0.0,
    zero_is_missing: bool = True,
    repaired: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact statistics of numeric ``columns`` per segment, in long format.

    One row per (column, segment) with at least one non-NULL value:

    * ``n`` values, ``q1``, ``q3``, ``lower``, ``upper`` (``lower`` floored when ``floor``
      is given), ``outliers`` (values strictly outside the bounds);
    * ``mode``: most frequent value, the smallest on ties;
    * ``kept_total`` / ``kept_count``: sum and count of the values - after outliers are
      replaced by the mode for the columns in ``repaired`` (default: all) - without zeros
      when ``zero_is_missing``; the inputs of the mean used for imputation.

    With ``weight``, each row counts as often as that column says.

    The column name is in ``column``; values are ``decimal(28, s)`` for the widest scale.
    """
    segs = _segments(segment)
    if weight is None:
        values, times = _long_values(df, segs, columns), F.count(F.lit(1))
    else:
        values, times = _long_values(df, segs, columns, [F.col(weight).alias(_N)]), F.sum(_N)
    counts = values.groupBy(_COL, *segs, _V).agg(times.alias(_N))
    ranked = running_counts(counts, [_COL, *segs], _V, _N)
    per_group = ranked.groupBy(_COL, *segs).agg(
        F.min(F.when(F.col("_cum") * 4 >= F.col("_tot"), F.col(_V))).alias("q1"),
        F.min(F.when(F.col("_cum") * 4 >= F.col("_tot") * 3, F.col(_V))).alias("q3"),
        F.min_by(F.col(_V), F.struct(-F.col(_N), F.col(_V))).alias("mode"),
    )
    cond = None
    renamed = per_group.select(
        *[F.col(c).alias(f"_g_{i}") for i, c in enumerate([_COL, *segs])], "q1", "q3", "mode"
    )
    for i, c in enumerate([_COL, *segs]):
        term = counts[c].eqNullSafe(renamed[f"_g_{i}"])
        cond = term if cond is None else cond & term
    ranked = counts.join(renamed, cond, "inner").drop(*[f"_g_{i}" for i in range(len(segs) + 1)])
    lower, upper = _bounds(F.col("q1"), F.col("q3"), k, floor)
    flagged = ranked.withColumns({"lower": lower, "upper": upper}).withColumn(
        "_out", (F.col(_V) < F.col("lower")) | (F.col(_V) > F.col("upper"))
    )
    swap = F.col("_out")
    if repaired is not None:
        swap = swap & F.col(_COL).isin(list(repaired))
    repaired_value = F.when(swap, F.col("mode")).otherwise(F.col(_V))
    kept = repaired_value != 0 if zero_is_missing else F.lit(True)
    return flagged.groupBy(F.col(_COL).alias("column"), *segs).agg(
        F.sum(_N).alias("n"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.first("mode").alias("mode"),
        F.sum(F.when(F.col("_out"), F.col(_N)).otherwise(F.lit(0))).alias("outliers"),
        F.sum(F.when(kept, repaired_value * F.col(_N))).alias("kept_total"),
        F.sum(F.when(kept, F.col(_N))).alias("kept_count"),
    )


def half_up_mean(total: Column, count: Column, scale: int) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` must be an exact sum of values with at most ``scale`` decimal places.  The
    rounding uses integer quotient and remainder, so it stays exact for any segment size,
    where dividing first would round twice.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    remainder = units % count
    quotient = ((units - remainder) / count).cast("decimal(38,0)")
    step = F.when(F.abs(remainder) * 2 >= count, F.signum(units).cast("int")).otherwise(0)
    rounded = quotient + step
    if scale == 0:
        return rounded
    return rounded / F.lit(10**scale)


def join_segment_stats(df: DataFrame, stats: DataFrame, segment: SegmentCols) -> DataFrame:
    """Left-join per-segment statistics to rows, NULL matching NULL, row columns first."""
    segs = _segments(segment)
    renamed = stats.select(
        *[F.col(s).alias(f"_seg_{i}") for i, s in enumerate(segs)],
        *[c for c in stats.columns if c not in segs],
    )
    cond = None
    for i, s in enumerate(segs):
        c = df[s].eqNullSafe(renamed[f"_seg_{i}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_seg_{i}" for i in range(len(segs))])


def iqr_bounds(
    df: DataFrame,
    segment: SegmentCols,
    value: str,
    k: float = 1.5,
    floor: float | None = 0.0,
    exact: bool = True,
    accuracy: int = 10000,
    value_type: str | None = None,
    bound_type: str = "decimal(20,3)",
) -> DataFrame:
    """Per segment with values: ``n, q1, q3, iqr, lower, upper`` of a numeric column.

    ``lower = max(floor, q1 - k*iqr)`` (no floor when ``floor`` is None) and
    ``upper = q3 + k*iqr``.  ``exact=False`` uses a quantile sketch whose rank error is at
    most ``n / accuracy``.
    """
    segs = _segments(segment)
    value_type = value_type or df.schema[value].dataType.simpleString()
    if exact:
        stats = column_statistics(df, segs, [value], k, floor).drop("column")
    else:
        stats = (
            df.select(*segs, value)
            .where(F.col(value).isNotNull())
            .groupBy(*segs)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.percentile_approx(value, [0.25, 0.75], accuracy).alias("_pq"),
            )
            .withColumns({"q1": F.col("_pq")[0], "q3": F.col("_pq")[1]})
        )
        lower, upper = _bounds(F.col("q1"), F.col("q3"), k, floor)
        stats = stats.withColumns({"lower": lower, "upper": upper})
    return stats.select(
        *segs,
        F.col("n").cast("bigint").alias("n"),
        F.col("q1").cast(value_type).alias("q1"),
        F.col("q3").cast(value_type).alias("q3"),
        (F.col("q3") - F.col("q1")).cast(value_type).alias("iqr"),
        F.col("lower").cast(bound_type).alias("lower"),
        F.col("upper").cast(bound_type).alias("upper"),
    )


def outlier_rows(
    df: DataFrame,
    segment: SegmentCols,
    value: str,
    keep: Sequence[str] = (),
    k: float = 1.5,
    floor: float | None = 0.0,
    exact: bool = True,
) -> DataFrame:
    """Rows whose value lies strictly outside their segment's bounds.

    Output: ``keep`` columns, the segment columns, ``value``, ``lower``, ``upper``.
    """
    segs = _segments(segment)
    bounds = iqr_bounds(df, segs, value, k, floor, exact).select(*segs, "lower", "upper")
    front = [*keep, *[s for s in segs if s not in keep]]
    rows = df.select(*front, value).where(F.col(value).isNotNull())
    joined = join_segment_stats(rows, bounds, segs)
    outside = (F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper"))
    return joined.where(outside).select(*front, F.col(value).alias("value"), "lower", "upper")


def outlier_counts(rows: DataFrame, segment: str) -> DataFrame:
    """From outlier rows: a ``segment`` row per segment with outliers, plus one ``total`` row.

    The total row is present, with 0, even when there are no outliers.
    """
    per_segment = rows.groupBy(segment).agg(F.count(F.lit(1)).alias("outliers")).select(
        F.lit("segment").alias("scope"), F.col(segment), "outliers"
    )
    total = rows.agg(F.count(F.lit(1)).alias("outliers")).select(
        F.lit("total").alias("scope"),
        F.lit(None).cast(rows.schema[segment].dataType).alias(segment),
        "outliers",
    )
    return per_segment.unionByName(total)


def flag_outliers(
    df: DataFrame, segment: SegmentCols, value: str, k: float = 1.5, floor: float | None = None
) -> DataFrame:
    """Adds ``is_outlier``: value strictly outside its segment's bounds; false for NULL."""
    segs = _segments(segment)
    bounds = column_statistics(df, segs, [value], k, floor).select(
        *segs, F.col("lower").alias("_lower"), F.col("upper").alias("_upper")
    )
    joined = join_segment_stats(df, bounds, segs)
    outside = (F.col(value) < F.col("_lower")) | (F.col(value) > F.col("_upper"))
    return joined.withColumn("is_outlier", F.coalesce(outside, F.lit(False))).select(
        *df.columns, "is_outlier"
    )


def segment_mode(df: DataFrame, segment: SegmentCols, value: str) -> DataFrame:
    """Most frequent non-NULL value per segment, the smallest on ties.

    Every segment present in ``df`` appears; ``mode_value`` is NULL when it has no value.
    Both aggregations combine map-side, so a hot segment is never gathered in one task.
    """
    segs = _segments(segment)
    counts = df.groupBy(*segs, value).agg(F.count(F.lit(1)).alias(_N))
    order = F.struct(F.col(value).isNull(), -F.col(_N), F.col(value))
    return counts.groupBy(*segs).agg(F.min_by(F.col(value), order).alias("mode_value"))


def _kept_sums(
    df: DataFrame, segs: list[str], columns: Sequence[str], zero_is_missing: bool
) -> DataFrame:
    """``column_statistics`` for means alone: one pass of sums, all other statistics NULL."""
    kept = F.col(_V) != 0 if zero_is_missing else F.lit(True)
    absent = F.lit(None).cast("decimal(28,6)")
    return (
        _long_values(df, segs, columns)
        .groupBy(F.col(_COL).alias("column"), *segs)
        .agg(
            F.sum(F.when(kept, F.col(_V))).alias("kept_total"),
            F.sum(F.when(kept, F.lit(1))).alias("kept_count"),
        )
        .withColumns({"lower": absent, "upper": absent, "mode": absent})
    )


def repair_and_impute(
    df: DataFrame,
    segment: SegmentCols,
    repair: Sequence[str] = (),
    impute: Sequence[str] = (),
    k: float = 1.5,
    floor: float | None = None,
    zero_is_missing: bool = True,
    few_segments: bool = False,
) -> DataFrame:
    """Replace outliers with the segment mode, then fill missing values with the segment mean.

    * Repair (each column in ``repair``): a value strictly outside its segment's
      ``[q1 - k*iqr, q3 + k*iqr]`` (optionally floored) becomes the segment's most
      frequent value, the smallest on ties.  NULLs stay NULL.
    * Imputation (each column in ``impute``, after repair): NULL, and 0 when
      ``zero_is_missing``, becomes the exact mean of the segment's other repaired values,
      rounded half-up to the column's scale (0 for integers); NULL when there is none.

    Row count and column order never change.  All statistics for all columns come from
    one value-count pass, and reach the rows through one join.  With ``few_segments``, every
    executor gets all segments' statistics, so the rows needn't be moved for that join.
    """
    segs = _segments(segment)
    columns = list(dict.fromkeys([*repair, *impute]))
    if not columns:
        return df
    if repair:
        stats = column_statistics(df, segs, columns, k, floor, zero_is_missing, repaired=repair)
    else:
        stats = _kept_sums(df, segs, columns, zero_is_missing)
    wide_aggs = []
    for c in columns:
        mine = F.col("column") == F.lit(c)
        dtype = df.schema[c].dataType.simpleString()
        mean = half_up_mean(F.col("kept_total"), F.col("kept_count"), _scale(df, c))
        for name, expr in (
            ("lower", F.col("lower")),
            ("upper", F.col("upper")),
            ("mode", F.col("mode").cast(dtype)),
            ("mean", mean.cast(dtype)),
        ):
            wide_aggs.append(F.max(F.when(mine, expr)).alias(f"_{c}_{name}"))
    wide = stats.groupBy(*segs).agg(*wide_aggs)
    joined = join_segment_stats(df, F.broadcast(wide) if few_segments else wide, segs)
    new_values = {}
    for c in columns:
        v = F.col(c)
        if c in repair:
            outside = (v < F.col(f"_{c}_lower")) | (v > F.col(f"_{c}_upper"))
            v = F.when(outside, F.col(f"_{c}_mode")).otherwise(v)
        if c in impute:
            missing = (v.isNull() | (v == 0)) if zero_is_missing else v.isNull()
            v = F.when(missing, F.col(f"_{c}_mean")).otherwise(v)
        new_values[c] = v.cast(df.schema[c].dataType)
    return joined.withColumns(new_values).select(*df.columns)


def replace_outliers(
    df: DataFrame, segment: SegmentCols, value: str, k: float = 1.5, floor: float | None = None
) -> DataFrame:
    """Outlying values become the segment mode; every row kept, columns unchanged."""
    return repair_and_impute(df, segment, repair=[value], k=k, floor=floor)


def impute_mean(
    df: DataFrame, segment: SegmentCols, value: str, zero_is_missing: bool = True
) -> DataFrame:
    """NULL (and 0) values become the segment mean of the others, rounded half-up to the
    column's scale; every row kept, columns unchanged."""
    return repair_and_impute(df, segment, impute=[value], zero_is_missing=zero_is_missing)
