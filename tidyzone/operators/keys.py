"""Columns that identify rows, and columns that refer to them, found from values alone."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyzone.operators.profile import value_counts
from tidyzone.session import ensure_checkpoint_dir, fresh_folder

#: Distinct rows that one task compares; more are dealt out by columns that the tested sets share.
TASK_ROWS = 250_000
#: A column whose most frequent value fills a larger part of the rows doesn't deal them out alone.
LARGEST_SHARE = 0.02

Columns = frozenset[int]


def smallest(sets: Iterable[Columns]) -> set[Columns]:
    """The sets that contain no other one."""
    kept: list[Columns] = []
    for s in sorted(set(sets), key=len):
        if not any(k <= s for k in kept):
            kept.append(s)
    return set(kept)


def grow_beyond(sets: Iterable[Columns], agreeing: Columns, width: int) -> set[Columns]:
    """The smallest sets that contain one of ``sets`` but don't lie within ``agreeing``."""
    sets = set(sets)
    inside = {s for s in sets if s <= agreeing}
    if not inside:
        return sets
    others = sets - inside
    grown = smallest(s | {c} for s in inside for c in range(width) if c not in agreeing)
    return others | {s for s in grown if not any(o <= s for o in others)}


def agreements(values: np.ndarray, columns: Columns) -> set[Columns]:
    """In which columns rows agree that are equal in ``columns``; empty if no two rows are."""
    factors = np.random.default_rng(1).integers(1, 2**63, values.shape[1], dtype=np.int64) | 1
    chosen = sorted(columns)
    keys = sum((values[:, c] * factors[c] for c in chosen), np.zeros(len(values), np.int64))
    order = np.argsort(keys)
    at = np.flatnonzero(np.diff(keys[order]) == 0)
    same = values[order[at]] == values[order[at + 1]]
    same = same[same[:, chosen].all(axis=1)]
    _, first = np.unique(same @ factors, return_index=True)
    return {frozenset(np.flatnonzero(s).tolist()) for s in same[first]}


def disprove(values: np.ndarray, sets: Iterable[Columns], known: Iterable[Columns]) -> set[Columns]:
    """Agreements of distinct rows that together disprove every set of columns which contains one
    of ``sets`` and doesn't tell these rows apart.  Sets in ``known`` are keys already."""
    sets, told, found = set(sets), set(known), set()
    while left := sets - told:
        tested = min(left, key=lambda s: (len(s), sorted(s)))
        agreeing = agreements(values, tested)
        if not agreeing:
            told.add(tested)
        for a in sorted(agreeing, key=len, reverse=True):
            if any(s <= a for s in sets):
                sets = grow_beyond(sets, a, values.shape[1])
                found.add(a)
    return found


def _hashed(df: DataFrame) -> DataFrame:
    """``c0, c1, ...``: a hash of every value, 0 for NULL, for each distinct row."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashes = [F.when(c.isNull(), 0).otherwise(F.xxhash64(F.lit(1), c)) for c in columns]
    return df.distinct().select(*[h.alias(f"c{i}") for i, h in enumerate(hashes)])


def _disproofs(name: str, dealt: DataFrame, sets: set[Columns], known: set[Columns]) -> DataFrame:
    """``table_name, agreeing``: what :func:`disprove` finds in each partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows]
        if parts:
            found = disprove(np.concatenate(parts), sets, known)
            yield pa.record_batch({"agreeing": pa.array([sorted(a) for a in found], pa.list_(pa.int32()))})

    return dealt.mapInArrow(search, "agreeing array<int>").distinct().select(F.lit(name).alias("table_name"), "agreeing")


def _shares(sample: DataFrame) -> dict[int, float]:
    """The part of the rows that each column's most frequent value fills."""
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(sample.columns)])
    counted = sample.select(F.inline(cells)).groupBy("place", "value").count()
    most = counted.groupBy("place").agg((F.max("count") / F.sum("count")).alias("share"))
    return {r["place"]: r["share"] for r in most.collect()}


def _common_columns(sets: set[Columns], shares: Mapping[int, float]) -> Columns:
    """Columns to deal rows out by, all of them in as many of ``sets`` as can be tested together."""
    spread = {c for s in sets for c in s if shares.get(c, 1) <= LARGEST_SHARE}
    if not spread:
        return min(sets, key=sorted)
    best = max(spread, key=lambda c: (sum(c in s for s in sets), -shares[c]))
    return frozenset.intersection(*[s for s in sets if best in s])


def candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, null_rows``: every smallest set of columns that tells rows apart.

    Equal rows count once and NULL equals NULL.  ``key_columns`` joins names in table order by
    commas; ``null_rows`` counts the distinct rows with a NULL in any of them.  A table without
    rows has no keys.

    Two rows that agree in some columns disprove every set within these columns.  Rows that are
    equal in a few columns are brought together once; there, all sets with these columns are
    tested at the same time.  So rows move once for each such choice of columns, not once for
    each set.  A part of a large table's rows, looked at first, disproves most sets; those left
    are tested on all rows.
    """
    spark = next(iter(tables.values())).sparkSession
    names = {name: df.columns for name, df in tables.items()}
    root = fresh_folder(spark, "distinct-rows")
    rows, sizes = {}, {}
    for place, (name, df) in enumerate(tables.items()):
        _hashed(df).write.parquet(f"{root}/{place}")
        stored = spark.read.schema(", ".join(f"c{i} long" for i in range(len(df.columns)))).parquet(f"{root}/{place}")
        if size := stored.count():
            rows[name], sizes[name] = stored, size
    if not rows:
        return spark.createDataFrame([], "table_name string, key_columns string, null_rows long")
    sets = {name: {frozenset([c]) for c in range(len(names[name]))} for name in rows}

    def learn(found: Iterable[DataFrame]) -> None:
        for r in reduce(DataFrame.unionByName, found).collect():
            name = r["table_name"]
            sets[name] = grow_beyond(sets[name], frozenset(r["agreeing"]), len(names[name]))

    large = {n: rows[n].sample(TASK_ROWS / size, seed=1) for n, size in sizes.items() if size > TASK_ROWS}
    learn(_disproofs(name, large.get(name, r).coalesce(1), sets[name], set()) for name, r in rows.items())
    shares = {name: _shares(sample) for name, sample in large.items()}
    # A set is tested on all rows once they were dealt out by columns that it contains.
    dealt: dict[str, list[Columns]] = {name: [] for name in large}

    def untested(name: str) -> set[Columns]:
        return {s for s in sets[name] if not any(d <= s for d in dealt[name])}

    while open_ := {name: left for name in large if (left := untested(name))}:
        found = []
        for name, left in open_.items():
            common = _common_columns(left, shares[name])
            parts = rows[name].repartition(-(-sizes[name] // TASK_ROWS), *[f"c{c}" for c in sorted(common)])
            known = {s | common for s in sets[name] - left}
            found.append(_disproofs(name, parts, smallest(s | common for s in sets[name]), known))
            dealt[name].append(common)
        learn(found)
    counts = []
    for name, keys in sets.items():
        nulls = [
            F.struct(
                F.lit(",".join(names[name][c] for c in sorted(s))).alias("key_columns"),
                F.count_if(reduce(Column.__or__, [F.col(f"c{c}") == 0 for c in s])).alias("null_rows"),
            )
            for s in sorted(keys, key=sorted)
        ]
        counts.append(rows[name].agg(F.array(*nulls).alias("keys")).select(F.lit(name).alias("table_name"), F.inline("keys")))
    return reduce(DataFrame.unionByName, counts)


def find_links(tables: Mapping[str, DataFrame], min_percent: int = 90) -> DataFrame:
    """Which column refers to which table's identifying column, from the values alone.

    Columns: ``from_table, from_column, to_table, to_column, matched_rows, unmatched_rows``.

    A column can be referred to if its distinct non-NULL values number at least ``min_percent``
    percent of its table's distinct rows.  Any column but a table's first refers to such a
    column of another table, of the same type, if at least that part of its non-NULL values, by
    row, occur there.  Of several, the one whose own values are used most completely counts,
    then the first by name.  Columns without values take no part.

    Tables are read once and reduced to counts of distinct values, so a value that fills a
    third of all rows is one row in the comparison.
    """
    types = [
        (name, f.name, f.dataType.simpleString(), i > 0)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    described = spark.createDataFrame(types, "table_name string, column_name string, type string, refers boolean")
    counted = value_counts(tables).checkpoint()
    whole = counted.where(F.col("column_name").isNull()).select("table_name", F.col("rows").alias("table_rows"))
    values = counted.where(F.col("column_name").isNotNull() & F.col("value").isNotNull()).join(
        F.broadcast(described), ["table_name", "column_name"]
    )
    sizes = values.groupBy("table_name", "column_name").agg(
        F.count("*").alias("different"), F.sum("copies").alias("filled")
    )
    telling = sizes.join(whole, "table_name").where(
        F.col("different") * 100 >= F.col("table_rows") * min_percent
    )
    # There are at most as many of these as columns.
    targets = values.join(F.broadcast(telling), ["table_name", "column_name"]).select(
        F.col("table_name").alias("to_table"), F.col("column_name").alias("to_column"), "type", "value", "different"
    )
    sources = values.where("refers").select(
        F.col("table_name").alias("from_table"), F.col("column_name").alias("from_column"), "type", "value", "copies"
    )
    ends = ["from_table", "from_column", "to_table", "to_column"]
    matched = sources.join(targets, ["type", "value"]).where("from_table != to_table").groupBy(*ends).agg(
        F.sum("copies").alias("matched_rows"), (F.count("*") / F.first("different")).alias("used")
    )
    filled = sizes.select(
        F.col("table_name").alias("from_table"), F.col("column_name").alias("from_column"), "filled"
    )
    enough = matched.join(filled, ["from_table", "from_column"]).where(
        F.col("matched_rows") * 100 >= F.col("filled") * min_percent
    )
    best = Window.partitionBy("from_table", "from_column").orderBy(F.desc("used"), "to_table", "to_column")
    chosen = enough.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    return chosen.select(*ends, "matched_rows", (F.col("filled") - F.col("matched_rows")).alias("unmatched_rows"))
