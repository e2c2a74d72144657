"""The trie of all conversation beginnings, with totals of every subtree.

A node stands for a distinct sequence of first turns; the conversations that begin with it
are its members.  A node is named by its smallest member and its depth.

Totals are rolled up by centroid decomposition, so that neither a very long chain of turns
nor a very common first turn makes many rounds or one large task.  The centroid of a part is
its deepest node that still has over half of the part's turns at or below it.  Whatever lies
at or below the centroid is summed once, that sum is added to the nodes on the path from the
centroid to the part's top, and the part falls apart there: each subtree below the centroid
and the rest above are parts of their own, at most half as large.  Parts that fit into a task
are then summed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyzone.session import ensure_checkpoint_dir

#: Nodes of a part that is summed within one task, and of all parts summed there together.
PART_NODES = 5_000
TASK_NODES = 50_000
#: Nodes with at least this part of all beginnings are joined by broadcast; there can't be more.
MOST_COMMON = 10_000


class PrefixTrie(NamedTuple):
    """``nodes``: ``conv, depth, parent, n_convs, n_children, n_leaves, saved``.

    ``ends``: ``conv, depth, member``, the conversations that end exactly at a node.
    """

    nodes: DataFrame
    ends: DataFrame


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, depth, one, two, chars, below, last``: a row for every beginning of a conversation.

    ``one`` and ``two`` are hashes of the whole beginning, ``chars`` the length of its last
    text, and ``below`` the number of its conversation's beginnings that are at least as long.
    """
    by_turn = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("depth", F.row_number().over(by_turn))
    hashed = placed.select(
        "conv",
        "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("one"),
        F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("two"),
        F.length("text").cast("long").alias("chars"),
        F.count("*").over(Window.partitionBy("conv")).alias("size"),
    )
    counted = turns.groupBy("conv").agg(F.count("*").alias("size"))
    every = conversations.distinct().join(counted, "conv", "left")
    zero = F.lit(0).cast("long")
    empty = every.select(
        "conv", F.lit(0).alias("depth"), zero.alias("one"), zero.alias("two"), zero.alias("chars"),
        F.coalesce("size", zero).alias("size"),
    )
    below = F.col("size") - F.col("depth") + 1
    return empty.unionByName(hashed).select(
        "conv", "depth", "one", "two", "chars", below.alias("below"), (below == 1).alias("last")
    )


def centroids_of_large_parts(parts: DataFrame, most: int) -> DataFrame:
    """``top, top_depth, c_conv, c_depth, c_below`` of every part with more than ``most`` nodes."""
    by_part = ["top", "top_depth"]
    sizes = parts.groupBy(*by_part).agg(F.count("*").alias("n"), F.max("below").alias("total"))
    heavy = parts.join(sizes.where(F.col("n") > most), by_part).where(F.col("below") * 2 > F.col("total"))
    # Nodes with over half of everything below them lie on one path.
    deepest = heavy.groupBy(*by_part).agg(F.max(F.struct("depth", "conv", "below")).alias("c"))
    return deepest.select(
        *by_part, F.col("c.conv").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.below").alias("c_below")
    )


def split_parts(parts: DataFrame, lineage: DataFrame, centroids: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum what lies at or below each centroid, add it up to the part's top, and cut there."""
    at_centroid = lineage.select(
        F.col("conv").alias("l_conv"), F.col("depth").alias("l_depth"), F.col("node").alias("at"), "next"
    )
    named = parts.join(centroids, ["top", "top_depth"], "left")
    marked = named.join(
        at_centroid, (F.col("conv") == F.col("l_conv")) & (F.col("c_depth") == F.col("l_depth")), "left"
    )
    inside = (F.col("depth") >= F.col("c_depth")) & (F.col("at") == F.col("c_conv"))
    marked = marked.withColumn("inside", F.coalesce(inside, F.lit(False)))
    sums = marked.where("inside").groupBy("c_conv", "c_depth").agg(*[F.sum(v).alias(f"add_{v}") for v in values])
    path = (
        centroids.join(sums, ["c_conv", "c_depth"])
        .join(lineage, F.col("conv") == F.col("c_conv"))
        .where(F.col("depth").between(F.col("top_depth"), F.col("c_depth")))
        .select(
            F.col("node").alias("conv"),
            "depth",
            F.when(F.col("depth") < F.col("c_depth"), F.col("c_below")).otherwise(0).alias("less"),
            *[f"add_{v}" for v in values],
        )
    )
    is_centroid = F.col("inside") & (F.col("depth") == F.col("c_depth"))
    grown = marked.join(path, ["conv", "depth"], "left")
    under = F.col("inside") & ~is_centroid
    top = F.when(is_centroid, F.col("conv")).when(under, F.col("next")).otherwise(F.col("top"))
    top_depth = F.when(is_centroid, F.col("depth")).when(under, F.col("c_depth") + 1).otherwise(F.col("top_depth"))
    return grown.select(
        "conv",
        "depth",
        "parent",
        top.alias("top"),
        top_depth.alias("top_depth"),
        (F.col("below") - F.coalesce("less", F.lit(0))).alias("below"),
        *[F.when(is_centroid, 0).otherwise(F.col(v)).alias(v) for v in values],
        *[(F.col(f"sum_{v}") + F.coalesce(f"add_{v}", F.lit(0))).alias(f"sum_{v}") for v in values],
    )


def sum_small_parts(parts: pd.DataFrame, values: Sequence[str]) -> pd.DataFrame:
    """Complete the sums of whole parts, from the deepest nodes up."""
    places = pd.MultiIndex.from_frame(parts[["conv", "depth"]])
    above = places.get_indexer(pd.MultiIndex.from_arrays([parts["parent"].fillna(-1), parts["depth"] - 1]))
    is_top = (parts["conv"] == parts["top"]) & (parts["depth"] == parts["top_depth"])
    below = np.flatnonzero(~is_top)
    depths = parts["depth"].to_numpy()[below]
    levels = np.split(below[np.argsort(-depths, kind="stable")], np.cumsum(np.unique(-depths, return_counts=True)[1])[:-1])
    for v in values:
        sums = parts[v].to_numpy(dtype=np.int64, copy=True)
        for level in levels:
            np.add.at(sums, above[level], sums[level])
        parts[f"sum_{v}"] += sums
    return parts[["conv", "depth", *[f"sum_{v}" for v in values]]]


def subtree_sums(nodes: DataFrame, lineage: DataFrame, values: Sequence[str], most: int = PART_NODES) -> DataFrame:
    """``conv, depth, sum_<value>...``: every node's values summed over its subtree.

    ``nodes`` has ``conv, depth, parent, below`` and the values, ``below`` being the number of
    beginnings at or under the node.  ``lineage`` tells for each ``conv, depth`` the ``node``
    there and the ``next`` one on that conversation's path.
    """
    root = nodes.where("depth = 0").select(F.col("conv").alias("top"))
    first = root.first()
    parts = nodes.withColumns(
        {"top": F.lit(first[0] if first else None).cast("long"), "top_depth": F.lit(0)}
        | {f"sum_{v}": F.lit(0).cast("long") for v in values}
    ).checkpoint()
    while True:
        centroids = centroids_of_large_parts(parts, most).checkpoint()
        if centroids.isEmpty():
            break
        parts = split_parts(parts, lineage, centroids, values).checkpoint()
    tasks = -(-parts.count() // TASK_NODES) or 1
    sums = ", ".join(f"sum_{v} long" for v in values)
    task = F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks))
    return parts.groupBy(task.alias("task")).applyInPandas(
        lambda part: sum_small_parts(part, values), f"conv long, depth int, {sums}"
    )


def build_trie(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
    most: int = PART_NODES,
) -> PrefixTrie:
    """The trie of all conversations' beginnings; ``saved`` counts repeated characters below.

    A node's text is worth its length for every member but the first; ``saved`` sums that over
    the node's subtree, and ``n_leaves`` its childless nodes.  Turns are ordered by ``turn``,
    NULL first, then by role and text; repeated rows are separate turns.  NULL roles and texts
    count as empty.  Rows with a NULL conversation are left out.  ``conversations`` may list
    ids, also of conversations without any turn, in its first column.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    plain = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    every = plain.select("conv")
    if conversations is not None:
        given = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv"))
        every = every.union(given.where(F.col("conv").isNotNull()))
    rows = beginnings(plain, every).checkpoint()
    named = rows.groupBy("depth", "one", "two").agg(
        F.min("conv").alias("node"),
        F.count("*").alias("n_convs"),
        F.first("chars").alias("chars"),
        F.sum("below").alias("all_below"),
    )
    same, least = ["depth", "one", "two"], max(1000, rows.count() // MOST_COMMON)
    common = F.broadcast(named.where(F.col("n_convs") >= least))
    bare = rows.drop("chars")
    others = bare.join(common.select(same), same, "left_anti").join(named.where(F.col("n_convs") < least), same)
    joined = bare.join(common, same).unionByName(others)
    along = Window.partitionBy("conv").orderBy("depth")
    lineage = joined.select(
        "conv",
        "depth",
        "node",
        "last",
        "n_convs",
        "chars",
        F.col("all_below").alias("below"),
        F.lag("node").over(along).alias("parent"),
        F.lead("node").over(along).alias("next"),
    ).checkpoint()
    nodes = lineage.where(F.col("conv") == F.col("node"))
    children = nodes.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, ["conv", "depth"], "left").select(
        "conv",
        "depth",
        "parent",
        "below",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"),
    ).checkpoint()
    sums = subtree_sums(nodes.drop("n_convs", "n_children"), lineage, ["leaf", "saving"], most)
    whole = nodes.join(sums, ["conv", "depth"]).select(
        "conv",
        "depth",
        "parent",
        "n_convs",
        "n_children",
        F.col("sum_leaf").alias("n_leaves"),
        F.col("sum_saving").alias("saved"),
    )
    ends = lineage.where("last").select(F.col("node").alias("conv"), "depth", F.col("conv").alias("member"))
    return PrefixTrie(whole, ends)


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``conv, depth, sha256`` of the members ending at each node, ascending, joined by commas.

    Members are hashed as they stream by in order, so a node with very many needs no memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, hashlib.sha256()
        for batch in batches:
            conv, depth, member = (batch.column(k).to_numpy() for k in range(3))
            starts = np.flatnonzero(np.diff(conv, prepend=-1) | np.diff(depth, prepend=-1))
            done = []
            for start, end in zip([0, *starts], [*starts, len(conv)]):
                if start == end:
                    continue
                here = (int(conv[start]), int(depth[start]))
                if here != open_:
                    if open_ is not None:
                        done.append((*open_, digest.hexdigest()))
                    open_, digest = here, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, member[start:end].tolist())).encode())
            if done:
                yield batch_of(done)
        if open_ is not None:
            yield batch_of([(*open_, digest.hexdigest())])

    def batch_of(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        conv, depth, sums = zip(*rows)
        columns = [pa.array(conv, pa.int64()), pa.array(depth, pa.int32()), pa.array(sums, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv", "depth", "sha256"])

    placed = ends.select("conv", "depth", "member").repartition("conv", "depth")
    ordered = placed.sortWithinPartitions("conv", "depth", "member")
    return ordered.mapInArrow(hashed, "conv long, depth int, sha256 string")
