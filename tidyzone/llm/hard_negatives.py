"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Candidates are dealt to blocks, and each block becomes a cover tree.  One more coordinate
gives all of a block's vectors the same norm without changing inner products, so nodes hold
what is near in direction and length.  A node knows the largest distance between its centre
and anything below it; times the anchor's norm, that bounds how far an inner product below
can be from the centre's.  A search goes down level by level, leaves out nodes that can't
reach the wanted scores, visits the most promising leaves first and verifies these exactly.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyzone.session import ensure_checkpoint_dir

BLOCK = 16_384  # vectors in one tree
LEAF = 256  # vectors in a leaf, on average
SHRINK = 1.3  # from one level's covering radius to the next
QUERIES = 1024  # searched together in one block


class CoverTree(NamedTuple):
    """A block's vectors in the order of the leaves, and its nodes level by level.

    ``centres``, ``radii`` and ``parents`` hold all levels one after another, ``widths`` their
    numbers of nodes.  A parent is a place in the level above.  ``ends`` closes each leaf.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray
    widths: np.ndarray
    ends: np.ndarray

    def to_bytes(self) -> bytes:
        packed = io.BytesIO()
        np.savez(packed, **self._asdict())
        return packed.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(packed)))


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Nested nets of centres; each level's centres lie further apart than its radius.

    The last level has at most one centre for ``LEAF`` vectors, so it may not cover all of
    them within its radius.  Radii are therefore measured, not assumed.
    """
    squares = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    most = max(1, len(points) // LEAF)
    nets, parents = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    owner, gap = np.zeros(len(points), dtype=np.int64), distances(points, points[0])
    reach = gap.max()
    while len(nets[-1]) < most and reach > 1e-9:
        reach /= SHRINK
        net, above = list(nets[-1]), list(range(len(nets[-1])))
        before = owner.copy()
        while len(net) < most and gap.max() > reach:
            centre = int(gap.argmax())
            near = distances(points, points[centre])
            closer = near < gap
            owner[closer], gap[closer] = len(net), near[closer]
            net.append(centre)
            above.append(before[centre])
        if len(net) > len(nets[-1]):
            nets.append(np.array(net))
            parents.append(np.array(above))
    radii, place = [], owner
    for net, above in zip(nets[::-1], parents[::-1]):
        radius = np.zeros(len(net))
        np.maximum.at(radius, place, distances(points, points[net[place]]))
        radii.append(radius)
        place = above[place]
    order = np.argsort(owner, kind="stable")
    return CoverTree(
        ids[order],
        labels[order],
        vectors[order],
        vectors[np.concatenate(nets)],
        np.concatenate(radii[::-1]),
        np.concatenate(parents),
        np.array([len(net) for net in nets]),
        np.bincount(owner, minlength=len(nets[-1])).cumsum(),
    )


class Wanted(NamedTuple):
    """What each of some queries looks for: the ``k`` highest scores from ``low`` to ``high``
    among vectors of its own label, itself excepted, or of another one."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool


def search(tree: CoverTree, wanted: Wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of each one's best matches; equal scores by smaller id."""
    norms = np.sqrt((wanted.vectors**2).sum(axis=1))[:, None]
    low, high = wanted.low[:, None], wanted.high[:, None]
    open_, start = np.ones((len(norms), 1), dtype=bool), 0
    for width in tree.widths:
        level = slice(start, start + width)
        centre = wanted.vectors @ tree.centres[level].T
        slack = norms * tree.radii[level] * (1 + 1e-9) + 1e-6
        most = np.minimum(centre + slack, high)
        open_ = open_[:, tree.parents[level]] & (most >= low) & (centre - slack <= high)
        start += width
    found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    least = wanted.low.astype(float)  # a query's lowest score that still matters
    hopes = np.where(open_, most, -np.inf).max(axis=0)
    for leaf in np.argsort(-hopes):
        rows = np.flatnonzero(open_[:, leaf] & (most[:, leaf] >= least))
        inside = slice(tree.ends[leaf - 1] if leaf else 0, tree.ends[leaf])
        scores = wanted.vectors[rows] @ tree.vectors[inside].T
        fits = (scores >= least[rows, None]) & (scores <= high[rows])
        alike = tree.labels[inside] == wanted.labels[rows, None]
        fits &= alike & (tree.ids[inside] != wanted.ids[rows, None]) if wanted.same_label else ~alike
        row, column = np.nonzero(fits)
        if len(row):
            found = best(
                np.concatenate([found[0], rows[row]]),
                np.concatenate([found[1], tree.ids[inside][column]]),
                np.concatenate([found[2], scores[row, column]]),
                wanted.k,
            )
            last = np.flatnonzero(np.bincount(found[0], minlength=len(least)) == wanted.k)
            ends = np.searchsorted(found[0], last, side="right") - 1
            least[last] = found[2][ends]
    return found


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` of each query, by falling score and then by id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order][kept], scores[order][kept]


def matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(lengths), size))
    found[np.arange(size) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return found


def trees(candidates: DataFrame, size: int) -> DataFrame:
    """``block, tree`` from ``id, label, vector``."""
    blocks = -(-candidates.count() // BLOCK) or 1

    def grown(rows: pa.Table) -> pa.Table:
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        tree = build_tree(ids, labels, matrix(rows.column("vector"), size))
        return pa.table({"block": rows.column("block")[:1], "tree": pa.array([tree.to_bytes()], pa.binary())})

    placed = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return placed.groupBy("block").applyInArrow(grown, "block long, tree binary")


def best_matches(forest: DataFrame, queries: DataFrame, k: int, same_label: bool, size: int) -> DataFrame:
    """``id, other, match, score, rank``: the best matches of every query over all trees.

    ``queries`` has ``id, other, label, vector, low, high``; ``id`` and ``other`` name a query.
    """
    chunks = -(-queries.count() // QUERIES) or 1
    last = forest.agg(F.max("block")).first()[0] or 0
    left = forest.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    chunk = F.pmod(F.xxhash64("id", "other"), F.lit(chunks)).cast("int")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    right = queries.withColumns({"chunk": chunk, "block": blocks})

    def matched(block: pa.Table, asked: pa.Table) -> pa.Table:
        names = ("id", "other", "match", "score")
        if not len(block) or not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names)
        tree = CoverTree.from_bytes(block.column("tree")[0].as_py())
        ids, other, labels, low, high = (
            asked.column(c).to_numpy() for c in ("id", "other", "label", "low", "high")
        )
        wanted = Wanted(ids, labels, matrix(asked.column("vector"), size), low, high, k, same_label)
        query, match, score = search(tree, wanted)
        return pa.table([ids[query], other[query], match, score], names)

    pairs = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
    found = pairs.applyInArrow(matched, "id long, other long, match long, score double")
    order = Window.partitionBy("id", "other").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows for which ``anchors`` is true.  Their positives are the other rows of
    the same label with the highest inner products.  For each positive, the negatives are the
    best rows of other labels that score from ``low`` to ``high`` percent of the positive's
    score.  Equal scores are ordered by key, an integer.  Rows with a NULL key, label or
    vector, or with a component that is NULL or not finite, take no part; short vectors are
    filled up with zeros.  Whole numbers give exact scores up to 2**53.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    forest = trees(rows.drop("anchor"), size).checkpoint()
    asked = rows.where("anchor").select("id", F.col("id").alias("other"), "label", "vector")
    everything = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    chosen = best_matches(forest, asked.withColumns(everything), positives, True, size).select(
        "id", F.col("match").alias("other"), F.col("score").alias("positive")
    ).checkpoint()
    bounds = {"low": F.col("positive") * low / 100, "high": F.col("positive") * high / 100}
    windows = asked.drop("other").join(chosen, "id").withColumns(bounds)
    found = best_matches(forest, windows.drop("positive"), negatives, False, size)
    return found.join(chosen, ["id", "other"]).select(
        F.col("id").alias("anchor_id"),
        F.col("other").alias("positive_id"),
        "rank",
        F.col("match").alias("negative_id"),
        F.col("positive").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
