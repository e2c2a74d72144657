"""Record linkage as connected components, computed with joins and aggregations.

Records sharing a key (a phone, an address) are linked.  Instead of emitting every pair
of records in a key group - quadratic in the group's size - each record is linked to the
group's smallest id (a star), which yields the same components with one edge per record
and key.  Components are then found by iterated min-label propagation with pointer
jumping; every round is a pair of joins and a ``groupBy``, checkpointed so the lineage
stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.session import ensure_checkpoint_dir


def star_edges(records: DataFrame, id_col: str, keys: Sequence[Column]) -> DataFrame:
    """Undirected edges ``(src, dst)`` linking each keyed record to its key group's minimum.

    ``keys`` are expressions evaluating to a link key or NULL (no link).
    """
    frames = []
    for i, key in enumerate(keys):
        keyed = records.select(F.col(id_col).alias("_id"), key.alias("_key")).where(
            F.col("_key").isNotNull()
        )
        anchors = keyed.groupBy("_key").agg(F.min("_id").alias("_anchor"))
        linked = keyed.join(anchors, "_key").where(F.col("_id") != F.col("_anchor"))
        frames.append(linked.select(F.col("_id").alias("src"), F.col("_anchor").alias("dst")))
    edges = frames[0]
    for f in frames[1:]:
        edges = edges.unionByName(f)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(
    nodes: DataFrame, id_col: str, edges: DataFrame, max_rounds: int = 10_000
) -> DataFrame:
    """``id, group_id``: each node with the smallest id of its connected component.

    Min-label propagation: a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label.  Stops when no label changes; raises if
    ``max_rounds`` pass without convergence (never returns a partial answer).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()  # every round reads them
    labels = (
        nodes.select(F.col(id_col).alias("node"))
        .distinct()
        .withColumn("label", F.col("node"))
        .checkpoint()
    )
    for _ in range(max_rounds):
        neighbour = (
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("_nl"))
        )
        stepped = labels.join(neighbour, "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("_jump", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select(F.col("node").alias(id_col), F.col("label").alias("group_id"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def customer_groups(customers: DataFrame) -> DataFrame:
    """Group customer records that share a phone or an address.

    Phones link when equal after trimming spaces (NULL and empty never link).  Addresses
    link when ``Domicilio`` and ``Localidad`` are both equal after trimming and
    lower-casing, with ``Domicilio`` neither NULL nor blank.
    """
    phone = F.nullif(F.trim(F.col("Telefono")), F.lit(""))
    street = F.nullif(F.lower(F.trim(F.col("Domicilio"))), F.lit(""))
    place = F.lower(F.trim(F.col("Localidad")))
    address = F.when(street.isNotNull() & place.isNotNull(), F.concat_ws("\u0001", street, place))
    edges = star_edges(customers, "ID", [F.concat(F.lit("p:"), phone), F.concat(F.lit("a:"), address)])
    return connected_components(customers, "ID", edges)
