"""Connected groups of touching grid cells.

Two cells touch when they differ by at most one step on every axis.  Components are
found by label propagation: every cell starts with its own id as label; each round it
takes the smallest label among the cells it touches (itself included) and then the
label of that label (pointer jumping), until no label changes.  The jump makes long
chains collapse in about log(length) rounds instead of length rounds.  Each round is
a few small joins and an aggregation; the labels are checkpointed every round, so
lineage stays short however many rounds it takes.
Edges come from an equi-join on the 27 shifted cell keys, never from comparing all
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.operators.hotcells import CELL, block_offsets


def touching_edges(cells: DataFrame, id_col: str) -> DataFrame:
    """``src, dst`` for every ordered pair of touching cells, each cell with itself."""
    shifted = cells.select(F.col(id_col).alias("src"), *CELL, block_offsets().alias("o")).select(
        "src",
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
    )
    return shifted.join(cells.select(*CELL, F.col(id_col).alias("dst")), CELL, "inner").select(
        "src", "dst"
    )


def connected(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each node is linked to through any chain.

    ``edges`` (``src, dst``) names each link in both directions, and each node with itself.
    """
    edges = edges.checkpoint()
    labels = edges.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("label")).checkpoint()
    while True:
        neighbour_min = (
            edges.join(labels, edges["src"] == labels["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("label"))
        )
        # Pointer jump: a node's label is a node of the same component, so that
        # node's label is a valid (and often smaller) label too.
        via = neighbour_min.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        proposed = (
            neighbour_min.join(via, neighbour_min["label"] == via["via"], "left")
            .select("node", F.least("label", F.coalesce("via_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            proposed.alias("p")
            .join(labels.alias("o"), "node")
            .where(F.col("p.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = proposed
        if changed == 0:
            return labels


def touching_clusters(cells: DataFrame, id_col: str = "rank") -> DataFrame:
    """Cells with ``cluster`` (smallest id in their component) and ``cluster_size``.

    ``cells`` holds ``x, y, z`` and a unique, orderable ``id_col``.
    """
    labels = connected(touching_edges(cells, id_col))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        cells.join(labels, cells[id_col] == labels["node"])
        .join(sizes, "label")
        .select(*cells.columns, F.col("label").alias("cluster"),
                F.col("cluster_size").cast("bigint"))
    )
