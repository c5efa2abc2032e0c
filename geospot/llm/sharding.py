"""Shards for documents by weighted draws down a tree of regions, racks and shards.

At each level every child draws a number from a hash of the document's id and the child's
name, stretched by the child's weight, and the highest draw wins.  A child's draw depends on
nothing but itself.  So when one gains weight or is added, documents move only to it, and
when it loses weight or goes, only from it; subtrees whose weights stay keep theirs.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geospot.llm.numbering import numbered
from geospot.llm.store import stored


@dataclass(frozen=True)
class Node:
    """A region, a rack, or a shard, which has no children but a number."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def balanced(shards: int, racks: int = 2, regions: int = 2) -> Node:
    """A tree of equal shards, dealt out evenly; each rack and region weighs what it holds."""
    per_rack = -(-shards // (racks * regions))
    numbers = [range(k, min(k + per_rack, shards)) for k in range(0, shards, per_rack)]
    made = [Node(f"rack-{k}", len(some), tuple(Node(f"shard-{n}", 1, shard=n) for n in some))
            for k, some in enumerate(numbers)]
    grouped = [tuple(made[k:k + racks]) for k in range(0, len(made), racks)]
    return Node("all", shards, tuple(
        Node(f"region-{k}", sum(rack.weight for rack in some), some) for k, some in enumerate(grouped)))


def extended(tree: Node, shard: int, weight: float = 1) -> Node:
    """``tree`` with one more shard, in a new rack of a new region.

    No other subtree changes its weight, so documents move to the new shard only.
    """
    own = Node(f"region-of-{shard}", weight, (
        Node(f"rack-of-{shard}", weight, (Node(f"shard-{shard}", weight, shard=shard),)),))
    return Node(tree.name, tree.weight + weight, (*tree.children, own))


def drawn(doc_id: Column, node: Node) -> Column:
    """The number of the shard below ``node`` that a document belongs to."""
    if not node.children:
        return F.lit(node.shard)

    def draw(child: Node) -> Column:
        # 52 bits of the hash as a number between 0 and 1, both excluded.
        chance = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(child.name)), 12) + 0.5) / F.lit(2.0 ** 52)
        return F.log(chance) / F.lit(float(child.weight))

    children = [child for child in node.children if child.weight > 0]
    if len(children) == 1:
        return drawn(doc_id, children[0])
    winner = F.array_max(F.array(*(F.struct(draw(child), F.lit(k)) for k, child in enumerate(children))))["col2"]
    return F.element_at(F.array(*(drawn(doc_id, child) for child in children)), winner + 1)


def shard_documents(documents: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Every document with its shard and its place there.

    Returns ``doc_id``, ``size`` (bytes of the text and one more), ``text_crc32``, ``shard``,
    ``slot`` (from 0 on in each shard, by ``doc_id``) and ``grown_shard`` (in the tree
    ``grown``), one row for each input row.  A null text counts as empty.  Rows that share an
    id share a shard, and so do those without one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        drawn(F.col("doc_id"), tree).alias("shard"),
        (drawn(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard")), "shards")
    return numbered(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"), "grown_shard")
