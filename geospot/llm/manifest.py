"""A Merkle tree over all documents: one hash that proves what a dataset holds.

Documents are the leaves, ordered by id within their source.  Up to 16 consecutive nodes
make a run, whose hash covers theirs, until each source has one node left; the sources'
hashes are joined in the same way.  Every node is labelled with the interval of leaf ranks
that it covers.  An ancestor is a node whose interval contains another's, so each level is
attached to the one above by an equality join on the bucket of ranks, and a node's siblings
are what its parent covers without it.  No join meets more than 16 rows for one key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geospot.llm.numbering import numbered
from geospot.llm.store import stored

WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<before:string,after:string>>"


def leaf_hash(values: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, so that none runs into the next."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values.values()]
    return F.sha2(F.concat(*parts), 256)


def tampered_text(doc_id: Column, text: Column) -> Column:
    """``text`` with A-Z in lower case for a fifth of all ids, and null for the others: a test of the proofs."""
    return F.when(F.crc32(doc_id.cast("string")) % 5 == 0, F.translate(text, CAPITALS, SMALL))


def next_level(nodes: DataFrame, span: int) -> DataFrame:
    """The parents of all nodes but the roots of their trees; a parent covers ``span`` leaves at most."""
    member = F.struct("low", "high", "hash")
    runs = nodes.where("high - low < total").groupBy("tree", "total", F.floor(F.col("low") / span).alias("_run")).agg(
        F.array_sort(F.collect_list(member)).alias("members"))
    return runs.select(
        "tree", "total", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"),
        F.sha2(F.array_join("members.hash", ""), 256).alias("hash"), "members")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves`` (``tree, low, high, total, hash``), the lowest first."""
    levels, span = [], WIDTH
    most = leaves.agg(F.max("total")).first()[0] or 0
    while span < most * WIDTH:
        levels.append(stored(next_level(levels[-1] if levels else leaves, span), "manifest-level"))
        span *= WIDTH
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, hash`` of the nodes that cover a whole tree."""
    found = None
    for level in levels:
        tops = level.where("high - low = total").select("tree", "hash")
        found = tops if found is None else found.union(tops)
    return found


def attach(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """``nodes`` that have a parent, with its ``path`` behind their own siblings, and its ``subroot``."""
    above = parents.select(*(F.col(name).alias(f"_{name}") for name in ("tree", "low", "high", "path")),
                           "members", "subroot")
    contained = ((F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / span) == F.floor(F.col("_low") / span))
                 & (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high")))

    def hashes(keep: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter(above["members"], keep), lambda m: m["hash"]), "")

    siblings = F.struct(hashes(lambda m: m["high"] <= F.col("low")).alias("before"),
                        hashes(lambda m: m["low"] >= F.col("high")).alias("after"))
    return nodes.where("high - low < total").join(above, contained).select(
        *(nodes[name] for name in nodes.columns), F.concat(F.array(siblings), "_path").alias("path"), "subroot")


def paths(leaves: DataFrame, levels: list[DataFrame], go_on: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` with ``path``, the siblings of every node on the way up, and ``subroot``.

    ``go_on`` adds both to the roots of the trees: how the way goes on from there.
    """
    found = None
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        ended = go_on(nodes.where("high - low = total")).select(*nodes.columns, "path", "subroot")
        found = ended if found is None else ended.union(attach(nodes, found, WIDTH ** (depth + 1)))
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(documents: DataFrame) -> DataFrame:
    """Every document with its hash, its proof, and whether the proof holds after tampering.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (of the
    siblings on the way up), ``folded_root`` (from the tampered text, see ``tampered_text``, and
    the true siblings) and ``verified`` (does it equal ``root``), one row for each input row.
    Null values count as such, a null source as one of its own, before all others.  Rows
    that share an id are ordered by their hash.
    """
    fields = {name: F.col(name) for name in FIELDS}
    other = tampered_text(F.col("doc_id"), F.col("text"))
    hashed = stored(documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_hash(fields).alias("hash"), F.when(other.isNotNull(), leaf_hash({**fields, "text": other})).alias("forged"),
    ), "manifest-leaves")
    place = {"low": F.col("place"), "high": F.col("place") + 1}
    leaves = stored(numbered(hashed, "tree", ["doc_id", "hash"]).withColumns(place).drop("place"), "manifest-ranks")
    levels = grow(leaves)
    subroots = roots([leaves, *levels]).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    sources = stored(numbered(subroots, "tree", ["source"]).withColumns(place).drop("place"), "manifest-sources")
    upper = grow(sources)
    top = roots([sources, *upper]).first()
    root = F.lit(top["hash"] if top else None).cast("string")
    ended = {"path": F.array().cast(PATH), "subroot": F.lit("")}
    tops = stored(paths(sources, upper, lambda nodes: nodes.withColumns(ended)).select(
        F.col("source").alias("tree"), "path", F.col("hash").alias("subroot")), "manifest-tops")
    return paths(leaves, levels, lambda nodes: nodes.join(tops, "tree")).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), ""), 256)
        .alias("proof_sha256"),
        folded(F.coalesce("forged", "hash"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
