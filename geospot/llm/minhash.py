"""Near-duplicate documents by HyperMinHash sketches.

The distinct word shingles of a text fall into 256 buckets by hash.  Of the smallest hash
in each bucket a register keeps the number of leading zeros and ten more bits.  Texts
whose registers agree on a whole band are candidates; registers that agree by chance are
corrected for in the estimated similarity, and candidates that pass are compared on their
full sets of shingles.

Equal sets are merged first.  Then each band's texts are compared with their smallest id
only, never with each other, which joins large groups of copies by one link for each.
Texts that share a band and are still apart afterwards are searched exactly: two sets
that are similar enough share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geospot.llm.components import components
from geospot.llm.store import stored
from geospot.llm.words import scramble, shingles

REGISTERS, MANTISSA = 256, 10
#: How often a pair that is just similar enough may share no band.
MISSED = 1e-6
#: Chance that registers of different minima agree: the same zeros (a third) and mantissa.
COLLISION = 1 / 3 / (1 << MANTISSA)
#: For each empty bucket, the order in which it borrows from the others.
BORROW = scramble(np.arange(REGISTERS ** 2, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, REGISTERS)


def registers(found: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of hashes that is not empty."""
    full, first = np.unique(found >> np.uint64(56), return_index=True)
    rest = found[first] << np.uint64(8)
    zeros = np.minimum(64 - np.frexp(rest.astype(np.float64))[1], 56).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA)
    out = np.zeros(REGISTERS, np.int32)
    out[full.astype(np.int64)] = (zeros << np.uint64(MANTISSA) | mantissa) + np.uint64(1)
    empty = np.flatnonzero(out == 0)
    if len(empty):
        full = np.flatnonzero(out)
        out[empty] = out[full[BORROW[empty][:, full].argmin(1)]]
    return out


def band_rows(percent: int) -> int:
    """Registers in a band: as many as still find the pairs of this similarity."""
    fit = [n for n in range(1, REGISTERS + 1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED]
    return max(fit, default=1)


def sketches(documents: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_a, set_b, registers`` of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch["text"]]
            marks = [np.array([scramble(s).sum(), scramble(~s).sum()], np.uint64).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()),
                pa.array([registers(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "registers"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, f"doc_id {kind}, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint, registers array<int>")


def estimated(a: Column, b: Column) -> Column:
    """Similarity of two sketches, without the registers that agree by chance."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / REGISTERS
    return (agree - COLLISION) / (1 - COLLISION)


@lru_cache(maxsize=64)
def known_shingles(text: str, size: int) -> np.ndarray:
    """Shingles of a text that many pairs in a row contain."""
    return shingles(text, size)


def similar(percent: int, size: int = 3) -> Column:
    """Do the texts ``text_a`` and ``text_b`` have full sets that are similar enough?"""
    @F.pandas_udf("boolean")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = known_shingles(x, size), known_shingles(y, size)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return compare("text_a", "text_b")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, size: int = 3) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar on their full sets."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(similar(percent, size)).select("a", "b")


def rare_shingle_pairs(texts: DataFrame, percent: int, size: int = 3) -> DataFrame:
    """Pairs of different components that may be similar: none that is gets lost.

    ``texts`` has ``node, component, text``.  Order all shingles from the rarest on.  Two
    sets with an overlap of at least ``o`` must share one that stands, in each, before its
    last ``o - 1``.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                sets = [shingles(text.as_py(), size) for text in part["text"]]
                sizes = np.array([len(s) for s in sets], np.int64)
                rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [part["node"].take(rows), part["component"].take(rows), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate(sets).view(np.int64))], ["node", "component", "n", "shingle"])

    kind = texts.schema["node"].dataType.simpleString()
    found = texts.select("node", "component", "text").mapInArrow(
        explode, f"node {kind}, component {kind}, n bigint, shingle bigint")
    shared = found.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("df"), F.min("component").alias("c1"), F.max("component").alias("c2")).where("df > 1")
    # A set's shingles that no other set has come first; they need no rows.
    within = Window.partitionBy("node")
    by_rarity = within.orderBy("df", "shingle")
    ranked = found.join(shared, "shingle").select(
        "node", "component", "n", "shingle", (F.col("c1") < F.col("c2")).alias("across"),
        (F.col("n") - F.count(F.lit(1)).over(within)
         + F.row_number().over(by_rarity)).alias("place"),
        F.collect_list("shingle").over(by_rarity.rowsBetween(-16, -1)).alias("before"))
    # An equally long partner asks for the least overlap that any longer one may ask for.
    prefix = ranked.where(F.col("across") & (F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
    a, b = prefix.alias("a"), prefix.alias("b")
    least = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-9)
    return a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.place") <= F.col("a.n") - least + 1) & (F.col("b.place") <= F.col("b.n") - least + 1)
        # A pair that also shares one of the shingles just before is found there.
        & ~F.arrays_overlap("a.before", "b.before")
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 85, size: int = 3) -> DataFrame:
    """For every row, the group of near-duplicates that it belongs to.

    Two texts are linked when their sets of shingles of ``size`` words (A-Z in lower case; a
    shorter text is one shingle) have a Jaccard similarity of at least ``percent`` / 100.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``kept`` (is it that one).  Texts without words, null ones too, and
    rows without an id are linked with nothing.  Rows that share an id are one document.
    """
    made = stored(sketches(documents, size), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    first = made.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets).agg(
        F.min(F.struct("doc_id", "text_hash", "registers")).alias("x"))
    nodes = stored(first.select(*sets, F.col("x.doc_id").alias("node"), "x.text_hash", "x.registers"), "sets")

    width = band_rows(percent)
    keys = F.array(*(F.xxhash64(F.lit(k), F.slice("registers", k * width + 1, width))
                     for k in range(REGISTERS // width)))
    bands = nodes.select("node", F.explode(keys).alias("band"))
    crowded = stored(bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z"), "bands")
    members = stored(bands.join(crowded.select("band", "a"), "band"), "band-members")
    sketch = nodes.select("node", "n_shingles", "registers")
    least = percent / 100
    # Five standard deviations of the estimated similarity.
    margin = 5 * (least * (1 - least) / REGISTERS) ** 0.5
    pairs = (
        members.where("a < node").select("a", F.col("node").alias("b")).distinct()
        .join(sketch.toDF("a", "n_a", "sketch_a"), "a").join(sketch.toDF("b", "n_b", "sketch_b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(estimated(F.col("sketch_a"), F.col("sketch_b")) >= least - margin)
        .select("a", "b")
    )
    involved = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "text_hash")
    texts = documents.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("text_hash"), "text")
    texts = stored(texts.join(involved, ["node", "text_hash"]).dropDuplicates(["node", "text_hash"]), "band-texts")
    links = stored(confirmed(pairs, texts, percent, size), "links")
    groups = components(links)

    placed = members.join(groups, "node", "left").select(
        "node", "band", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2")
    open_nodes = placed.join(apart, "band", "left_semi").select("node", "component").distinct()
    rest = rare_shingle_pairs(texts.join(open_nodes, "node"), percent, size)
    more = stored(confirmed(rest, texts, percent, size), "more-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    own = nodes.join(groups, "node", "left").select(*sets, F.coalesce("component", "node").alias("component"))
    return made.join(own, sets, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
