"""Removal of lines that many documents share, reversible when documents go.

An exact table of references says which document holds which line.  From it come the
reference counts, and cuckoo filters, one for each shard of the keys, of the lines that
are shared by many documents.  Each filter travels to the references of its own shard and
lets almost only shared lines through to the exact counts, which decide.  When documents are added or
deleted, the counts change and only keys that became or ceased to be shared enter or
leave the filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from geospot.llm.cuckoo import CuckooFilter
from geospot.llm.store import stored

BLANKS = b" \t\n\v\f\r"
KEYS_PER_SHARD = 200_000
#: References of one shard that one task tests; a shard with more is split by document.
ROWS_PER_TASK = 2_000_000
KEY = ["key_a", "key_b"]


def line_keys(text: str | None, shortest: int) -> list[bytes | None]:
    """A 128-bit key for each line; None where it is too short to be shared."""
    keys = [line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")]
    # Only a key of at least as many bytes can have enough characters.
    return [xxh3_128_digest(key) if len(key) >= shortest and len(key.decode()) >= shortest else None
            for key in keys]


def references(documents: DataFrame, shortest: int = 40) -> DataFrame:
    """``key_a, key_b, doc_id``: each long line of each document once.

    Rows without a ``doc_id`` refer to nothing.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({key for key in line_keys(text, shortest) if key})
                     for text in batch["text"].to_pylist()]
            keys = np.frombuffer(b"".join(key for some in found for key in some), np.int64).reshape(-1, 2)
            rows = np.repeat(np.arange(len(found)), [len(some) for some in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), batch["doc_id"].take(pa.array(rows))], [*KEY, "doc_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        find, f"key_a bigint, key_b bigint, doc_id {kind}")


def shared_lines(lines: DataFrame, least: int = 5) -> DataFrame:
    """Exact counts of the keys that at least ``least`` documents hold, with the largest holder."""
    return (
        lines.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
        .groupBy(*KEY).agg(F.count("one").alias("n_documents"), F.max("doc_id").alias("last_id"))
        .where(F.col("n_documents") >= least)
    )


def with_documents(lines: DataFrame, added: DataFrame | None = None,
                   deleted: DataFrame | None = None, shortest: int = 40) -> DataFrame:
    """The reference table after documents were deleted (by ``doc_id``) and others added."""
    if deleted is not None:
        lines = lines.join(deleted.select("doc_id"), "doc_id", "left_anti").select(*KEY, "doc_id")
    return lines if added is None else lines.unionByName(references(added, shortest))


def build_filters(shared: DataFrame, shards: int) -> DataFrame:
    """``shard, filter``: a cuckoo filter of each shard's shared keys."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(np.unique(keys["key_a"].to_numpy().view(np.uint64)))
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "filter": [made.to_bytes()]})

    return shared.select("key_a", shard_of(shards).alias("shard")).groupBy("shard").applyInPandas(
        build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after a change: keys that became shared enter, those no longer shared leave."""

    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.of(np.empty(0, np.uint64))
        changes = changes.sort_values("enters")
        keys = changes["key_a"].to_numpy().view(np.uint64)
        for key, enters in zip(keys, changes["enters"]):
            if not (held.insert(key) if enters else held.delete(key)):
                raise OverflowError("a shard's filter is full: build the filters anew with more shards")
        shard = old["shard"].iloc[0] if len(old) else changes["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})

    left = before.join(after, KEY, "left_anti").select(*KEY, F.lit(False).alias("enters"))
    new = after.join(before, KEY, "left_anti").select(*KEY, F.lit(True).alias("enters"))
    changes = left.union(new).select("key_a", "enters", shard_of(shards).alias("shard"))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        update, "shard int, filter binary")


def shard_of(shards: int) -> Column:
    """The unsigned remainder of ``key_b``, which the tasks compute alike."""
    high = F.shiftrightunsigned("key_b", 1) % shards
    return ((high * 2 + F.col("key_b").bitwiseAND(1)) % shards).cast("int")


def split_shards(lines: DataFrame, filters: DataFrame, shards: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``shard, parts``: into how many parts the references of each shard with a filter are split."""
    sizes = lines.groupBy(shard_of(shards).alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.join(filters.select("shard"), "shard").select(
        "shard", F.ceil(F.col("n") / rows_per_task).cast("int").alias("parts"))


def _every_part(parts: str = "parts") -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1)).alias("part")


def passing(lines: DataFrame, filters: DataFrame, parts: DataFrame, shards: int) -> DataFrame:
    """The references that their shard's filter may hold, with their ``part``.

    A filter is sorted before the references of its shard, so a task holds one at a time.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = None
        for batch in batches:
            keys = batch["key_a"].to_numpy().view(np.uint64)
            passed = np.zeros(len(keys), bool)
            heads = np.flatnonzero(batch["filter"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for first, last in zip([-1, *heads], [*heads, len(keys)]):
                if first >= 0:
                    members = CuckooFilter.from_bytes(batch["filter"][first].as_py())
                if last > first + 1:
                    passed[first + 1:last] = members.contains(keys[first + 1:last])
            yield batch.select([*KEY, "doc_id", "part"]).filter(pa.array(passed))

    # One row for each shard: small enough to broadcast.
    parts = F.broadcast(parts)
    kind = lines.schema["doc_id"].dataType
    tested = lines.withColumn("shard", shard_of(shards)).join(parts, "shard").select(
        "shard", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), *KEY, "doc_id",
        F.lit(None).cast("binary").alias("filter"))
    zero = F.lit(0).cast("bigint")
    heads = filters.join(parts, "shard").select(
        "shard", _every_part(), zero.alias("key_a"), zero.alias("key_b"), F.lit(None).cast(kind).alias("doc_id"), "filter")
    return tested.union(heads).repartition("shard", "part").sortWithinPartitions(
        "shard", "part", F.col("filter").isNull()).mapInArrow(
        probe, f"key_a bigint, key_b bigint, doc_id {kind.simpleString()}, part int")


def lines_to_drop(documents: DataFrame, least: int = 5, shortest: int = 40,
                  keys_per_shard: int = KEYS_PER_SHARD, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``doc_id, dropped``: keys of the shared lines that a larger ``doc_id`` holds, too.

    The documents are read once, however many shards there are.  A line that very many
    documents hold meets its count in as many parts as its shard has.
    """
    lines = stored(references(documents, shortest), "line-references")
    shared = stored(shared_lines(lines, least), "shared-lines")
    shards = 1 + shared.count() // keys_per_shard
    filters = stored(build_filters(shared, shards), "line-filters")
    parts = stored(split_shards(lines, filters, shards, rows_per_task), "line-shards")
    counts = shared.withColumn("shard", shard_of(shards)).join(F.broadcast(parts), "shard").select(
        *KEY, "last_id", _every_part())
    return (
        passing(lines, filters, parts, shards).join(counts, [*KEY, "part"]).where(F.col("doc_id") < F.col("last_id"))
        .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("dropped"))
    )


def remaining(text: Column, dropped: Column, shortest: int = 40) -> Column:
    """``text`` without its dropped lines, ``n_lines`` before and ``n_dropped``, as a struct."""

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def rest(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, dropped):
            lines = kept = (text or "").split("\n")
            if gone is not None:
                keys = {np.array([key["key_a"], key["key_b"]], np.int64).tobytes() for key in gone}
                kept = [line for line, key in zip(lines, line_keys(text, shortest)) if key not in keys]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return rest(text, dropped)


def drop_shared_lines(documents: DataFrame, least: int = 5, shortest: int = 40) -> DataFrame:
    """Documents without the lines that at least ``least`` of them share.

    Lines are compared without white space around them and with A-Z in lower case; a line
    counts from ``shortest`` characters on.  The document with the largest ``doc_id``
    keeps a shared line.  Returns ``doc_id``, ``text`` (what is left), ``n_lines`` (before)
    and ``n_dropped``, one row for each input row.  A null or empty text is one empty
    line.  Rows of one ``doc_id`` are one document; rows without one are left as they are.
    """
    found = documents.select("doc_id", "text").join(lines_to_drop(documents, least, shortest), "doc_id", "left")
    return found.select("doc_id", remaining(F.col("text"), F.col("dropped"), shortest).alias("rest")).select(
        "doc_id", "rest.*")
