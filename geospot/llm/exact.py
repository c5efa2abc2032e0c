"""Exact deduplication of texts with compressed radix tries.

Texts that differ only in white space are equal.  Every task first collects its own
texts in a trie, so a text that fills a third of the table leaves each task once.  The
distinct texts then meet by length and content hash, and a second trie finds the owner
of each: the smallest id.  A trie that outgrows its memory hands out its largest
subtree; the last step adds such parts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of distinct text that one task holds before it hands out a subtree.
TRIE_BYTES = 64 << 20
BLANKS = r"[\x20\x09-\x0D]+"


class Node:
    """``label``: the bytes on the edge to this node.  ``copies`` is 0 where no text ends."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class PatriciaTrie:
    """Byte strings with the smallest id and the number of copies of each."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def add(self, data: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(data):
            child = node.children.get(data[at])
            if child is None:
                child = node.children[data[at]] = Node(data[at:])
                self.size += len(data) - at
            elif not data.startswith(child.label, at):
                cut = common_prefix(child.label, data[at:])
                upper = node.children[data[at]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        if node.owner is None or owner is not None and owner < node.owner:
            node.owner = owner
        node.copies += copies

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and yield all texts, or those that begin with the byte ``first``."""
        if first is None:
            top, self.root, self.size = self.root, Node(b""), 0
        else:
            top = self.root.children.pop(first)
        stack = [(top, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            self.size -= len(node.label) if first is not None else 0
            if node.copies:
                yield text, node.owner, node.copies
            stack += [(child, text) for child in node.children.values()]

    def largest(self) -> int:
        """The first byte of the subtree with the most bytes."""
        def weight(node: Node) -> int:
            total, stack = 0, [node]
            while stack:
                node = stack.pop()
                total += len(node.label)
                stack += node.children.values()
            return total

        return max(self.root.children, key=lambda first: weight(self.root.children[first]))


def owners(limit: int, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that merges rows of ``text, keep_id, copies``; without texts it gives their SHA-256."""

    def rows(found: Iterator[tuple[bytes, int | None, int]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for text, owner, copies in found:
            part.append((text.decode() if with_text else hashlib.sha256(text).hexdigest(), owner, copies))
            size += len(text)
            if len(part) == 5000 or size > 8 << 20:
                yield batch(part, kind)
                part, size = [], 0
        yield batch(part, kind)

    def batch(part: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        texts, ids, copies = zip(*part) if part else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), pa.array(ids, kind), pa.array(copies, pa.int64())],
            ["text", "keep_id", "copies"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = PatriciaTrie(), None
        for found in batches:
            kind = found["keep_id"].type
            for text, owner, copies in zip(found["text"], found["keep_id"].to_pylist(),
                                           found["copies"].to_pylist()):
                trie.add(text.as_buffer().to_pybytes(), owner, copies)
                while trie.size > limit:
                    yield from rows(trie.take(trie.largest()), kind)
        if kind is not None:
            yield from rows(trie.take(), kind)

    return merge


def exact_duplicates(documents: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For every row, which of the rows with an equal text stays.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size`` (rows),
    ``kept`` and ``text_sha256`` (of the text with each run of white space as one space).
    A null text counts as empty.  Rows without an id are kept only if their whole group
    has none; rows that repeat id and text share the decision.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    plain = documents.select("doc_id", text.alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"text string, keep_id {kind}, copies bigint"
    distinct = (
        plain.select("text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"))
        .mapInArrow(owners(trie_bytes, True), schema)
        .repartition(F.octet_length("text"), F.xxhash64("text"))
        .mapInArrow(owners(trie_bytes, False), schema)
    )
    groups = distinct.groupBy(F.col("text").alias("text_sha256")).agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        plain.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
