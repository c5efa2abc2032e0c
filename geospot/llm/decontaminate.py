"""Documents that hold passages of a benchmark, in whatever order.

A passage and a document are compared by greedy string tiling: the longest run of words
that both share is marked, then the longest among the words left, until no shared run is
long enough.  Karp-Rabin fingerprints find the longest run.  The share of the benchmark
item's words that is tiled does not depend on the order of its parts.  Only documents
that share runs of the least length with an item, enough to reach the threshold, are
tiled at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.llm.store import stored
from geospot.llm.words import run_ids, word_ids

#: Benchmark text sent to the tasks in one pass over the documents.
BLOCK_BYTES = 16 << 20


def tiled_words(document: np.ndarray, item: np.ndarray, shortest: int) -> int:
    """How many of the item's words lie in tiles of at least ``shortest`` shared words."""
    document, item, total = document.copy(), item.copy(), 0
    while True:
        low, high = shortest - 1, min(len(document), len(item))
        while low < high:
            middle = (low + high + 1) // 2
            found = np.isin(run_ids(item, middle), run_ids(document, middle)).any()
            low, high = (middle, high) if found else (low, middle - 1)
        if low < shortest:
            return total
        own, other = run_ids(item, low), run_ids(document, low)
        k = int(np.flatnonzero(np.isin(own, other))[0])
        at = int(np.flatnonzero(other == own[k])[0])
        # Marked words become ids that no other word has.
        item[k:k + low] = np.arange(total, total + low, dtype=np.uint64)
        document[at:at + low] = ~np.arange(total, total + low, dtype=np.uint64)
        total += low


class Seeds:
    """All runs of ``shortest`` words of some benchmark items, to look up documents."""

    def __init__(self, texts: list[str], shortest: int) -> None:
        self.shortest = shortest
        self.items = [word_ids(text.encode().lower().split()) for text in texts]
        runs = [run_ids(item, shortest) for item in self.items]
        self.words = np.array(list(map(len, self.items)), np.int64)
        # All runs in the order of the items, and the same order by run.
        self.item = np.repeat(np.arange(len(runs)), list(map(len, runs)))
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(r)) for r in runs)])
        all_runs = np.concatenate([np.empty(0, np.uint64), *runs])
        self.order = np.argsort(all_runs, kind="stable")
        self.runs = all_runs[self.order]

    def candidates(self, runs: np.ndarray, least: float) -> np.ndarray:
        """Items of which at least the share ``least`` lies in these runs, wherever they are."""
        first, last = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
        hit = last > first
        if not hit.any():
            return np.empty(0, np.int64)
        at = np.sort(self.order[np.concatenate([np.arange(a, b) for a, b in zip(first[hit], last[hit])])])
        item, place = self.item[at], self.place[at]
        # A run covers its words up to the next run of the same item.
        covers = np.full(len(at), self.shortest)
        covers[:-1] = np.where(item[1:] == item[:-1], np.minimum(np.diff(place), self.shortest), self.shortest)
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        found = item[starts]
        return found[np.add.reduceat(covers, starts) >= least * self.words[found]]

    def matches(self, text: str | None, least: float) -> list[tuple[int, float]]:
        """Items of which at least the share ``least`` is tiled by the text."""
        words = word_ids((text or "").encode().lower().split())
        out = []
        for k in self.candidates(np.unique(run_ids(words, self.shortest)), least).tolist():
            share = tiled_words(words, self.items[k], self.shortest) / len(self.items[k])
            if share >= least:
                out.append((k, share))
        return out


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, shortest: int = 5,
                      least: float = 0.6) -> DataFrame:
    """``doc_id, item_id, coverage`` for each document that holds a benchmark item.

    ``coverage`` is the share, at least ``least``, of the item's words in runs of
    ``shortest`` or more words that the document shares, A-Z in lower case.  Items of
    fewer than ``shortest`` words, null and empty texts match nothing.  The benchmark is
    taken in blocks of bounded size, with one pass over the documents for each.
    """
    texts = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    types = [documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType]
    schema = f"doc_id {types[0].simpleString()}, item_id {types[1].simpleString()}, coverage double"
    found = None
    for block in range(blocks):
        items = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()

        def find(batches: Iterator[pa.RecordBatch], items: pa.Table = items) -> Iterator[pa.RecordBatch]:
            seeds, ids = Seeds(items["text"].to_pylist(), shortest), items["item_id"].combine_chunks()
            for batch in batches:
                rows = [(row, k, share) for row, text in enumerate(batch["text"])
                        for k, share in seeds.matches(text.as_py(), least)]
                at, which, shares = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), ids.take(pa.array(which, pa.int64())),
                     pa.array(shares, pa.float64())], ["doc_id", "item_id", "coverage"])

        # Written at once, so that only one block is held at a time.
        some = stored(documents.select("doc_id", "text").mapInArrow(find, schema), "benchmark-matches")
        found = some if found is None else found.union(some)
    return found


def flag_contaminated(documents: DataFrame, benchmark: DataFrame, shortest: int = 5,
                      least: float = 0.6) -> DataFrame:
    """Every document with the benchmark items that it holds.

    Returns ``doc_id``, ``contaminated``, ``item_ids`` (ascending) and ``coverage`` (the
    highest share, 0 without items), one row for each input row.  Rows that share a
    ``doc_id`` share their items; a row without one is never flagged.
    """
    found = benchmark_matches(documents, benchmark, shortest, least).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"))
