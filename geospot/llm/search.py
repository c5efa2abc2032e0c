"""Ranked word search over all documents, for many queries at once.

Which of a query's terms a document holds is a mask with one bit for each term.  A task
groups its documents by mask with bit operations on the terms' posting lists.  The highest
counts of the terms in a mask bound the score of all its documents, so masks are taken from
the highest bound down, only their documents are scored, and the search ends when no mask
left can reach the best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geospot.llm.store import stored

#: Bytes of a term as they are compared; all others, which become blanks, stand between terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Query text that is searched in one pass over the documents.
BLOCK_BYTES = 4 << 20
MASK_BITS = 32
SCALE = 1000
LENGTH_PERCENT = 75


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first one to before its last one."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: all terms of a text, and those of the vocabulary with their counts."""
    shared, size = documents.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [terms(text.as_py()) for text in part["text"]]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                numbers = np.fromiter((number(term, -1) for some in found for term in some), np.int64, lengths.sum())
                keys = np.repeat(np.arange(len(found)) * size, lengths) + numbers
                keys, counts = np.unique(keys[numbers >= 0], return_counts=True)
                owner, known = np.divmod(keys, size)
                borders = pa.array(np.searchsorted(owner, np.arange(len(found) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(lengths),
                    pa.ListArray.from_arrays(borders, pa.array(known, pa.int32())),
                    pa.ListArray.from_arrays(borders, pa.array(counts, pa.int32())),
                ], ["doc_id", "length", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, length bigint, terms array<int>, counts array<int>")


class Block:
    """Some documents in the order of their ids, to look up by term and by document."""

    def __init__(self, batch: pa.RecordBatch, documents: int, total: int) -> None:
        batch = batch.take(pc.sort_indices(batch["doc_id"], null_placement="at_end"))
        self.ids = batch["doc_id"]
        self.borders = batch["terms"].offsets.to_numpy()
        self.terms = batch["terms"].values.to_numpy()
        counts = batch["counts"].values.to_numpy().astype(np.int64)
        self.documents = np.repeat(np.arange(len(batch)), np.diff(self.borders))
        longer = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["length"].to_numpy() * documents // total
        #: How much a document's count of a term adds, before the term's weight.
        self.parts = SCALE ** 3 * counts // (SCALE * counts + 8 * longer[self.documents])
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.by_term]

    def masks(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mask's number of each document, and the bound of each mask."""
        first = np.searchsorted(self.sorted_terms, numbers)
        last = np.searchsorted(self.sorted_terms, numbers, "right")
        lists = [self.by_term[a:b] for a, b in zip(first, last)]
        most = np.array([self.parts[some].max(initial=0) for some in lists]) * weights
        mask, bounds = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for at in range(0, len(lists), MASK_BITS):
            bits = np.zeros(len(self.ids), np.int64)
            for bit, some in enumerate(lists[at:at + MASK_BITS]):
                bits[self.documents[some]] |= 1 << bit
            keys, new = np.unique(mask << MASK_BITS | bits, return_inverse=True)
            held = keys[:, None] >> np.arange(len(lists[at:at + MASK_BITS])) & 1
            bounds = bounds[keys >> MASK_BITS] + held @ most[at:at + MASK_BITS]
            mask = new
        return mask, bounds

    def best(self, numbers: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, k: int,
             least: int) -> list[tuple[int, object]]:
        """The ``k`` highest scores from ``least`` on with their ids; of equal ones the smallest ids.

        ``weight_of`` has the weights by term, 0 for those that are not asked for.
        """
        mask, bounds = self.masks(numbers, weights)
        members, sizes = np.argsort(mask, kind="stable"), np.bincount(mask, minlength=len(bounds))
        ends = np.cumsum(sizes)
        order, at = np.argsort(-bounds, kind="stable"), 0
        reached = np.cumsum(sizes[order])
        chosen, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while at < len(order) and bounds[order[at]] >= max(least, 1):
            # Twice as many documents as so far, in whole masks.
            until = max(at + 1, int(np.searchsorted(reached, 2 * len(chosen) + k, "right")))
            some = order[at:until]
            some = some[bounds[some] >= max(least, 1)]
            more = members[ranges(ends[some] - sizes[some], ends[some])]
            first, last = self.borders[more], self.borders[more + 1]
            places = ranges(first, last)
            found = np.zeros(len(more) + 1, np.int64)
            found[1:] = np.cumsum(last - first)
            sums = np.concatenate([[0], np.cumsum(weight_of[self.terms[places]] * self.parts[places])])
            chosen = np.concatenate([chosen, more])
            scores = np.concatenate([scores, sums[found[1:]] - sums[found[:-1]]])
            kept = np.lexsort((chosen, -scores))[:k]
            if len(kept) == k:
                least = max(least, int(scores[kept[-1]]))
            at = until
        kept = [i for i in np.lexsort((chosen, -scores))[:k] if scores[i] >= max(least, 1)]
        return [(int(scores[i]), self.ids[int(chosen[i])].as_py()) for i in kept]


def by_rank(found: tuple[int, object]) -> tuple:
    """Higher scores first, then smaller ids; a missing id comes last."""
    score, doc_id = found
    return (-score, True, 0) if doc_id is None else (-score, False, doc_id)


def weights_of(held: dict[int, int], documents: int, size: int) -> np.ndarray:
    """The weight of each term by how many of the documents hold it."""
    counts = np.zeros(size)
    counts[list(held)] = list(held.values())
    return np.floor(SCALE * np.log((2 * documents + 2) / (2 * counts + 1))).astype(np.int64)


def search_block(documents: DataFrame, queries: list[tuple[str, str]], k: int) -> DataFrame:
    """``query, doc_id, score``: at least the ``k`` best documents for each (key, text) of ``queries``."""
    texts = [terms(text) for _, text in queries]
    vocabulary = {term: number for number, term in enumerate(dict.fromkeys(t for some in texts for t in some))}
    made = stored(postings(documents, vocabulary), "postings")
    n, total = made.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = made.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = weights_of({row["term"]: row["count"] for row in held}, n, len(vocabulary))
    asked = []
    for (key, _), some in zip(queries, texts):
        numbers, repeats = np.unique(np.array([vocabulary[t] for t in some], np.int64), return_counts=True)
        asked.append((key, numbers, weights[numbers] * repeats))
    shared = documents.sparkSession.sparkContext.broadcast(asked)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in shared.value]
        weight_of, kind = np.zeros(len(weights), np.int64), None
        for batch in batches:
            block, kind = Block(batch, n, max(total, 1)), batch["doc_id"].type
            for at, (_, numbers, own) in enumerate(shared.value):
                weight_of[numbers] = own
                least = best[at][-1][0] if len(best[at]) == k else 1
                best[at] = sorted(best[at] + block.best(numbers, own, weight_of, k, least), key=by_rank)[:k]
                weight_of[numbers] = 0
        rows = [(key, doc_id, score) for (key, *_), some in zip(shared.value, best) for score, doc_id in some]
        if rows:
            keys, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(ids, kind), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return made.mapInArrow(find, f"query string, doc_id {kind}, score bigint")


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query's text best.

    Returns ``item_id, rank, doc_id, score`` for every row of ``queries`` (``item_id, text``)
    with ``rank`` from 1 on; documents without any of its terms are left out, so a null or
    empty text finds nothing.  Rare terms weigh more, and further repeats of a term in a
    document, above all in a long one, add less and less.  Of documents with equal scores the smaller ``doc_id``
    comes first, a null one last; rows that share an id are searched as documents of their
    own.  Queries are taken in blocks of bounded size, with one pass over the documents for each.
    """
    items = queries.select("item_id", F.sha2("text", 256).alias("query"), "text").where("text <> ''")
    texts = items.select("query", "text").distinct()
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = None
    for block in range(blocks):
        some = [(row["query"], row["text"])
                for row in texts.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()]
        ranked = search_block(documents, some, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked = stored(ranked, "found")
        found = ranked if found is None else found.union(ranked)
    return items.select("item_id", "query").join(found, "query").select("item_id", "rank", "doc_id", "score")
