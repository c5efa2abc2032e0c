"""Removal of long passages that occur more than once, in one text or in several.

Recompression names the words of all texts alike, round by round: a run of one symbol
becomes a new symbol, then each pair of a left and a right symbol does, where a hash of
the name settles the side.  So equal passages get equal symbols inside, wherever they
stand, and only a few at their borders depend on what surrounds them.  For each symbol
the words that it depends on are known, and they verify it: their fingerprint is its name.

Every window of 35 words is put under the smallest name whose words all lie in it, or
under its own fingerprint if there is none.  Equal windows share that name, and windows in
a row mostly do, too, so a text has far fewer groups of windows than words.  Where all
groups under a name that occurs again hold the same words, all their windows are repeated;
only under the other names, at the borders of passages, single windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.llm.store import stored
from geospot.llm.words import BASE, run_ids, scramble, span_ids, word_ids

ROUNDS = 4
#: Words that a task looks at together; a longer text is taken alone.
WORDS_AT_ONCE = 200_000
TEXT = ["doc_id", "text_hash"]


def recompress(ids: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the last round; each depends on the words from ``left`` up to ``right``."""
    names, left = ids, np.arange(len(ids))
    right = left + 1
    for turn in range(rounds):
        starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        ends = np.concatenate([starts[1:], [len(names)]])
        long = ends - starts > 1
        # Where a run ends is known only from its neighbours.
        left, right = left[np.maximum(starts - 1, 0)], right[np.minimum(ends, len(names) - 1)]
        names = names[starts]
        names[long] = scramble(names[long] + (ends - starts)[long].astype(np.uint64) * np.uint64(BASE))
        heads = scramble(names + np.uint64(turn)) & np.uint64(1) == 1
        pairs = np.flatnonzero(heads[:-1] & ~heads[1:])
        left = np.where(heads, left, left[np.maximum(np.arange(len(names)) - 1, 0)])
        right = np.where(heads, right[np.minimum(np.arange(len(names)) + 1, len(names) - 1)], right)
        names[pairs] = scramble(names[pairs] * np.uint64(BASE) + names[pairs + 1])
        stays = np.ones(len(names), bool)
        stays[pairs + 1] = False
        names, left, right = names[stays], left[stays], right[stays]
    return names, left, right


def anchors(ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the name it is put under, and which occurrence of it (or -1)."""
    _, left, right = recompress(ids)
    names = span_ids(ids, left, right - left)
    starts = np.arange(len(ids) - window + 1)
    low = np.searchsorted(left, starts)
    high = np.searchsorted(right, starts + window, "right")
    found = high > low

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(names[b] < names[a], b, a)

    # best[k][j]: the smallest of the 2 ** k symbols from j on.
    best = [np.arange(len(names))]
    while 1 << len(best) <= window:
        after = np.minimum(np.arange(len(names)) + (1 << len(best) - 1), len(names) - 1)
        best.append(smaller(best[-1], best[-1][after]))
    level = np.frexp((high - low)[found].astype(float))[1] - 1
    table = np.stack(best)
    place = np.full(len(starts), -1)
    place[found] = smaller(table[level, low[found]], table[level, high[found] - (1 << level)])
    return np.where(found, names[place], run_ids(ids, window)), place


def together(texts: list[str | None]) -> Iterator[tuple[range, list[np.ndarray]]]:
    """Word ids of some texts at a time: their positions in the list and their ids."""
    first, ids, size = 0, [], 0
    for k, text in enumerate(texts):
        ids.append(word_ids((text or "").encode().split()))
        size += len(ids[-1])
        if size >= WORDS_AT_ONCE or k == len(texts) - 1:
            yield range(first, k + 1), ids
            first, ids, size = k + 1, [], 0


def window_groups(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_hash, name, block, start, n``: ``n`` windows from ``start`` on under one name.

    ``block`` is the fingerprint of all their words.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        border = np.zeros(1, np.uint64)
        for batch in batches:
            for rows, ids in together(batch["text"].to_pylist()):
                sizes = np.array([len(i) + 1 for i in ids])
                firsts = np.cumsum(sizes) - sizes + 1
                words = np.concatenate([border, *(x for i in ids for x in (i, border))])
                if len(words) < window:
                    continue
                names, place = anchors(words, window)
                owner = np.repeat(np.arange(len(ids)), sizes)[:max(0, len(names) - 1)]
                start = np.arange(1, len(names)) - firsts[owner]
                names, place = names[1:], place[1:]
                inside = start + window <= sizes[owner] - 1
                at = np.flatnonzero(inside) + 1
                names, place, owner, start = names[inside], place[inside], owner[inside], start[inside]
                new = np.ones(len(names), bool)
                new[1:] = (place[1:] != place[:-1]) | (place[1:] < 0) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(names)))
                block = span_ids(words, at[first], n + window - 1)
                take = pa.array(owner[first] + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(take), batch["text_hash"].take(take),
                     pa.array(names[first].view(np.int64)), pa.array(block.view(np.int64)),
                     pa.array(start[first].astype(np.int32)), pa.array(n.astype(np.int32))],
                    [*TEXT, "name", "block", "start", "n"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(group, f"doc_id {kind}, text_hash bigint, name bigint, block bigint, start int, n int")


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_hash, start, words``: each window in ``groups`` and its fingerprint."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                windows = run_ids(word_ids(batch["text"][row].as_py().encode().split()), window)
                starts = np.concatenate([np.arange(g["start"], g["start"] + g["n"]) for g in batch["groups"][row].as_py()])
                take = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(take), batch["text_hash"].take(take), pa.array(starts.astype(np.int32)),
                     pa.array(windows[starts].view(np.int64))], [*TEXT, "start", "words"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select(*TEXT, "text", "groups").mapInArrow(
        expand, f"doc_id {kind}, text_hash bigint, start int, words bigint")


def occurring_again(rows: DataFrame, name: str) -> DataFrame:
    """The values of a column that more than one row has."""
    return rows.groupBy(name).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(name)


def drop_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Texts without the words of every window of words that starts anywhere else, too.

    Returns ``doc_id``, ``text`` (the words left, joined by single spaces), ``n_words``
    (before) and ``n_removed``, one row for each input row.  All occurrences go, also
    those that overlap, and rows that repeat a text count as occurrences.  A null text has
    no words.

    Every table that a larger one is joined with is stored first: Spark then knows its size
    and sends it to the tasks if it is small, instead of shuffling the larger one.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # A row without an id is told apart by its text alone.
    keyed = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1).cast(rows.schema["doc_id"].dataType)))
    groups = stored(window_groups(keyed, window), "window-groups")
    suspects = stored(groups.join(stored(occurring_again(groups, "name"), "names"), "name"), "suspects")
    mixed = stored(suspects.groupBy("name").agg(F.min("block").alias("low"), F.max("block").alias("high"))
                   .where("low < high").select("name"), "mixed-names")
    whole = suspects.join(mixed, "name", "left_anti").select(*TEXT, "start", "n")

    listed = F.collect_set(F.struct("start", "n"))
    unsettled = stored(suspects.join(mixed, "name").groupBy(*TEXT).agg(listed.alias("groups")), "unsettled")
    windows = stored(fingerprints(keyed.join(unsettled, TEXT), window), "windows")
    single = windows.join(stored(occurring_again(windows, "words"), "repeated-windows"), "words").select(
        *TEXT, "start", F.lit(1).alias("n"))
    found = stored(whole.union(single).groupBy(*TEXT).agg(listed.alias("repeats")), "repeats")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
                words = (text or "").encode().split()
                kept = words
                if repeats:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["start"] for r in repeats], 1)
                    np.add.at(change, [r["start"] + r["n"] + window - 1 for r in repeats], -1)
                    kept = [word for word, inside in zip(words, np.cumsum(change)) if not inside]
                texts.append(b" ".join(kept).decode())
                counts.append((len(words), len(words) - len(kept)))
            n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_removed)],
                ["doc_id", "text", "n_words", "n_removed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    same = F.coalesce(rows["doc_id"], F.lit(-1)) == found["doc_id"]
    return rows.join(found, same & (rows["text_hash"] == found["text_hash"]), "left").select(
        rows["doc_id"], "text", "repeats").mapInArrow(
        rewrite, f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
