"""Exact token counts of every prefix of a text under a byte-pair vocabulary.

Byte-pair merging gives a sequence of tokens exactly when it would leave every two
neighbouring tokens apart.  So the last token of each prefix is the one token that ends
there and stays apart from the last token of the prefix before it, and the count is that
prefix's count plus one: a dynamic programme over prefixes, which answers how long a
text is and where to cut it for a budget without encoding it again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geospot.llm.pieces import CHUNKS, REMEMBERED, SPACE, Merges, Vocabulary, kept


class PrefixCounter(Merges):
    """Maps a chunk of text to the token counts of its prefixes, from one character on."""

    def __missing__(self, chunk: str) -> Sequence[int]:
        # last[k]: the last token of the first k characters; counts[k]: how many they have.
        last, counts, known, apart = [""], [0], 0, self.apart
        for end, (length, token) in self.automaton.iter(chunk):
            if end < known:
                continue
            while known < end:
                # A character that ends no token is spelled in bytes.
                last.append(chunk[known])
                counts.append(counts[known] + len(chunk[known].encode()))
                known += 1
            start = end + 1 - length
            if apart(last[start], token):
                last.append(token)
                counts.append(counts[start] + 1)
                known += 1
        for character in chunk[known:]:
            counts.append(counts[-1] + len(character.encode()))
        self[chunk] = found = bytes(counts[1:]) if counts[-1] < 256 else tuple(counts[1:])
        return found

    def measure(self, text: str | None, limit: int) -> tuple[int, int]:
        """Tokens of a text, and how many of its characters fit into ``limit`` tokens."""
        if not text:
            return 0, 0
        if len(self) > REMEMBERED:
            self.clear()
        chunks = CHUNKS.findall(" " + text.replace(SPACE, " "))
        counts = [self[chunk][-1] for chunk in chunks]
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        before = np.cumsum([0, *counts])
        k = int(np.searchsorted(before, limit, "right")) - 1
        inside = [n for n, tokens in enumerate(self[chunks[k]], 1) if before[k] + tokens <= limit]
        return total, max(0, sum(map(len, chunks[:k])) + max(inside, default=0) - 1)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int = 4096) -> DataFrame:
    """Token counts of whole texts and where each must be cut to fit ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_in_limit``
    (characters of the longest prefix that fits), one row for each input row.  A null or
    empty text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(PrefixCounter, vocabulary)
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = np.array([counter.measure(text, limit) for text in texts], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([len((text or "").encode()) for text in texts], pa.int64()),
                pa.array(found[:, 0]),
                pa.array(found[:, 0] > limit),
                pa.array(found[:, 1]),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_in_limit"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean, chars_in_limit bigint")
