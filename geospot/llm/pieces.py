"""Texts as word pieces of a SentencePiece vocabulary, and back, without loss.

The pieces of a text are those that byte-pair merging leaves, as SentencePiece gives them
for such a vocabulary: scores say which pair merges first, so they are never added up.
Merging leaves a sequence of pieces exactly when it would keep every two neighbours apart.
An Aho-Corasick automaton over the pieces reads the text once; at each position its output
links give every piece that ends there, and the one that stays apart from the piece before
it is the last piece of the text up to there.  No piece holds a newline, a space after another character or a full stop after a letter, so
a text is cut there first and repeated words are looked up.  Characters outside the
vocabulary become byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Marks that no piece holds right after a letter; superscript two is none here, for "²." is a piece.
MARKS = ",.!?;:"
LETTER = r"[^\W\d_²]"
#: Leading spaces with the letters before a mark or else with all up to the next space, the
#: same without spaces, or a newline.
CHUNKS = re.compile(rf" *{LETTER}++(?=[{MARKS}])| +[^ \n]*|[^ \n]+|\n")
#: Distinct chunks that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with plain spaces; ``byte_ids[b]`` is the piece of byte ``b``."""

    digest: str
    ids: dict[str, int] = field(compare=False)
    scores: dict[str, float] = field(compare=False)
    byte_ids: list[int] = field(compare=False)

    def texts(self) -> dict[int, bytes]:
        """The bytes that each piece stands for."""
        known = {i: piece.encode() for piece, i in self.ids.items()}
        return known | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece ``.model`` file that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids = {}, {}, [-1] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece.replace(SPACE, " ")
            if "\n" in piece or " " in piece.lstrip(" ") or re.search(f"{LETTER}[{MARKS}]", piece):
                raise ValueError(f"pieces that span words or marks are not supported: {piece!r}")
            ids[piece], scores[piece] = i, model.get_score(i)
    if -1 in byte_ids:
        raise ValueError("the vocabulary has no byte pieces")
    return Vocabulary(hashlib.sha256(model.serialized_model_proto()).hexdigest(), ids, scores, byte_ids)


def piece_automaton(values: dict[str, object]) -> ahocorasick.Automaton:
    """Finds, for each position of a text, the values of all pieces that end there."""
    automaton = ahocorasick.Automaton()
    for piece, value in values.items():
        automaton.add_word(piece, value)
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=2)
def kept(make: Callable[[Vocabulary], dict], vocabulary: Vocabulary) -> dict:
    """``make(vocabulary)``, kept for the later tasks of this Python worker."""
    return make(vocabulary)


class Merges(dict):
    """Maps chunks of text to what is known of their pieces; finds which pieces stay apart."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.scores = vocabulary.scores
        self.automaton = piece_automaton({piece: (len(piece), piece) for piece in vocabulary.ids})
        self.apart = lru_cache(1 << 19)(self._apart)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: join the best pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _apart(self, left: str, right: str) -> bool:
        if left and left + right in self.scores:
            return False
        return self.merged(left + right) == ([left, right] if left else [right])


class Encoder(Merges):
    """Maps a chunk of text to the ids of its pieces, as int32 bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        self.ids, self.byte_ids = vocabulary.ids, vocabulary.byte_ids

    def __missing__(self, chunk: str) -> bytes:
        # last[k]: the last piece of the first k characters, or a character spelled in bytes.
        last, apart = [""], self.apart
        for end, (length, piece) in self.automaton.iter(chunk):
            if end + 1 < len(last):
                continue
            last += chunk[len(last) - 1:end]
            if apart(last[end + 1 - length], piece):
                last.append(piece)
        last += chunk[len(last) - 1:]
        out, k = [], len(chunk)
        while k:
            piece = last[k]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in reversed(piece.encode())]
            k -= len(piece)
        self[chunk] = found = np.array(out[::-1], np.int32).tobytes()
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; a space is put before the first word, as in training."""
        if not text:
            return np.empty(0, np.int32)
        if len(self) > REMEMBERED:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, CHUNKS.findall(" " + text))), np.int32)


def decode(ids: np.ndarray, texts: dict[int, bytes]) -> str:
    """The text that was encoded."""
    return b"".join(map(texts.__getitem__, ids.tolist())).decode()[1:]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of every text, checked by decoding them again.

    Returns ``doc_id``, ``piece_ids`` (array of int), ``n_pieces`` and ``lossless`` (the
    ids decode to the same text), one row for each input row.  A null or empty text has
    no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = kept(Encoder, vocabulary), vocabulary.texts()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                plain = [text or "" for text in part["text"].to_pylist()]
                ids = [encoder.encode(text) for text in plain]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([decode(i, texts) == text for i, text in zip(ids, plain)], pa.bool_()),
                ], ["doc_id", "piece_ids", "n_pieces", "lossless"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, n_pieces bigint, lossless boolean")
