"""Encode texts as the ids of a SentencePiece BPE vocabulary, and decode them.

Instead of merging pairs step by step, the encoder keeps for every prefix of a
word the one piece that its encoding ends with. An automaton proposes all pieces
that end at a place; the right one is the piece whose left neighbour, the last
piece of the prefix before it, would stay apart from it under the merge rules.
Reading the table from the end gives the ids. Words are encoded once for each
worker's cache.

Characters outside the vocabulary become their UTF-8 bytes. A null text is an
empty one, and an empty text has no ids.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank within pieces


@dataclass
class Vocabulary:
    """Pieces with their merge scores, byte pieces, and what the merge rules make of them."""

    pieces: list[str]
    scores: dict[str, float]
    byte_ids: list[int]
    ids: dict[str, int] = field(default_factory=dict)
    usable: list[str] = field(default_factory=list)


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [i for i in range(len(pieces))
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if model.unk_id() in byte_ids:
        raise ValueError("the model has no byte pieces")
    vocabulary = Vocabulary(pieces, {pieces[i]: model.get_score(i) for i in plain}, byte_ids,
                            {pieces[i]: i for i in plain})
    if any(SPACE in piece[1:] and piece.strip(SPACE) for piece in vocabulary.scores):
        raise ValueError("the model has pieces that span several words")
    # Some pieces are never reached by merging; an encoding cannot hold them.
    vocabulary.usable = [piece for piece in vocabulary.scores
                         if not piece.startswith(SPACE * 2) and merge(piece, vocabulary.scores) == [piece]]
    return vocabulary


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Join the adjacent parts that form the best-scored piece, leftmost first, until none do."""
    parts = list(text)
    while len(parts) > 1:
        best, at = max((scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == float("-inf"):
            break
        parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
    return parts


class Encoder:
    """Encodes texts; keeps the words it has seen, up to a fixed number of them."""

    CACHED_WORDS, CACHED_PAIRS = 250_000, 250_000

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.usable:
            self.automaton.add_word(piece, (vocabulary.ids[piece], len(piece)))
        self.automaton.make_automaton()
        # Where no piece holds a line break, lines are words of their own.
        self.line_start = "\n" if any("\n" in piece for piece in vocabulary.usable) else " \n"
        self.words: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.space = vocabulary.ids[SPACE]
        self.run = lru_cache(maxsize=256)(self._run)

    def _stay_apart(self, left: int, right: int) -> bool:
        a, b = self.vocabulary.pieces[left], self.vocabulary.pieces[right]
        if len(self.apart) >= self.CACHED_PAIRS:
            self.apart.clear()
        known = self.apart[left << 32 | right] = merge(a + b, self.vocabulary.scores) == [a, b]
        return known

    def _word(self, word: str) -> bytes:
        """Ids of a word, as packed 32-bit integers."""
        last, apart = [-1] * (len(word) + 1), self.apart
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before >= 0:
                    fits = apart.get(before << 32 | piece)
                    if not (self._stay_apart(before, piece) if fits is None else fits):
                        continue
                last[end + 1] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece < 0:  # a character without a piece
                ids += [self.vocabulary.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.vocabulary.pieces[piece])
        return array("i", reversed(ids)).tobytes()

    def _run(self, length: int) -> list[int]:
        """Ids of consecutive blanks that belong to no word."""
        # Pieces of blanks tie in score, so the leftmost pair always merges first.
        done: list[str] = []
        for _ in range(length):
            done.append(SPACE)
            while len(done) > 1 and done[-2] + done[-1] in self.vocabulary.scores:
                done[-2:] = [done[-2] + done[-1]]
        return [self.vocabulary.ids[piece] for piece in done]

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        words = text.replace(SPACE, " ").replace("\n", self.line_start).split(" ")
        known = self.words
        try:
            packed = b"".join([known[word] for word in words])
        except KeyError:
            if len(known) >= self.CACHED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word if word[:1] == "\n" and self.line_start != "\n" else SPACE + word)
            packed = b"".join([known[word] for word in words])
        ids = np.frombuffer(packed, dtype=np.int32)
        return self._join_blanks(ids) if "" in words else ids

    def _join_blanks(self, ids: np.ndarray) -> np.ndarray:
        blank = np.concatenate(([False], ids == self.space, [False]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        parts, done = [], 0
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start > 1:
                parts += [ids[done:start], np.array(self.run(end - start), dtype=np.int32)]
                done = end
        return np.concatenate([*parts, ids[done:]])


def piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each id stands for in a decoded text; control pieces stand for nothing."""
    raw = [piece.replace(SPACE, " ").encode() if piece in vocabulary.ids else b"" for piece in vocabulary.pieces]
    for byte, i in enumerate(vocabulary.byte_ids):
        raw[i] = bytes([byte])
    return raw


def decode(ids: list[int], raw: list[bytes]) -> str:
    """The text of the ids, without the blank that encoding puts in front."""
    return b"".join([raw[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (an array of ints) of every document.

    The vocabulary is read on the driver and sent along with the tasks.
    """
    vocabulary = read_vocabulary(model_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pd.Series([encoder.encode(one) for one in texts], dtype=object)

    return documents.select("doc_id", encode(text).alias("ids"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of encoded documents."""
    raw = piece_bytes(read_vocabulary(model_file))

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([decode(own.tolist(), raw) for own in ids], dtype=object)

    return encoded.select("doc_id", "ids", texts("ids").alias("text"))


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of every document, both made in one task."""
    vocabulary = read_vocabulary(model_file)

    @F.pandas_udf("ids array<int>, text string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, raw = Encoder(vocabulary), piece_bytes(vocabulary)
        for texts in batches:
            for start in range(0, len(texts), 500):  # ids and texts of few documents are held at a time
                ids = [encoder.encode(text) for text in texts.iloc[start:start + 500]]
                yield pd.DataFrame({"ids": ids, "text": [decode(own.tolist(), raw) for own in ids]})

    return documents.select("doc_id", encoded("text").alias("_encoded")).select("doc_id", "_encoded.*")


def round_trip_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every document, and keep digests alone, so that no ids leave the task.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, comma-joined) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    vocabulary = read_vocabulary(model_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, raw = Encoder(vocabulary), piece_bytes(vocabulary)
        names = [str(i) for i in range(len(raw))]
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text).tolist()
                rows.append((len(ids), hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(decode(ids, raw).encode("utf-8", "replace")).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("_digests")).select("doc_id", "_digests.*")
