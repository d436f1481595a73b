"""Cut texts into pieces of token ids under a byte-level BPE vocabulary.

Ids travel as little-endian unsigned 32-bit integers in one binary value, which
training jobs read without parsing. The vocabulary is a rank file: one token a
line, in base64, with its id. Strings that look like special tokens are ordinary
text, and a null text is an empty one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How these vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space would exhaust the splitter's stack.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{20000,}")
ID_BYTES = 4


def read_ranks(file: str) -> dict[bytes, int]:
    """Token ids by the bytes they stand for."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts as packed ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        ids, done = [], 0
        for run in LONG_BLANKS.finditer(text or ""):
            # A run is split before its last character, which may belong to the next word.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[done:run.start()])
            ids += self.encoding._encode_single_piece(text[run.start():end])
            done = end
        return np.array(ids + self.encoding.encode_ordinary((text or "")[done:]), dtype="<u4")


def cut_texts(documents: DataFrame, rank_file: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, each text closed by ``end_id``.

    A document that fits stays whole. A longer one is cut so that all pieces but the
    first are full. The result has ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids``; other columns are dropped. A
    task holds the ids of 500 documents at a time beside its batch of texts.
    """
    ranks = read_ranks(rank_file)

    def cut(ids: np.ndarray) -> list[bytes]:
        ids = np.append(ids, np.uint32(end_id)).astype("<u4")
        first = (len(ids) - 1) % capacity + 1
        return [ids[max(at, 0):at + capacity].tobytes() for at in range(first - capacity, len(ids), capacity)]

    @F.pandas_udf("array<binary>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks)
        for texts in batches:
            for start in range(0, len(texts), 500):  # the ids of few documents are held at a time
                yield pd.Series([cut(encoder.encode(text)) for text in texts.iloc[start:start + 500]], dtype=object)

    first = F.length(F.col("_pieces")[0]) / ID_BYTES
    return documents.select("doc_id", pieces("text").alias("_pieces")).select(
        "doc_id", first.cast("long").alias("_first"), F.posexplode("_pieces").alias("piece", "ids")).select(
        "doc_id", "piece",
        F.when(F.col("piece") > 0, F.col("_first") + (F.col("piece") - 1) * capacity).otherwise(0).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"), "ids")
