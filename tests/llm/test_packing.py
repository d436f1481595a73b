"""Token pieces and sequence packing on made-up texts, against the tokenizers library and proven bounds."""

import itertools
import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import byte_bpe, sequence_packing

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no vocabulary")


def fewest_by_search(lengths, capacity):
    """Try every way to deal the items into ever more bins."""
    for bins in range(len(lengths) + 1):
        if any(max(np.bincount(deal, lengths), default=0) <= capacity
               for deal in itertools.product(range(bins), repeat=len(lengths))):
            return bins


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_bound_never_passes_the_best_packing(lengths):
    lengths = np.array(lengths)
    bins, offsets = sequence_packing.best_fit(lengths, 12)
    best = fewest_by_search(lengths, 12)
    assert sequence_packing.fewest_bins(lengths, 12) <= best <= bins.max() + 1
    assert np.bincount(bins, lengths).max() <= 12
    for own in range(bins.max() + 1):
        inner = np.argsort(offsets[bins == own])
        assert offsets[bins == own][inner].tolist() == [0, *np.cumsum(lengths[bins == own][inner])[:-1]]


def test_bound_sees_items_that_cannot_share():
    assert sequence_packing.fewest_bins(np.array([7] * 9), 12) == 9
    assert sequence_packing.fewest_bins(np.array([], dtype=int), 12) == 0


@needs_ranks
def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    reference.encode_special_tokens = True
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    texts = ["", " ", "It's  a test,\n\n été 東京 \U0001f600<|endoftext|>", "a" + " \n" * 40_000 + "b", " " * 30_000,
             "x" + "\t" * 25_000 + " y", "z" * 100_000]
    for text in texts:
        assert encoder.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(None).tolist() == []


@needs_ranks
def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", "word " * 100, "word " * 5, "word " * 5, "other words here", "é" * 90, "end"]
    rows = [(i, text, 9, 9, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length long, offset int, sequence_id string")
    pieces = byte_bpe.cut_texts(documents, RANKS, 16, 2)
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    whole = {i: encoder.encode(text).tolist() + [2] for i, text in enumerate(texts)}
    found = {i: [] for i in whole}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(found[row.doc_id]) and row.length * 4 == len(row.ids)
        assert row.length == 16 or row.piece == 0
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == whole

    sequences = sequence_packing.pack_documents(documents, RANKS, 16, 2).collect()
    assert len(sequences) == math.ceil(sum(map(len, whole.values())) / 16)
    ids = [i for row in sequences for i in np.frombuffer(row.ids, "<u4").tolist()]
    assert sorted(ids) == sorted(i for own in whole.values() for i in own)


def test_shares_exchange_pieces_until_few_sequences_are_left(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 600).tolist()
    pieces = spark.createDataFrame([(1, n) for n in lengths + [None, 0, 101]], "doc_id long, length long")
    packed = sequence_packing.pack(pieces, 100, share=50).toPandas()
    left_out = packed[packed["sequence_id"].isna()]
    assert len(packed) == 603 and len(left_out) == 3
    used = packed.dropna().groupby("sequence_id")["length"].sum()
    # Each of the twelve shares may round its part of the lengths up to a whole sequence.
    assert used.max() <= 100 and len(used) <= sequence_packing.fewest_bins(np.array(lengths), 100) + 12


def test_no_pieces_give_no_sequences(spark):
    assert sequence_packing.pack(spark.createDataFrame([], "doc_id long, length long"), 100).count() == 0
