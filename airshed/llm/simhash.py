"""Near duplicates by SimHash: 64-bit fingerprints compared exactly, block by block.

A fingerprint bit is set if it is set in more than half of the hashes of a text's
word shingles. Distinct fingerprints are sorted by their population counts into
blocks. Two fingerprints within a radius of each other cannot differ by more than
that in any sum of population counts, so only pairs of blocks that are close
enough in them are compared, with exclusive-or and bit counts in numpy.

Copies share a fingerprint and are compared once. A pair of blocks yields at most
one link for each fingerprint, enough to hold its groups together, never all
pairs. A null text is an empty one; texts without words have fingerprint zero and
are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import connected_components, join_labels
from airshed.session import ensure_checkpoint_dir

SEED = 42
HALF = 32  # population counts are taken of both halves of a fingerprint


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text; words are parted by ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for block in range(0, len(hashes), 65536):
        part = hashes[block:block + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""
    return documents.select("doc_id", fingerprint_of("text", shingle).alias("fingerprint"))


def fingerprint_of(text: str, shingle: int = 4) -> Column:
    """The fingerprint of a text column, as a long."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def block_links(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together the groups which pairs within the radius form between two blocks."""
    items = a if same else np.concatenate((a, b))
    offset = 0 if same else len(a)
    labels = np.arange(len(items))
    for top in range(0, len(a), 32):
        near = np.bitwise_count(a[top:top + 32, None] ^ b[None, :]) <= radius
        rows, columns = np.nonzero(near)
        if len(rows):
            join_labels(labels, rows + top, columns + offset)
    linked = np.flatnonzero(labels != np.arange(len(items)))
    return items[linked], items[labels[linked]]


def fingerprint_links(distinct: DataFrame, radius: int, block: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``radius`` bits of each other.

    They connect exactly the fingerprints that chains of such pairs connect.
    Blocks hold about ``block`` fingerprints with equal population counts of both
    halves; a block meets those blocks alone whose counts differ by no more than
    the radius in all.
    """
    side = HALF + 1
    high, low = F.shiftrightunsigned("fingerprint", HALF), F.col("fingerprint").bitwiseAND((1 << HALF) - 1)
    counted = distinct.select("fingerprint", (F.bit_count(high) * side + F.bit_count(low)).cast("int").alias("cell"))
    # At most one size for each of the 33 x 33 pairs of counts.
    parts = [0] * side * side
    for cell, n in counted.groupBy("cell").count().collect():
        parts[cell] = -(-n // block)
    parts_of = F.split(F.lit(",".join(map(str, parts))), ",").cast("array<int>")
    blocks = counted.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.get(parts_of, F.col("cell"))).cast("int"))
    blocks = blocks.groupBy("cell", "part").agg(F.collect_list("fingerprint").alias("items")).checkpoint()

    steps = [(i, j) for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if abs(i) + abs(j) <= radius]
    near = F.filter(F.transform(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps]),
                                lambda s: F.when((F.floor(F.col("cell") / side) + s["i"]).between(0, HALF)
                                                 & (F.col("cell") % side + s["j"]).between(0, HALF),
                                                 F.col("cell") + s["i"] * side + s["j"])),
                    lambda cell: cell >= F.col("cell"))
    left = blocks.select("cell", "part", F.col("items").alias("left"), F.explode(near).alias("cell_b")).where(
        F.get(parts_of, F.col("cell_b")) > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.get(parts_of, F.col("cell_b")) - 1)).alias("part_b")).where(
        "cell_b > cell OR part_b >= part")
    right = blocks.select(F.col("cell").alias("cell_b"), F.col("part").alias("part_b"), F.col("items").alias("right"))
    pairs = left.join(right, ["cell_b", "part_b"]).select(
        "left", "right", F.expr("cell = cell_b AND part = part_b").alias("same"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other, same in zip(batch["left"], batch["right"], batch["same"]):
                a, b = block_links(np.asarray(one, dtype=np.int64).view(np.uint64),
                                   np.asarray(other, dtype=np.int64).view(np.uint64), radius, same)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (a long), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits reach, the document's own included.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    reached = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    linked = reached.join(distinct, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "first_id")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(lowest, "component").select("fingerprint", "component_id")
    groups = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
