"""Near-duplicate vectors by cosine, found through low-dimensional blocks.

Vectors are scaled to length 1 and rotated, which keeps distances and spreads
them evenly over the dimensions. A cosine of at least c means a squared distance
of at most 2 - 2c. Cut into blocks of dimensions, a pair that close must stay
within its proportional share of that budget in one block at least. Each block is
range-joined under its share: vectors are sorted by the coordinate of the block that
varies most, and only those within reach of each other there are compared. Every
candidate of any block is checked by its cosine in double precision.

The joins run on pairs of tiles of vectors in numpy. Equal vectors are compared
once. Of a pair of tiles only sums leave the task: for each vector its number of
links and one link that holds its group together.

Vectors that are null, zero, or hold a null or non-finite component link with
nothing, nor do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import connected_components, join_labels
from airshed.session import ensure_checkpoint_dir

BLOCKS = 4
STRIP = 128


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random rotation, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def candidates(a: np.ndarray, b: np.ndarray, budget: float, blocks: int = BLOCKS) -> np.ndarray:
    """Which rows of ``a`` and ``b`` stay within a block's share of the squared distance in any block."""
    found = np.zeros((len(a), len(b)), dtype=bool)
    edges = np.linspace(0, a.shape[1], min(blocks, a.shape[1]) + 1).astype(int)
    for start, end in zip(edges, edges[1:]):
        x, y = a[:, start:end], b[:, start:end]
        share = budget * (end - start) / a.shape[1] + 1e-5  # single precision decides nothing by itself
        axis = int(y.var(axis=0).argmax())
        rows, columns = x[:, axis].argsort(), y[:, axis].argsort()
        x, y = x[rows], y[columns]
        firsts = np.arange(0, len(x), STRIP)
        lasts = np.minimum(firsts + STRIP, len(x)) - 1
        reach = np.sqrt(share)
        lows = np.searchsorted(y[:, axis], x[firsts, axis] - reach)
        highs = np.searchsorted(y[:, axis], x[lasts, axis] + reach, side="right")
        # |x - y|^2 <= share, with the terms of x and y moved into the product
        x = np.hstack((x, np.ones((len(x), 1), x.dtype), -0.5 * (x * x).sum(1, keepdims=True)))
        y = np.hstack((y, -0.5 * (y * y).sum(1, keepdims=True), np.ones((len(y), 1), y.dtype)))
        for first, last, low, high in zip(firsts, lasts, lows, highs):
            if low < high:
                close = x[first:last + 1] @ y[low:high].T
                some = np.flatnonzero(close.max(axis=1) >= -0.5 * share)  # few rows have any candidate
                i, j = np.nonzero(close[some] >= -0.5 * share)
                found[rows[first + some[i]], columns[low + j]] = True
    return found


def tile_links(a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, least: float,
               same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles of unit vectors: each vector's number, and group labels.

    Both results cover the rows of ``a``, then those of ``b`` unless it is the same tile.
    """
    turn = rotation(a.shape[1])
    turned_a, turned_b = (a @ turn).astype(np.float32), (b @ turn).astype(np.float32)
    offset = 0 if same else len(a)
    labels = np.arange(offset + len(b))
    links = np.zeros(len(labels), dtype=np.int64)
    found = candidates(turned_a, turned_b, 2 - 2 * least)
    if same:
        np.fill_diagonal(found, False)
    for top in range(0, len(a), STRIP):
        near = found[top:top + STRIP]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        linked = near[np.ix_(rows, columns)] & (a[rows + top] @ b[columns].T >= least)
        links[rows + top] += linked @ copies_b[columns]
        if not same:
            links[columns + offset] += copies_a[rows + top] @ linked
        i, j = np.nonzero(linked)
        join_labels(labels, rows[i] + top, columns[j] + offset)
    return links, labels


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay in range
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return pd.DataFrame({"width": [vectors.shape[1]], "part": [group["part"].iloc[0]], "vectors": [vectors.tobytes()],
                         "ids": [group["first_id"].to_numpy(np.int64).tobytes()],
                         "copies": [group["copies"].to_numpy(np.int64).tobytes()]})


def link_vectors(embeddings: DataFrame, least: float = 0.9, tile: int = 4096) -> DataFrame:
    """Links of every vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers.
    ``n_links`` counts the other rows with a cosine of at least ``least``,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept``
    says that it is the vector's own. A row without ``vec_id`` has no links.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(usable, vector).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    parts = -(-distinct.count() // tile) or 1
    tiles = distinct.withColumn("width", F.size("vector")).withColumn(
        "part", F.pmod(F.xxhash64("first_id"), F.lit(parts)).cast("int")).groupBy("width", "part").applyInPandas(
        _pack, "width int, part int, vectors binary, ids binary, copies binary").checkpoint()
    left = tiles.select(*[F.col(c).alias(f"{c}_a") for c in ("part", "vectors", "ids", "copies")], "width",
                        F.explode(F.sequence("part", F.lit(parts - 1))).alias("part"))
    pairs = left.join(tiles, ["width", "part"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids_a, ids_b, copies_a, copies_b = (np.frombuffer(x, dtype=np.int64) for x in (
                    pair.ids_a, pair.ids, pair.copies_a, pair.copies))
                same = pair.part_a == pair.part
                links, labels = tile_links(
                    np.frombuffer(pair.vectors_a).reshape(-1, pair.width),
                    np.frombuffer(pair.vectors).reshape(-1, pair.width), copies_a, copies_b, least, same)
                ids = ids_a if same else np.concatenate((ids_a, ids_b))
                linked = np.flatnonzero(links)
                yield pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]], "links": links[linked]})

    found = pairs.mapInPandas(compare, "a long, b long, links long").checkpoint()
    groups = connected_components(found.select("a", "b"))
    about = distinct.join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("first_id") == F.col("a"), "left")
    about = about.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(about, F.col("vector") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
