"""Pack pieces of text into as few training sequences of a fixed capacity as possible.

Pieces are dealt into shares of bounded size with like mixes of lengths, and packed
there by best-fit decreasing. A share's lengths also give a lower bound on its sequences,
the largest that a family of dual feasible functions proves. A share that meets
its bound is done but for its emptiest sequence. One that misses it gives up the
pieces of all sequences with room left. Pieces given up by different shares are
dealt anew and packed again, until one share holds them all or a deal saves nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.byte_bpe import cut_texts
from airshed.session import ensure_checkpoint_dir

SHARE = 8192  # pieces packed together, on average
ROUNDING = 20  # rounding functions tried for a lower bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item by best-fit decreasing; ``lengths`` lie in 1 to ``capacity``."""
    sizes, counts = np.unique(-lengths, return_counts=True)
    roomy: dict[int, list[int]] = {}  # bins by the room left in them
    runs, bins = [], 0  # items of one length that go into one bin: bin, how many, first offset, length
    for size, count in zip((-sizes).tolist(), counts.tolist()):
        # A bin that takes an item is the best fit for the next one until it is too full.
        for room in sorted(room for room in roomy if room >= size):
            filled = roomy[room]
            while filled and count:
                took = min(room // size, count)
                runs.append((filled[-1], took, capacity - room, size))
                roomy.setdefault(room - took * size, []).append(filled.pop())
                count -= took
            if not filled:
                del roomy[room]
        while count:
            took = min(capacity // size, count)
            runs.append((bins, took, 0, size))
            roomy.setdefault(capacity - took * size, []).append(bins)
            bins, count = bins + 1, count - took
    where, took, first, size = np.array(runs, dtype=np.int64).reshape(-1, 4).T
    nth = np.arange(len(lengths)) - np.repeat(np.cumsum(took) - took, took)
    order = np.argsort(-lengths, kind="stable")
    found, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    found[order] = np.repeat(where, took)
    offsets[order] = np.repeat(first, took) + nth * np.repeat(size, took)
    return found, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of the lengths can go below.

    A dual feasible function maps lengths so that those of any one bin still sum to
    at most the capacity, so the mapped total is a bound. Each function here first
    keeps only whole shares of the capacity (or the length itself), then, for some
    threshold, counts lengths that leave less room than it as full and those below
    it as nothing. Running sums over the lengths cover all thresholds at once.
    """
    size = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    up_to = np.cumsum(counts)
    low = np.arange(capacity // 2 + 1)
    best = 0.0
    for shares in range(ROUNDING + 1):
        parts = (shares + 1) * size
        mapped = np.where(parts % capacity == 0, size, parts // capacity * capacity / shares) if shares else size
        total = np.cumsum(mapped * counts)
        middle = total[capacity - low] - total[low] + (mapped * counts)[low]
        best = max(best, (middle + capacity * (up_to[-1] - up_to[capacity - low])).max())
    return math.ceil(best / capacity - 1e-9)


def pack(pieces: DataFrame, capacity: int, share: int = SHARE, deals: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a long column ``length``.

    Sequences are filled from offset 0 without gaps. Their ids are unique, in no
    order. Pieces without a length from 1 to ``capacity`` fit nowhere; both columns
    are null for them. All other columns stay, repeated rows are packed like any
    others, and existing columns of the two names are replaced. ``deals`` limits how
    often given-up pieces are packed again; all are packed in any case. A task holds
    about ``share`` pieces with all their columns.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    kept = pieces.drop("sequence_id", "offset")
    # The numbers are written with the rows, so that lost executors cannot change them.
    numbered = kept.withColumn("_piece", F.monotonically_increasing_id()).checkpoint()
    short = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    placed = F.when(F.col("length") == capacity, F.col("_piece"))
    done = numbered.where(~short).select(*kept.columns, placed.alias("sequence_id"),
                                         F.when(placed.isNotNull(), 0).cast("long").alias("offset"))
    waiting, used = numbered.where(short), None
    waiting = waiting.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})

    for deal in range(deals + 1):
        shares = math.ceil(waiting.count() / share)
        if not shares:
            return done
        last = shares == 1 or deal == deals

        def pack_share(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy(np.int64)
            bins, offsets = best_fit(lengths, capacity)
            room = capacity - np.bincount(bins, lengths).astype(np.int64)
            gap = len(room) > fewest_bins(lengths, capacity)
            given_up = room > 0 if gap else np.arange(len(room)) == room.argmax()
            first = np.full(len(room), np.iinfo(np.int64).max)
            np.minimum.at(first, bins, rows["_piece"].to_numpy(np.int64))
            return rows.assign(sequence_id=first[bins], offset=offsets, _open=given_up[bins] & (not last))

        # Random hands of about one share's size are sorted by length and dealt out in turn.
        hand = F.pmod(F.xxhash64("_piece", F.lit(deal)), F.lit(shares))
        turn = F.row_number().over(Window.partitionBy("_hand").orderBy("length", "_piece"))
        dealt = waiting.withColumn("_hand", hand).withColumn("_share", (turn + F.col("_hand")) % shares).drop("_hand")
        packed = dealt.groupBy("_share").applyInPandas(
            lambda rows: pack_share(rows.drop(columns="_share")), waiting.withColumn("_open", F.lit(True)).schema).checkpoint()
        now, open_now = packed.where("offset = 0").agg(F.count("*"), F.count_if("_open")).first()
        if used is not None and now >= used:  # the deal saved nothing: its pieces stay where they were
            return done.union(waiting.select(done.columns))
        done = done.union(packed.where("NOT _open").select(done.columns))
        waiting, used = packed.where("_open").drop("_open"), open_now
    return done


def pack_documents(documents: DataFrame, rank_file: str, capacity: int, end_id: int) -> DataFrame:
    """Training sequences of all documents: ``sequence_id``, ``ids`` and the ``doc_ids`` in their order.

    ``ids`` are packed as ``byte_bpe`` describes, at most ``capacity`` of them.
    """
    packed = pack(cut_texts(documents, rank_file, capacity, end_id), capacity)
    inner = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(inner.alias("_parts")).select(
        "sequence_id", F.expr("aggregate(_parts, cast('' AS binary), (all, one) -> concat(all, one.ids))").alias("ids"),
        F.col("_parts.doc_id").alias("doc_ids"))
