"""Ordered per-series operators that stay parallel when one series is huge.

A window partitioned only by the series key (``city``) sorts each series in
one task, so a megacity holding a third of all rows would pin one executor.
These operators partition by ``(key, time bucket)`` instead. Buckets are cut
by row count, not by duration, so that each holds about ``rows_per_bucket``
rows however unevenly they are spread in time; quiet cities get one bucket, a
busy city gets many, and a crowded minute is cut between its rows. What a bucket
needs from others is copied into it, so the results are exactly those of an
unbucketed window, and each window runs once:

* the nearest as-of join adds, to every bucket, the last right-side row of
  any earlier bucket and the first of any later bucket (two rows per bucket);
* trailing row windows get the last few rows of earlier buckets as context.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import epoch_seconds
from airshed.session import ensure_checkpoint_dir

BUCKET = "_bucket"
CONTEXT = "_context"  # marks rows copied from earlier buckets

# Rows per (key, bucket) partition before a key is split in time. A task sorts one bucket
# with all columns in memory, at 1 to 2 KB for each row.
DEFAULT_ROWS_PER_BUCKET = 500_000

# Rows are counted in slices of this many seconds before they are grouped into buckets.
SLICE_SECONDS = 60
# Crowded slices are cut by a sample with about this many rows for each bucket.
SAMPLE_ROWS = 64

# Largest derived table broadcast to every executor, in rows and in bytes of its text form.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Write a small derived table to the checkpoint folder; broadcast it only if its size is proven small.

    Above ``max_rows`` or ``max_bytes`` it is returned unhinted, and joins shuffle it.
    Nothing stays cached.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    size = kept.agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    small = size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes
    return F.broadcast(kept) if small else kept


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def assign_buckets(frames: list[DataFrame], keys: list[str], ts: str,
                   rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
                   ids: list[str] | None = None) -> tuple[list[DataFrame], bool]:
    """Add a ``_bucket`` column to each frame, using one time grid per key for all frames.

    Returns the frames and whether any key was split into several buckets. A key
    of up to ``rows_per_bucket`` rows stays whole; if all do, no join is added.
    The rows of a larger key are counted per minute, and a new bucket starts
    whenever their running total passes a multiple of ``rows_per_bucket``. A minute
    that holds more rows than that is cut between its rows, at times and ids taken
    from a sample. ``ids`` names each frame's column that orders equal times; rows of
    the first frame with one time may then lie in several buckets, those of the other
    frames lie in the first of these. Without ``ids`` no minute is cut, and
    ``rows_per_bucket=None`` never splits.
    """
    whole = [f.withColumn(BUCKET, F.lit(0).cast("long")) for f in frames]
    if rows_per_bucket is None:
        return whole, False
    time_slice = F.floor(epoch_seconds(F.col(ts)) / SLICE_SECONDS)
    names = ids or [None] * len(frames)
    times = _union_all([f.select(*keys, time_slice.alias("_slice"), F.col(ts).alias("_at"),
                                 (F.col(name) if name else F.lit(None).cast("long")).alias("_id"))
                        for f, name in zip(frames, names)])
    large = times.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_bucket)
    if large.isEmpty():
        return whole, False
    ensure_checkpoint_dir(times.sparkSession)
    per_key = Window.partitionBy(*keys)
    earlier = F.sum("_n").over(per_key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    sampled = F.pmod(F.xxhash64("_at", "_id"), F.lit(max(1, rows_per_bucket // SAMPLE_ROWS))) == 0
    counts = (times.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .withColumns({"_all": F.sum("_n").over(per_key), "_earlier": earlier})
              .where(F.col("_all") > rows_per_bucket)
              .select(*keys, "_slice", (F.col("_n") > rows_per_bucket).alias("_crowded"),
                      F.floor(F.col("_earlier") / rows_per_bucket).alias(BUCKET),
                      F.floor((F.col("_earlier") + F.col("_n")) / rows_per_bucket).alias("_next")).checkpoint())
    crowded = counts.where("_crowded") if ids else counts.where(F.lit(False))
    # Every so many rows of the sample a new bucket starts, up to the number that the next minute starts with.
    step = min(rows_per_bucket, SAMPLE_ROWS)
    cuts = times.where(sampled).join(crowded.select(*keys, "_slice"), [*keys, "_slice"]).groupBy(*keys, "_slice").agg(
        F.array_sort(F.collect_list(F.struct("_at", "_id"))).alias("_sample")).select(
        *keys, "_slice", F.filter("_sample", lambda _, i: (i + 1) % step == 0).alias("_cuts"))
    lookup = bounded_broadcast(counts.join(cuts, [*keys, "_slice"], "left").select(
        *keys, "_slice", BUCKET, F.slice("_cuts", F.lit(1), (F.col("_next") - F.col(BUCKET)).cast("int")).alias("_cuts")))

    def placed(frame: DataFrame, id_col: str | None) -> DataFrame:
        def passed(cut: Column) -> Column:
            before = cut["_at"] < F.col(ts)
            return before | ((cut["_at"] == F.col(ts)) & (cut["_id"] <= F.col(id_col))) if id_col else before

        inner = F.coalesce(F.size(F.filter("_cuts", passed)), F.lit(0))
        inner = F.when(F.col("_cuts").isNotNull(), inner).otherwise(0)
        return (frame.withColumn("_slice", time_slice).join(lookup, [*keys, "_slice"], "left")
                .withColumn(BUCKET, F.coalesce(F.col(BUCKET) + inner, F.lit(0)).cast("long")).select(*frame.columns, BUCKET))

    return [placed(f, names[0] if i == 0 else None) for i, f in enumerate(frames)], True


def with_context(rows: DataFrame, keys: list[str], ts: str, tiebreak: list[str], context: int) -> DataFrame:
    """Copy the last ``context`` rows before each bucket into it, with ``_context`` true.

    The copies are few and written once, so later steps see one plain table.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    part = [*keys, BUCKET]
    latest = Window.partitionBy(*part).orderBy(F.col(ts).desc(), *[F.col(c).desc() for c in tiebreak])
    row = F.struct(F.col(ts).alias("_o0"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak, 1)],
                   F.struct(*[c for c in rows.columns if c not in part]).alias("_row"))
    ends = (rows.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= context)
            .groupBy(*part).agg(F.array_sort(F.collect_list(row)).alias("_end")))
    # Every bucket listed holds a row, so this many buckets hold enough of them.
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(-context, -1)
    before = F.flatten(F.collect_list("_end").over(earlier))
    copies = (ends.withColumn("_end", before).select(*part, F.explode(F.slice(
        F.reverse("_end"), F.lit(1), F.lit(context))).alias("_copy")).select(*part, "_copy._row.*").checkpoint())
    return rows.withColumn(CONTEXT, F.lit(False)).unionByName(copies.withColumn(CONTEXT, F.lit(True)))


def nearest_asof(left: DataFrame, right: DataFrame, keys: list[str], ts: str,
                 right_order: list[str], right_cols: dict[str, str],
                 rows_per_bucket: int | None = DEFAULT_ROWS_PER_BUCKET,
                 keep_bucket: bool = False) -> DataFrame:
    """Left as-of join to the right row nearest in time within the same key.

    * no distance limit; an exact time match counts;
    * at equal distance before and after, the earlier right row wins;
    * among right rows sharing a timestamp (ordered by ``right_order``), a
      match at or before the left time takes the last, a later match the first;
    * every right column comes from the one chosen row (a NULL is never filled
      from a neighbour); keys without right rows get NULLs;
    * one output row per left row, duplicates included.

    ``right_cols`` maps output column name to right column name. The result
    keeps the left columns and is hash-partitioned by ``(keys, _bucket)``.
    """
    order = right_order[0]
    (left_b, right_b), split = assign_buckets([left, right], keys, ts, rows_per_bucket,
                                              [order, order] if order in left.columns else None)
    return nearest_asof_bucketed(left_b, right_b, keys, ts, right_order, right_cols, split,
                                 keep_bucket, [c for c in left.columns])


def nearest_asof_bucketed(left_b: DataFrame, right_b: DataFrame, keys: list[str], ts: str,
                          right_order: list[str], right_cols: dict[str, str], split: bool,
                          keep_bucket: bool = False, left_cols: list[str] | None = None) -> DataFrame:
    """``nearest_asof`` over frames already carrying ``_bucket`` (see ``assign_buckets``)."""
    left_cols = left_cols or [c for c in left_b.columns if c != BUCKET]

    order_names = [f"_o{i}" for i in range(len(right_order))]
    payload = F.struct(
        F.col(ts).alias("_ts"),
        *[F.col(c).alias(o) for c, o in zip(right_order, order_names)],
        *[F.col(src).alias(out) for out, src in right_cols.items()],
    )
    right_rows = right_b.select(
        *keys, BUCKET, F.col(ts), F.lit(0).alias("_side"),
        *[F.col(c).alias(o) for c, o in zip(right_order, order_names)],
        payload.alias("_r"),
    )
    payload_type = right_rows.schema["_r"].dataType

    left_rows = left_b.withColumn("_side", F.lit(1)).withColumn("_r", F.lit(None).cast(payload_type))
    carry_rows = _carry_rows(left_b, right_rows, keys, ts, order_names, payload_type) if split else []
    union = _union_all([left_rows, right_rows, *carry_rows])

    part = [*keys, BUCKET]
    asc = (Window.partitionBy(*part)
           .orderBy(F.col(ts).asc(), F.col("_side").asc(), *[F.col(o).asc() for o in order_names])
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    desc = (Window.partitionBy(*part)
            .orderBy(F.col(ts).desc(), F.col("_side").desc(), *[F.col(o).desc() for o in order_names])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (union.withColumn("_back", F.last("_r", ignorenulls=True).over(asc))
               .withColumn("_fwd", F.last("_r", ignorenulls=True).over(desc))
               .filter(F.col("_side") == 1))

    before = F.timestamp_diff("MICROSECOND", F.col("_back._ts"), F.col(ts))
    after = F.timestamp_diff("MICROSECOND", F.col(ts), F.col("_fwd._ts"))
    chosen = (F.when(F.col("_back").isNull(), F.col("_fwd"))
              .when(F.col("_fwd").isNull(), F.col("_back"))
              .when(before <= after, F.col("_back"))
              .otherwise(F.col("_fwd")))
    out_cols = [F.col(c) for c in left_cols] + [F.col(f"_m.{out}").alias(out) for out in right_cols]
    if keep_bucket:
        out_cols.append(F.col(BUCKET))
    return matched.withColumn("_m", chosen).select(*out_cols)


def _carry_rows(left_b: DataFrame, right_rows: DataFrame, keys: list[str], ts: str,
                order_names: list[str], payload_type) -> list[DataFrame]:
    """Per left bucket, the last right row of any earlier bucket and the first of any later one."""
    order_key = F.struct(F.col("_r._ts"), *[F.col(f"_r.{o}") for o in order_names])
    right_edges = (right_rows.groupBy(*keys, BUCKET)
                   .agg(F.max_by("_r", order_key).alias("_last_r"),
                        F.min_by("_r", order_key).alias("_first_r"),
                        F.lit(False).alias("_has_left")))
    left_buckets = (left_b.select(*keys, BUCKET).distinct()
                    .select(*keys, BUCKET,
                            F.lit(None).cast(payload_type).alias("_last_r"),
                            F.lit(None).cast(payload_type).alias("_first_r"),
                            F.lit(True).alias("_has_left")))
    edges = (right_edges.unionByName(left_buckets).groupBy(*keys, BUCKET)
             .agg(F.max("_last_r").alias("_last_r"), F.max("_first_r").alias("_first_r"),
                  F.max("_has_left").alias("_has_left")))
    up = Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = (edges.withColumn("_prev", F.last("_last_r", ignorenulls=True).over(up))
               .withColumn("_next", F.last("_first_r", ignorenulls=True).over(down))
               .filter(F.col("_has_left")))
    # Both carries come out of one pass over the small per-bucket table.
    carried = (carries.select(*keys, BUCKET, F.explode(F.array("_prev", "_next")).alias("_c"))
               .filter(F.col("_c").isNotNull()))
    carry_rows = [carried.select(
        *keys, BUCKET, F.col("_c._ts").alias(ts), F.lit(0).alias("_side"),
        *[F.col(f"_c.{o}").alias(o) for o in order_names], F.col("_c").alias("_r"))]
    return carry_rows


def _trend_columns(value: Column, w: Window, spans: tuple[int, ...]) -> dict[str, Column]:
    cols = {"_change": F.coalesce((value - F.lag(value, 1).over(w)).cast("double"), F.lit(0.0))}
    for span in spans:
        cols[f"_mean{span}"] = F.avg(value).over(w.rowsBetween(-(span - 1), Window.currentRow)).cast("double")
    return cols


def add_trailing_trends(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str],
                        value: str, change_col: str, mean_cols: dict[int, str],
                        bucketed: bool = True) -> DataFrame:
    """Per key, in (ts, tiebreak) order: change from the previous row (0 on the first)
    and trailing means over the last N rows (fewer at a series start).

    Rows count, not time. ``df`` must carry ``_bucket`` (see ``assign_buckets``).
    Unless every key is one bucket (``bucketed=False``), rows copied by ``with_context``
    complete the windows and are dropped; they are added here if ``df`` has none.
    """
    spans = tuple(sorted(mean_cols))
    if bucketed and CONTEXT not in df.columns:
        df = with_context(df, keys, ts, tiebreak, trend_context(mean_cols))
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts).asc(), *[F.col(c).asc() for c in tiebreak])
    cols = _trend_columns(F.col(value), w, spans)
    trends = df.withColumns({change_col: cols["_change"], **{name: cols[f"_mean{span}"] for span, name in mean_cols.items()}})
    return trends.where(~F.col(CONTEXT)).drop(CONTEXT) if bucketed else trends


def trend_context(mean_cols: dict[int, str]) -> int:
    """How many earlier rows the change and the trailing means look at."""
    return max(max(mean_cols) - 1, 1)
