"""Running totals over a whole table in a given order, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import ensure_checkpoint_dir


def running_totals(frame: DataFrame, order: list[str | Column], value: str, output: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one.

    The table is range-partitioned by ``order`` and written to the checkpoint
    folder, so that one hot key spreads over many ranges. Each range is summed
    in a window of its own; only one total for each range reaches the driver.
    Rows that tie in ``order`` get their totals in any order. ``value`` is a
    long without nulls.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = frame.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = dict(dealt.groupBy("_range").agg(F.sum(value)).collect())
    starts, total = [], 0
    for part in range(max(sums, default=0) + 1):
        starts.append(total)
        total += sums.get(part, 0)
    before = F.get(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("_range"))
    window = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn(output, F.sum(value).over(window) + before).drop("_range")
