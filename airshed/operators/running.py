"""Running totals in value order, spread over many tasks however many rows one key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.series import bounded_broadcast
from airshed.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, keys: list[str], order: str, sums: list[str]) -> DataFrame:
    """Replace each of ``sums`` by its total over the key's rows up to and including this one.

    Rows are unique in (keys, order). They are cut into ranges of even size; each range
    adds up its own rows and starts from the totals of the ranges before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    part = [*keys, "_range"]
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*part).agg(*[F.sum(c).alias(c) for c in sums])
              .select(*part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in sums]))
    within = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({c: F.sum(c).over(within) for c in sums}).join(bounded_broadcast(starts), part).withColumns(
        {c: F.col(c) + F.col(f"_start_{c}") for c in sums}).select(*df.columns)
