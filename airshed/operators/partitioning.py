"""Co-locate rows by key without letting a hot key fill one task."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows by ``keys`` with Spark's ``rebalance`` hint.

    Rows of a key stay together in few partitions (few files per key when
    written partitioned by it), while adaptive execution splits a partition
    that a hot key makes too large and merges small ones, sized by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", *keys)
