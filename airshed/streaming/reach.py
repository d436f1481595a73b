"""How far new readings reach: which days' features they change, and which days those are built from.

Every micro-batch adds to a small index of how many readings each city has on each
day. A new pollution reading changes the trends of the next few readings of its city;
a new weather reading may be the nearest one for pollution readings up to its
neighbours in time. Counting readings between days tells which days that can touch,
on both sides, so no other day is read or written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from airshed.operators.series import bounded_broadcast

SLOTS = 8  # cities are stored in this many parts of each day, and a changed part is replaced whole
DAY_COUNTS = StructType([StructField("city", StringType()), StructField("date", DateType()),
                         StructField("n_air", LongType()), StructField("n_weather", LongType())])


def slot(city: Column) -> Column:
    return F.pmod(F.xxhash64(city), F.lit(SLOTS)).cast("int")


def _both(air: DataFrame, weather: DataFrame) -> DataFrame:
    return air.select("city", "timestamp", F.lit(True).alias("is_air")).unionByName(
        weather.select("city", "timestamp", F.lit(False).alias("is_air"))).withColumn("date", F.to_date("timestamp"))


def count_days(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings of either kind per city and day."""
    return _both(air, weather).groupBy("city", "date").agg(
        F.count_if("is_air").alias("n_air"), F.count_if(~F.col("is_air")).alias("n_weather"))


def touched_days(air_new: DataFrame, weather_new: DataFrame, air: DataFrame, weather: DataFrame) -> DataFrame:
    """Days with new readings, and how many readings of their kind lie beyond the outermost new ones.

    ``air`` and ``weather`` are all landed readings; only those of the touched days are read.
    """
    is_air, ts = F.col("is_air"), F.col("timestamp")
    new = bounded_broadcast(_both(air_new, weather_new).groupBy("city", "date").agg(
        F.max(F.when(is_air, ts)).alias("last_air"), F.min(F.when(~is_air, ts)).alias("first_weather"),
        F.max(F.when(~is_air, ts)).alias("last_weather")))
    dates = [row[0] for row in new.select("date").distinct().collect()]
    landed = _both(air.where(F.col("date").isin(dates)), weather.where(F.col("date").isin(dates)))
    return landed.join(new, ["city", "date"]).groupBy("city", "date").agg(
        F.max(F.col("last_air").isNotNull()).alias("new_air"), F.max(F.col("last_weather").isNotNull()).alias("new_weather"),
        F.count_if(is_air & (ts > F.col("last_air"))).alias("air_after"),
        F.count_if(~is_air & (ts < F.col("first_weather"))).alias("weather_before"),
        F.count_if(~is_air & (ts > F.col("last_weather"))).alias("weather_after"))


def changed_days(counts: DataFrame, touched: DataFrame, context: int) -> DataFrame:
    """City days whose stored features may change.

    ``counts`` holds every day of the touched cities, ``context`` says how many
    earlier readings a pollution reading's trends look at.
    """
    order = Window.partitionBy("city").orderBy("date")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    days = counts.join(touched, ["city", "date"], "left").withColumns({
        "air": F.coalesce(F.sum("n_air").over(earlier), F.lit(0)),
        "weather": F.coalesce(F.sum("n_weather").over(earlier), F.lit(0))})
    # Positions of the outermost new readings among all readings of the city.
    last_air = F.when(F.col("new_air"), F.col("air") + F.col("n_air") - F.col("air_after"))
    first_weather = F.when(F.col("new_weather"), F.col("weather") + F.col("weather_before"))
    last_weather = F.when(F.col("new_weather"), F.col("weather") + F.col("n_weather") - F.col("weather_after"))
    reached = (F.col("new_air") | F.col("new_weather")
               | (F.col("air") - F.max(last_air).over(earlier) < context)
               | (F.min(first_weather).over(later) == F.col("weather") + F.col("n_weather"))
               | (F.max(last_weather).over(earlier) == F.col("weather")))
    return days.withColumn("changed", F.coalesce(reached, F.lit(False))).where("changed AND n_air > 0").select("city", "date")


def needed_days(counts: DataFrame, context: int) -> DataFrame:
    """Add ``need_air`` and ``need_weather``: whether a day's readings shape the features of a ``changed`` day."""
    order = Window.partitionBy("city").orderBy("date")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    days = counts.withColumns({"air": F.coalesce(F.sum("n_air").over(earlier), F.lit(0)),
                               "weather": F.coalesce(F.sum("n_weather").over(earlier), F.lit(0))})
    changed, air_end, weather_end = F.col("changed"), F.col("air") + F.col("n_air"), F.col("weather") + F.col("n_weather")
    need_air = changed | (F.min(F.when(changed, F.col("air"))).over(later) - air_end < context)
    need_weather = (changed | (F.min(F.when(changed, F.col("weather"))).over(later) == weather_end)
                    | (F.max(F.when(changed, weather_end)).over(earlier) == F.col("weather")))
    return days.select("city", "date", "changed", F.coalesce(need_air, F.lit(False)).alias("need_air"),
                       F.coalesce(need_weather, F.lit(False)).alias("need_weather"))


class Landing:
    """Raw readings of a stream as they landed, by day, with their day counts."""

    def __init__(self, spark: SparkSession, folder: str, air_schema: StructType, weather_schema: StructType) -> None:
        self.spark, self.folder = spark, folder
        self.schemas = {"air": air_schema, "weather": weather_schema}

    def add(self, air: DataFrame, weather: DataFrame, batch_id: int) -> None:
        """Store one micro-batch. A replayed batch replaces its own files."""
        for name, rows in (("air", air), ("weather", weather)):
            (rows.withColumns({"date": F.to_date("timestamp"), "batch_id": F.lit(batch_id).cast("long")})
             .hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date", "batch_id").parquet(f"{self.folder}/{name}"))
        count_days(air, weather).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/days/batch_id={batch_id}")

    def read(self, name: str) -> DataFrame:
        schema = StructType([*self.schemas[name].fields, StructField("date", DateType()), StructField("batch_id", LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def day_counts(self) -> DataFrame:
        return self.spark.read.schema(DAY_COUNTS).parquet(f"{self.folder}/days").groupBy("city", "date").agg(
            F.sum("n_air").alias("n_air"), F.sum("n_weather").alias("n_weather"))

    def history_for(self, changed: DataFrame, context: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The readings that shape the features of ``changed`` city days, and the changed days themselves.

        Both reads are filtered by ``date``, so untouched days are not opened.
        """
        marked = self.day_counts().join(changed.select("city").distinct(), "city", "left_semi").join(
            changed.withColumn("changed", F.lit(True)), ["city", "date"], "left").fillna(False, ["changed"])
        days = needed_days(marked, context).where("need_air OR need_weather").checkpoint()
        found = []
        for name in ("air", "weather"):
            needed = days.where(f"need_{name}").select("city", "date")
            dates = [row[0] for row in needed.select("date").distinct().collect()]
            found.append(self.read(name).where(F.col("date").isin(dates)).join(
                bounded_broadcast(needed), ["city", "date"], "left_semi"))
        return found[0], found[1], days.where("changed").select("city", "date")


def whole_parts(changed: DataFrame, counts: DataFrame) -> DataFrame:
    """All city days with pollution readings in the stored parts that hold a changed one."""
    parts = bounded_broadcast(changed.select("date", slot(F.col("city")).alias("slot")).distinct())
    return counts.where("n_air > 0").withColumn("slot", slot(F.col("city"))).join(
        parts, ["date", "slot"], "left_semi").select("city", "date")


def replace_parts(rows: DataFrame, table: str) -> None:
    """Replace the (date, slot) parts present in ``rows`` and leave the others untouched."""
    (rows.withColumns({"date": F.to_date("timestamp"), "slot": slot(F.col("city"))})
     .hint("rebalance", "date", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "slot").parquet(table))
