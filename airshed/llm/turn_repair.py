"""Repair chat conversations so that user and assistant take turns, with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns without text and repeated turns go; turns whose
text breaks off cost a little to keep. ``turn_search`` finds the edits.

Turns are put in order once and written. Conversations are then cut into runs of at
most 64 turns, so that a very long one is searched by many tasks. Only its runs'
routes meet in one place, without any text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.turn_search import join_routes, routes
from airshed.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
RUN_BITS = 6  # a run holds at most 2 to this power of turns


def line_up(turns: DataFrame) -> DataFrame:
    """Turns with their long ``place``: by conversation, then ``turn`` (nulls first), role and text.

    Texts of one turn number and role that agree in 200 characters are ordered by
    hash. A null role or text is an empty one.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    kept = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The last two keys only spread copies of one turn over several ranges.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(200)), F.xxhash64("text"), F.col("_copy")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = kept.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(parts, *order)
    return dealt.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("_copy").checkpoint()


def find_faults(lined_up: DataFrame) -> DataFrame:
    """Add each turn's first ``fault``: ``blank``, ``duplicate`` (role and text came before), ``truncated`` or null."""
    end = F.rtrim("text", F.lit(SPACE))
    checked = lined_up.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), "role",
                              F.sha2("text", 256).alias("_text"), F.right(end, F.lit(1)).alias("_last"))
    # Places are unique, so this join has no hot key however often a turn is repeated.
    first = checked.where("_last != ''").groupBy("conv_id", "role", "_text").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("_first"))
    fault = F.when(F.col("_last") == "", "blank").when(F.col("_first").isNull(), "duplicate").when(
        ~F.col("_last").isin(".", "!", "?"), "truncated")
    return checked.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def _runs(faults: DataFrame) -> DataFrame:
    """One row for each run: its turns as letters, its counts, and whether it opens or closes its conversation."""
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    cut = faults.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", code.alias("code"), letter.alias("letter")))).alias("_turns"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"))
    order = Window.partitionBy("conv_id").orderBy("run")
    return cut.select(
        "*", F.col("_turns")[0]["place"].alias("place"), F.array_join("_turns.code", "").alias("codes"),
        F.array_join("_turns.letter", "").alias("letters")).drop("_turns").select(
        "*", F.lag("run").over(order).isNull().alias("first"), F.lead("run").over(order).isNull().alias("last"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest edits.

    ``gaps`` counts turn numbers missing between the least and the greatest, ``illegal``
    neighbouring turns whose roles don't follow each other; ``blank``, ``duplicate`` and
    ``truncated`` count faults. ``cost`` and ``edits`` describe the repair, ``runs`` holds
    its parts: ``place`` of the first turn, ``start`` within all edits, and ``edits``.
    """
    @F.pandas_udf("string")
    def search(codes: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([";".join(" ".join(map(str, route)) for route in routes(*run)) for run in zip(codes, first, last)])

    def read(route: str) -> tuple[int, int, int, str]:
        before, after, cost, edits = route.split(" ")
        return int(before), int(after), int(cost), edits

    @F.pandas_udf("cost long, edits array<string>")
    def join_up(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([join_routes([list(map(read, run.split(";"))) for run in runs]) for runs in found],
                            columns=["cost", "edits"])

    pairs = sum((F.length("letters") - F.length(F.replace("letters", F.lit(pair), F.lit(pair[0])))
                 for pair in ("su", "ua", "au")), F.lit(0))
    # A fixed number of partitions: the search takes long for its few bytes, which must not be merged into one task.
    parts = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searched = _runs(faults).repartition(parts, "conv_id", "run").select(
        "*", (F.length("letters") - 1 - pairs).alias("illegal"), search("codes", "first", "last").alias("routes"))
    counts = ("blank", "duplicate", "truncated", "illegal", "numbers")
    ends = F.struct("run", "place", "routes", "low", "high", F.left("letters", F.lit(1)).alias("opens"),
                    F.right("letters", F.lit(1)).alias("closes"))
    joined = searched.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(ends)).alias("_runs"), *[F.sum(name).alias(name) for name in counts],
        F.min("low").alias("low"), F.max("high").alias("high"))
    # Neighbouring runs may share a turn number, and their ends may not follow each other.
    meet = F.zip_with(F.slice("_runs", F.lit(1), F.size("_runs") - 1), F.slice("_runs", F.lit(2), F.size("_runs") - 1),
                      lambda a, b: F.struct((a["high"] == b["low"]).alias("same"),
                                            (~F.concat(a["closes"], b["opens"]).isin("su", "ua", "au")).alias("illegal")))
    planned = joined.withColumn("_meet", meet).withColumn("_plan", join_up("_runs.routes"))
    number = F.col("numbers") - F.size(F.filter("_meet", lambda m: m["same"]))
    starts = F.transform(F.col("_plan.edits"), lambda _, i: F.aggregate(
        F.slice("_plan.edits", F.lit(1), i), F.lit(0).cast("long"), lambda total, edits: total + F.length(edits)))
    return planned.select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - number, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.col("illegal") + F.size(F.filter("_meet", lambda m: m["illegal"]))).alias("illegal"),
        "_plan.cost", F.translate(F.array_join("_plan.edits", ""), "JS", "IR").alias("edits"),
        F.arrays_zip(F.col("_runs.place").alias("place"), starts.alias("start"), F.col("_plan.edits").alias("edits")).alias("runs"))


def apply_repairs(lined_up: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``number`` (their order; deleted turns leave gaps), ``role`` and ``text``."""
    runs = plans.select("conv_id", F.explode("runs").alias("run")).select("conv_id", "run.*")
    edits = runs.select("*", F.posexplode(F.split("edits", "")).alias("at", "edit")).where("edit NOT IN ('D', '')")
    passed = F.length(F.translate(F.substring(F.col("edits"), F.lit(1), F.col("at")), "IJ", ""))
    new = F.col("edit").isin("I", "J")
    # Inserted turns match no place; distinct negative ones keep them apart in the join.
    placed = edits.select("conv_id", (F.col("start") + F.col("at")).alias("number"), "edit", F.when(
        new, -1 - F.abs(F.xxhash64("place", "at") % 2 ** 40)).otherwise(F.col("place") + passed).alias("place"))
    role: Column = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant")
    return placed.join(lined_up.select("place", "role", "text"), "place", "left").select(
        "conv_id", "number", F.coalesce(role, "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations, as ``apply_repairs`` returns them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    dropped. Turns without a ``conv_id`` form one conversation.
    """
    lined_up = line_up(turns)
    return apply_repairs(lined_up, plan_repairs(find_faults(lined_up)))
