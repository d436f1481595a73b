"""Mix the sources of a corpus so that each contributes its target share of words.

Weighted fair queueing: the documents of each source are shuffled and queued,
repeated if the target asks for more than the source has. Each copy gets a
virtual finish time, the words its source has queued up to its end divided by
the source's target. Copies are range-sorted by finish time over all sources and
taken until the total budget is used up, at which point every source is near its
target.

Everything is built from DataFrame operations. A null text has no words. Rows
that agree in ``doc_id``, ``source`` and size are one entry of the queue and are
taken equally often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Add ``place`` and ``target`` to a table with ``source`` and ``source_size``, a row for each source.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words between them. No target exceeds ``most`` times its
    source's size; what a source cannot take is shared by the others by weight.

    With sources sorted by limit over weight, the first whose limit exceeds its
    share of what the earlier ones left sets the level for all later ones.
    """
    placed = running_totals(
        sources.withColumn("_one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()], "_one", "place")
    pattern = F.array(*[F.lit(int(w)).cast("long") for w in weights])
    limited = placed.drop("_one").withColumn(
        "_weight", F.get(pattern, ((F.col("place") - 1) % len(weights)).cast("int"))).withColumn(
        "_limit", F.col("source_size") * most)
    order = [F.col("_limit") / F.col("_weight"), F.col("place")]
    filled = running_totals(running_totals(limited, order, "_limit", "_limits"), order, "_weight", "_weights")
    total = filled.agg(F.sum("source_size").alias("words"), F.sum("_weight").alias("weight")).first()
    words, weight = total["words"] or 0, total["weight"] or 0
    level = (F.lit(words * share) - (F.col("_limits") - F.col("_limit"))) / (
        F.lit(weight) - (F.col("_weights") - F.col("_weight")))
    found = filled.where(F.col("_limit") >= level * F.col("_weight")).agg(
        F.min_by(level, F.struct("_weights", "place"))).first()[0]
    target = F.col("_limit").cast("double")
    if found is not None:
        target = F.least(target, F.lit(float(found)) * F.col("_weight"))
    return filled.withColumn("target", target).drop("_weight", "_limit", "_limits", "_weights")


def mix_sources(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``. The result has one row
    for each of its rows: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (both of its source, in words), ``copies`` and ``taken``, the
    words taken in all. ``seed`` sets the shuffle; equal input gives equal output.
    """
    entries = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy(
        "doc_id", "source", "size").agg(F.count("*").alias("_rows")).withColumn("_words", F.col("size") * F.col("_rows"))
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "size")
    queued = running_totals(entries, [F.col("source").asc_nulls_last(), shuffled, F.col("doc_id")], "_words", "_end")
    sizes = queued.groupBy("source").agg(
        F.sum("_words").alias("source_size"), F.min(F.col("_end") - F.col("_words")).alias("start"))
    sources = source_targets(sizes, weights, share, most).checkpoint()
    joined = queued.alias("q").join(sources.alias("s"), F.col("q.source").eqNullSafe(F.col("s.source"))).select(
        "q.*", "s.source_size", "s.target", "s.place", (F.col("q._end") - F.col("s.start")).alias("_done"))

    # The finish times of a document's copies; without words to take there is no target to divide by.
    finishes = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda copy: F.coalesce(
        F.try_divide(F.col("_done") + copy * F.col("source_size"), F.col("target")), F.lit(0.0)))
    lined_up = running_totals(joined.where("_words > 0").select(
        F.explode(finishes).alias("finish"), "place", "_words"), ["finish", "place"], "_words", "_sum")
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    last = lined_up.where(F.col("_sum") <= budget + 0.5).agg(F.max(F.struct("finish", "place"))).first()[0]
    finish, place = last or (-1.0, 0)
    taken = F.filter(finishes, lambda at: (at < finish) | ((at == finish) & (F.col("place") <= place)))
    return joined.withColumn("copies", F.size(taken)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))).alias("_row")).drop("_row")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``documents``.

    ``options`` are those of ``mix_sources``.
    """
    times = mix_sources(documents, **options).groupBy("doc_id", "source", "size").agg(F.first("copies").alias("copies"))
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.source").eqNullSafe(F.col("m.source"))
            & (word_count(F.col("d.text")) == F.col("m.size")))
    return documents.alias("d").join(times.where("copies > 0").alias("m"), same).select(
        "d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies"))).alias("_copy")).drop("_copy")
