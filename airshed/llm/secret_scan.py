"""Find credentials in texts: known formats, and strings that look random.

Known formats are credential assignments, cloud access keys and long runs of
hex digits. Beyond them, every long unbroken string is scored by two
first-order Markov models over characters, one of random strings and one of
ordinary identifiers; strings whose log-likelihood ratio favours the random
model are reported too. Both models are counted from labelled samples.

Everything is built from column expressions. A null text holds nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.spans import let, matches

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
# An unbroken string long enough to judge by its characters.
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 6

# Code points from '+' to 'z' cover every character of a long string.
FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1


def _of_kind(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, by start, then in the order of ``KINDS``."""
    assigned = F.filter(matches(text, ASSIGNMENT),
                        lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(_of_kind(assigned, "assign", 0),
                                 _of_kind(matches(text, ACCESS_KEY), "access", 1),
                                 _of_kind(matches(text, HEX_RUN), "hex", 2)))


def labelled_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Long strings labelled by where they stand: ``value``, ``random``.

    A string with digits that is assigned to a credential name, or has the form
    of an access key or a hex digest, is an example of a random string. One of
    letters, hyphens and underscores alone, assigned to nothing, is an ordinary
    identifier. Other strings are left out.
    """
    named = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?$"
    strings = documents.select(F.explode(matches(F.col(text), LONG_STRING)).alias("s")).select(
        F.col("s.found").alias("value"), F.col("s.before").rlike(named).alias("named"))
    random = (F.col("value").rlike("[0-9]") & (
        F.col("named") | F.col("value").rlike(f"^(?:{ACCESS_KEY}|{HEX_RUN})$")))
    ordinary = ~F.col("named") & F.col("value").rlike("^[A-Za-z_-]+$")
    return strings.where(random | ordinary).select("value", random.alias("random"))


def character_ratios(samples: DataFrame, smoothing: float = 8.0) -> list[float]:
    """Log-likelihood ratio of each character pair, random over ordinary.

    ``samples`` has ``value`` and ``random``. The pairs are counted in Spark; at
    most two counts for each pair of the fixed alphabet reach the driver. Entry
    ``a * WIDTH + b`` is the ratio of character b after a. Without samples of
    either kind every ratio comes out near zero.
    """
    chars = F.split("value", "")
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.zip_with(
        F.slice(chars, 1, F.length("value") - 1), F.slice(chars, 2, F.length("value") - 1),
        lambda a, b: F.concat(a, b))).alias("pair"))
    counts = {True: [0.0] * WIDTH * WIDTH, False: [0.0] * WIDTH * WIDTH}
    for random, pair, n in pairs.groupBy("random", "pair").count().where(
            F.col("pair").rlike("^[+-z]{2}$")).collect():
        counts[random][(ord(pair[0]) - FIRST) * WIDTH + ord(pair[1]) - FIRST] = float(n)
    chances = []
    for table in (counts[True], counts[False]):
        # A pair's chance leans on how common its second character is in the same samples.
        common = [sum(table[b::WIDTH]) + 0.5 for b in range(WIDTH)]
        total = sum(common)
        rows = [sum(table[a * WIDTH:(a + 1) * WIDTH]) + smoothing for a in range(WIDTH)]
        chances.append([(n + smoothing * common[i % WIDTH] / total) / rows[i // WIDTH] for i, n in enumerate(table)])
    return [round(math.log(random) - math.log(ordinary), 4) for random, ordinary in zip(*chances)]


def random_strings(text: Column, ratios: list[float], least_ratio: float) -> Column:
    """Spans of the long strings whose summed log-likelihood ratio reaches ``least_ratio``."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
        return let(codes, lambda own: F.aggregate(
            F.zip_with(F.slice(own, 1, F.size(own) - 1), F.slice(own, 2, F.size(own) - 1),
                       lambda a, b: F.get(table, a * WIDTH + b)),
            F.lit(0.0), lambda total, x: total + x))

    # Digits alone are numbers, whatever the models say.
    return F.filter(matches(text, LONG_STRING),
                    lambda s: s["found"].rlike("[A-Za-z]") & (ratio(s["found"]) >= least_ratio))


def find_secrets(documents: DataFrame, ratios: list[float], least_ratio: float = 12.0,
                 text: str = "text", output: str = "secrets") -> DataFrame:
    """Add an array of spans (``start``, ``order``, ``end``, ``kind``), by start.

    Kinds are those of ``KINDS`` and ``random``. A column already named like the
    output is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumn(output, F.array_sort(F.concat(
        known_secrets(whole), _of_kind(random_strings(whole, ratios, least_ratio), "random", len(KINDS)))))
