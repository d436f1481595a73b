"""Document fingerprints from the words that follow common words.

Each occurrence of an anchor (a very common word) gives a signature: the anchor
and the next content words. Boilerplate without running sentences leaves few
signatures, so the set of them marks a text's own prose. The start of a text
counts as an anchor too, with chains of every length, so that short texts have
signatures to compare. Where no anchor comes for long, as in code, lists and
other languages, further content words start chains too. Sets are compared by
Jaccard similarity; the sizes of two sets bound it from above, which spares most
comparisons.

A null text is an empty one and has the empty fingerprint.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Common function words of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from has have in is it its of on or that the this to was were which with
    als am auf aus bei das dem den der des die ein eine einem einen einer es für im ist mit nicht sich sie und von zu
    au aux ce dans des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con de del el en es la las lo los no para por que se su un una y
""".split())
CHAIN = 3
LONG = 20  # content words after an anchor from which on each further one counts as an anchor
_WORD = re.compile(r"\w+")


def signatures(text: str | None, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """The sorted 32-bit hashes of a text's distinct signatures."""
    words = _WORD.findall((text or "").lower())
    content: list[str] = []
    starts = []
    for word in words:
        if word in anchors:
            starts.append((word, len(content)))
        else:
            content.append(word)
    if not content:  # anchors alone, or nothing; \\w leaves out signs, which still tell texts apart
        return np.array([zlib.crc32(" ".join(words or text.split()).encode("utf-8", "replace"))] if text else [],
                        dtype=np.uint32)
    hashes = [zlib.crc32(" ".join((word, *content[at:at + chain])).encode("utf-8", "replace"))
              for word, at in starts if at < len(content)]
    edges = [0, *[at for _, at in starts], len(content)]
    hashes += [zlib.crc32(" ".join(("", *content[at:at + chain])).encode("utf-8", "replace"))
               for start, end in zip(edges, edges[1:]) for at in range(start + LONG * bool(starts), end)]
    hashes += [zlib.crc32(" ".join(("", *content[:n])).encode("utf-8", "replace")) for n in range(1, chain + 1)]
    return np.unique(np.array(hashes, dtype=np.uint32))


def as_fingerprint(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 if their sizes keep it below ``least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def fingerprint_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``fingerprint`` of each text, the hex digits of its signatures; equal texts have equal ones."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([as_fingerprint(signatures(one)) for one in texts], dtype=object)

    return documents.withColumn("fingerprint", fingerprint(text))


def near_duplicates(fingerprints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints with a likeness of at least ``least``, and ``likeness``.

    ``fingerprints`` has a ``fingerprint`` column; copies are compared once.
    Fingerprints are partitioned by set length so that a set meets only its own
    and the next longer partition, and there only sets that share one of its
    rarest signatures: similar sets cannot differ in all of those.
    """
    base = 1 / least
    sets = fingerprints.select("fingerprint").where("fingerprint != ''").distinct().select(
        "fingerprint", F.regexp_extract_all("fingerprint", F.lit("[0-9a-f]{8}"), F.lit(0)).alias("signs")).withColumn(
        "size", F.size("signs")).withColumn("band", F.floor(F.log("size") / F.log(F.lit(base)) + 1e-9))
    spread = sets.select("fingerprint", "size", "band", F.explode("signs").alias("sign"))
    counts = spread.groupBy("sign").count()
    rank = Window.partitionBy("fingerprint").orderBy("count", "sign")
    rare = spread.join(counts, "sign").withColumn("rank", F.row_number().over(rank)).where(
        F.col("rank") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
    bands = rare.select("fingerprint", "size", "sign", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    pairs = bands.alias("x").join(rare.alias("y"), ["band", "sign"]).where(
        "x.size < y.size OR x.size = y.size AND x.fingerprint < y.fingerprint").where(
        F.col("x.size") >= F.col("y.size") * least - 1e-9).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")).distinct()
    x, y = (F.regexp_extract_all(c, F.lit("[0-9a-f]{8}"), F.lit(0)) for c in ("a", "b"))
    return pairs.withColumn("likeness", F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))).where(
        F.col("likeness") >= least)
