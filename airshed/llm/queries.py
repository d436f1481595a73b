"""The corpus operators over the tables of one data folder.

Each function takes a session and a folder with ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet`` and runs one operator over the
whole table with its production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    byte_bpe,
    kneser_ney,
    license_digests,
    personal_data,
    piece_bpe,
    secret_scan,
    sequence_packing,
    simhash,
    source_mix,
    toxicity,
    vector_links,
)
from airshed.llm.spans import count_kind, span_list
from airshed.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of each known format, and all spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.character_ratios(secret_scan.labelled_strings(documents))
    found = secret_scan.find_secrets(documents, ratios)
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the kinds always reported, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    return found.select(
        "doc_id", *[count_kind(F.col("personal_data"), kind).alias(f"n_{kind}") for kind in personal_data.ALWAYS],
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("personal_data")).alias("spans"))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, and those its lines name."""
    return license_digests.find_licenses(_table(spark, data_dir, "documents"), license_digests.known_digests(spark))


def piece_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return piece_bpe.round_trip_digests(_table(spark, data_dir, "documents"), vocabulary_file())


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 ids."""
    pieces = byte_bpe.cut_texts(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), 1024, 2)
    return sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def language_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of all but a seventh of them, which is held out."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", id_remainder(7).eqNullSafe(2).alias("held_out"))
    folder = mounted_path(new_run_dir(spark, "language-model"))
    kneser_ney.train(documents.where("NOT held_out"), folder)
    return kneser_ney.score_texts(documents, folder)


def id_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` as text, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def mounted_path(url: str) -> str:
    """The path of a shared folder that workers open themselves."""
    scheme, _, rest = url.rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError(f"{url} is no mounted folder; set airshed.store.dir to one that all workers can open")
    return "/" + rest.lstrip("/")


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that a fifth of them is held out from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~id_remainder(5).eqNullSafe(0))
    scored = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scored.select("doc_id", id_remainder(5).eqNullSafe(0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
