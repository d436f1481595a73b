"""Prepare a document corpus for model training, stage by stage.

Toxic documents are dropped, one document of each near-duplicate group is kept,
personal data is masked, the sources are mixed to their target weights, and the
result is encoded as token ids. Every stage is written as Parquet before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import personal_data, piece_bpe, queries, simhash, source_mix, toxicity
from airshed.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels), output="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group, and of repeated rows one.

    A row without an id cannot be named as a duplicate; it stays. Where an id stands
    on several texts, only those that are duplicates go.
    """
    others = simhash.near_duplicate_groups(docs, shingle=4, radius=4).where("doc_id != component_id").select(
        "doc_id", F.col("fingerprint").alias("_fingerprint"))
    marked = docs.withColumn("_fingerprint", simhash.fingerprint_of("text", shingle=4))
    return marked.join(others, ["doc_id", "_fingerprint"], "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and count the characters anew."""
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of every source as often as its target weight asks."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return piece_bpe.encode_and_decode(docs, queries.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
