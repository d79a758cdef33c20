"""Prepares a table of documents for training: drops toxic texts, near duplicates and benchmark passages, mixes
the sources and deals the result into shards.

Every stage takes (spark, docs, folder), where ``folder`` holds the tables that came with the documents, and
returns a DataFrame. All stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.frames import spare_name
from txnrisk.llm.mixing import mix
from txnrisk.llm.sharding import shard_by_bytes
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.toxicity import learn_toxicity, score_toxicity
from txnrisk.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half, by a model learned from all labels of these documents."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = spare_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles link at 3 bits or fewer."""
    return drop_near_duplicates(docs, words=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target weights; a document can come up to twice."""
    return mix(docs, F.array("source"))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place in its shard."""
    return shard_by_bytes(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
