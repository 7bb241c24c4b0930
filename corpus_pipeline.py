"""From raw documents to training shards.

Bad texts go first, then near-duplicates, then documents that hold benchmark
passages. The rest is sampled to a more even mix of sources, languages and topics,
in which scarce documents may come more than once, and dealt into shards. Each stage reads what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, mixing, quality_rules, sharding, simhash
from starmart.llm.queries import SHARDS, slot_maps
from starmart.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.sample(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to; the next run keeps most of them there."""
    return sharding.assign(docs, sharding.balanced_map(docs, SHARDS, ["doc_id"], maps=slot_maps(spark, folder, "training")), ["doc_id"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", sample_mix),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
