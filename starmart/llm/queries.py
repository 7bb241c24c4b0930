"""The corpus operators applied to whole tables of a corpus folder, with production parameters.

Each function takes the session and the folder and returns one DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination, filter_audit, html_text, language, licences, mixing, packing, quality_rules, secrets, sharding, simhash, warc,
)
from starmart.llm.tables import read_table
from starmart.session import scratch_path

#: Shards that the corpus is dealt into.
SHARDS = 8
#: Ids in one training sequence.
SEQUENCE = 2048
#: Documents whose id hashes to this remainder are held out from training.
HOLDOUT_PARTS, HOLDOUT = 4, 2


def slot_maps(spark: SparkSession, folder: str, purpose: str) -> str:
    """Where the versions of a corpus folder's slot map are kept: in the warehouse, which outlasts the session."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/slot-maps/{purpose}-{name}"


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts by kind and all spans."""
    return secrets.report(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then read the archives back: one row for each record."""
    archives = scratch_path(spark, "archives")
    written = warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(written, archives).withColumnRenamed("key", "page_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.report(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each item."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of each document in the training mix, and how often it is taken."""
    return mixing.report(read_table(spark, folder, "documents"))


def deal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, for shards of nearly equal size.

    The next run over the same folder starts from this one's slot map and moves only what must move.
    """
    return sharding.manifest(read_table(spark, folder, "documents"), SHARDS, maps=slot_maps(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % HOLDOUT_PARTS == HOLDOUT
    models = language.train(docs, ~held_out)
    found = language.identify(docs, models)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_PARTS == HOLDOUT).alias("held_out"),
                        "lang_pred", "score")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source at each place of every order in which they can be applied."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences.

    ``tokenizers`` is the folder that holds the tokenizer; by default the one that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read_table(spark, folder, "documents"), tokenizer, SEQUENCE)
