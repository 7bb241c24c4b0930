"""Streaming deduplication of sales lines by line id, keeping the latest correction.

Each micro-batch is merged into two Parquet tables, both partitioned by the
range that the line id lies in. Ids are given out as lines are recorded, so a
batch of new lines touches the last ranges only, however large the table is:

* ``versions``: every distinct whole line row seen so far. A batch appends
  only rows not already present (null-safe comparison on all columns), so a
  row repeated across batches, or a batch replayed after a failure, is kept
  once.
* ``lines``: one row per line id, the latest correction and its version
  count. Only the ranges the batch touched are recomputed from
  ``versions`` and replaced (dynamic partition overwrite), so a batch costs
  the size of the ranges it touches, not of the table.

Rows are written where the merge left them, spread over tasks by line id, so a
range that takes a whole batch is written by many tasks.

No watermark applies: a correction arriving any time later still wins if it
is the latest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.staging import latest_versions
from starmart.schemas import STAGING_SCHEMAS
from starmart.session import path_exists
from starmart.streaming.file_loads import FeedSource, feed_stream

RANGE = "id_range"
# Line ids in one range, which a late correction writes again.
IDS_PER_RANGE = 1 << 22


def _range(ids: int):
    return F.floor(F.col("sales_detail_id") / ids).cast("long")


def merge_batch(spark: SparkSession, batch: DataFrame, root: str, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge one batch of raw lines into ``root``/versions and ``root``/lines."""
    columns = STAGING_SCHEMAS["stage_sales_detail"].fieldNames()
    incoming = batch.filter(F.col("sales_detail_id").isNotNull()).distinct().withColumn(RANGE, _range(ids_per_range))
    versions_path, lines_path = f"{root}/versions", f"{root}/lines"
    schema = incoming.schema
    existing = _read_if_present(spark, schema, versions_path)
    if existing is not None:
        touched_ranges = incoming.select(RANGE).distinct()
        current = existing.join(F.broadcast(touched_ranges), RANGE, "left_semi")
        same = reduce(lambda a, b: a & b, [incoming[c].eqNullSafe(current[c]) for c in columns + [RANGE]])
        incoming = incoming.join(current, same, "left_anti")
    incoming.write.mode("append").partitionBy(RANGE).parquet(versions_path)

    touched = batch.filter(F.col("sales_detail_id").isNotNull()).select(_range(ids_per_range).alias(RANGE)).distinct()
    versions = spark.read.schema(schema).parquet(versions_path).join(F.broadcast(touched), RANGE, "left_semi")
    latest = latest_versions(versions.drop(RANGE)).withColumn(RANGE, _range(ids_per_range))
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RANGE).parquet(lines_path))


def _read_if_present(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first batch was written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def dedupe_line_stream(spark: SparkSession, lines: FeedSource, root: str, checkpoint: str,
                       ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge all newly arrived line files into the deduplicated tables under ``root``, then return."""
    query = (
        feed_stream(spark, lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: _merge_persisted(spark, batch, root, ids_per_range))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _merge_persisted(spark: SparkSession, batch: DataFrame, root: str, ids_per_range: int) -> None:
    batch.persist()
    try:
        merge_batch(spark, batch, root, ids_per_range)
    finally:
        batch.unpersist()


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current deduplicated lines (one row per line id)."""
    return spark.read.parquet(f"{root}/lines").drop(RANGE)
