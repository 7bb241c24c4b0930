"""Incremental loads: append newly arrived feed files to a staging table.

A file stream remembers in its checkpoint which source files it has already
read, and the file sink commits each micro-batch atomically through its
metadata log. A run with ``availableNow`` therefore appends exactly the
files that arrived since the last run, a rerun or restart appends nothing
twice, and a batch that fails (a corrupt file, a schema mismatch) commits
none of its rows. Readers of the target see committed batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import STAGING_SCHEMAS
from starmart.sources.feeds import CSV_OPTIONS

#: A file is new if it hasn't been read, whatever its modification time; by default a
#: stream skips files a week older than the newest one.
NO_FILE_TOO_OLD = "36500d"


@dataclass(frozen=True)
class FeedSource:
    """Where the files of one feed arrive.

    ``path`` is a folder or a glob of files; ``base_path`` is the folder the
    glob lives in. ``fmt`` is 'parquet' or 'csv' (comma separated, one header
    line per file, fields bound to the declared columns by position).
    """

    feed: str
    path: str
    base_path: str | None = None
    fmt: str = "parquet"


def parquet_feed_source(staging_dir: str, feed: str) -> FeedSource:
    """The source of files named ``<feed>.parquet`` or ``<feed>-<anything>.parquet`` directly under ``staging_dir``."""
    root = staging_dir.rstrip("/")
    return FeedSource(feed, f"{root}/{feed}[.-]*parquet", root)


def feed_stream(spark: SparkSession, source: FeedSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the feed's files under its declared schema."""
    reader = spark.readStream.schema(STAGING_SCHEMAS[source.feed]).option("maxFileAge", NO_FILE_TOO_OLD)
    if source.base_path:
        reader = reader.option("basePath", source.base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(source.path)
    return reader.parquet(source.path)


def load_new_files(spark: SparkSession, source: FeedSource, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append every file of ``source`` not yet loaded into the Parquet table at ``target``.

    Runs until the files present at start are consumed, then returns.
    ``checkpoint`` must stay with ``target``: it is the record of loaded
    files.
    """
    query = (
        feed_stream(spark, source, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
