"""Loading the twelve raw feeds into staging tables, quarantining over-long text.

Every feed is checked against its declared schema before anything is
written, so a feed with wrong columns or types fails the whole load with no
table touched. Rows holding any text value longer than the text limit are
set aside in a quarantine table (feed, reason and the row as JSON); all
other rows are written unchanged, repeats included.

Feeds are loaded one by one, each all or nothing: it is written to a fresh folder, and only then is its
staging table pointed there. A feed that fails part way, such as at a malformed record, keeps the table it had, and
the others are replaced all the same.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FEEDS, TEXT_LIMIT, text_columns
from starmart.sources.feeds import FeedSchemaError, StagingFeeds, check_feed_schema

REJECT_REASON = f"text longer than {TEXT_LIMIT} characters"


def too_long(feed: str) -> Column:
    """True when any text column of the row is longer than the text limit."""
    checks = [F.coalesce(F.char_length(c) > TEXT_LIMIT, F.lit(False)) for c in text_columns(feed)]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def write_loadable(df: DataFrame, feed: str, path: str) -> int:
    """Write the rows to load and return how many others there are, counted in the same scan."""
    seen = Observation()
    flagged = df.withColumn("_rejected", too_long(feed)).observe(seen, F.count_if("_rejected").alias("rejected"))
    flagged.filter(~F.col("_rejected")).drop("_rejected").write.parquet(path)
    return seen.get["rejected"]


def quarantined(df: DataFrame, feed: str) -> DataFrame:
    """The rows not to load, each with its feed, the reason and the row as JSON."""
    return df.filter(too_long(feed)).select(
        F.lit(feed).alias("feed"), F.lit(REJECT_REASON).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row"))


class FeedLoadError(RuntimeError):
    """Some feeds weren't loaded; ``causes`` has the error of each."""

    def __init__(self, causes: dict[str, Exception]):
        super().__init__("not loaded: " + "; ".join(f"{feed}: {cause}" for feed, cause in causes.items()))
        self.causes = causes


def load_staging_feeds(spark: SparkSession, feeds: StagingFeeds, target: str, database: str | None = None,
                       parallelism: int = 4) -> DataFrame:
    """Load all feeds once into a new run folder under ``target``; return per-feed counts.

    Each run writes ``target``/<run>/<feed> and ``target``/<run>/quarantine,
    the feeds as concurrent Spark jobs (``parallelism`` at a time). Nothing
    is copied twice, and only feeds with over-long text are read again for
    the quarantine. As soon as a feed has been written, the staging table ``database``.<feed> is
    pointed at its new folder in the catalog. ``database``.quarantine follows at the end. Earlier run folders are left in place.

    Raises ``FeedLoadError`` at the end if any feed failed.

    Columns of the result: feed, rows_read, rows_loaded, rows_rejected.
    """
    frames, failed = {}, {}
    for feed in FEEDS:
        try:
            frames[feed] = feeds[feed]
        except FeedSchemaError:
            raise
        except Exception as cause:  # its files can't be read
            failed[feed] = cause
        else:
            check_feed_schema(frames[feed], feed)
    run = f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def load(feed: str) -> int:
        rejected = write_loadable(frames[feed], feed, f"{run}/{feed}")
        if database:
            point_table(spark, f"{database}.{feed}", f"{run}/{feed}")
        return rejected

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        loads = {feed: pool.submit(load, feed) for feed in frames}
    failed |= {feed: done.exception() for feed, done in loads.items() if done.exception()}
    affected = [feed for feed, done in loads.items() if feed not in failed and done.result()]
    nothing = spark.createDataFrame([], "feed string, reason string, row string")
    kept = [spark.table(f"{database}.quarantine").filter(F.col("feed").isin(*failed))] if (
        failed and database and spark.catalog.tableExists(f"{database}.quarantine")) else []
    reduce(DataFrame.union, [quarantined(frames[feed], feed) for feed in affected] + kept, nothing).write.parquet(f"{run}/quarantine")
    if database:
        point_table(spark, f"{database}.quarantine", f"{run}/quarantine")
    if failed:
        raise FeedLoadError(failed)

    loaded = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{run}/{feed}").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(feed).alias("feed"), F.lit("loaded").alias("kind"), "n")
        for feed in FEEDS
    ])
    rejected = spark.read.parquet(f"{run}/quarantine").groupBy("feed").agg(F.count(F.lit(1)).alias("n"))
    both = loaded.unionByName(rejected.withColumn("kind", F.lit("rejected")))

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")

    return both.groupBy("feed").agg(
        (total("loaded") + total("rejected")).alias("rows_read"),
        total("loaded").alias("rows_loaded"),
        total("rejected").alias("rows_rejected"),
    )


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let a catalog table read ``folder``. A table that exists only gets another location, so it can be read all the time."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet")
