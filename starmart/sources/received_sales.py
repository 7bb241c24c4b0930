"""Sales lines and headers as received, load by load, kept by range of header id.

A line and its header may arrive in any order and any time apart. Both lie under
the same range of header ids, so whoever joins the two for a few transactions reads a few
ranges, however much has been received. Ids are given out as sales are recorded, so a load of new
sales touches the last ranges only.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmart.schemas import STAGING_SCHEMAS

LINES, HEADERS = "stage_sales_detail", "stage_sales_header"
RANGE = "header_range"
#: Header ids in one range.
HEADERS_PER_RANGE = 1 << 20


@dataclass(frozen=True)
class ReceivedSales:
    """The received lines and headers under ``root``. Loads are numbered in the order in which they arrive."""

    spark: SparkSession
    root: str
    headers_per_range: int = HEADERS_PER_RANGE

    def range_of(self, header: Column | str) -> Column:
        header = F.col(header) if isinstance(header, str) else header
        return ((header - F.pmod(header, F.lit(self.headers_per_range))) / self.headers_per_range).cast("long")

    def add(self, load: int, lines: DataFrame, headers: DataFrame) -> None:
        """Keep the rows of one load. Adding a load again replaces it. Rows without a header id belong to no sale and aren't kept."""
        for feed, rows in ((LINES, lines), (HEADERS, headers)):
            keyed = rows.select(*STAGING_SCHEMAS[feed].fieldNames()).filter(F.col("sales_header").isNotNull()).withColumn(
                RANGE, self.range_of("sales_header"))
            # Few files for each range; a range that takes much of a load is written by several tasks.
            keyed.hint("rebalance", RANGE).write.mode("overwrite").partitionBy(RANGE).parquet(f"{self.root}/{feed}/load={load}")

    def read(self, feed: str, ranges: Collection[int] | None = None) -> DataFrame:
        """All received rows of a feed, or those of some ranges, with their ``load`` and ``header_range``."""
        schema = StructType([*STAGING_SCHEMAS[feed]]).add("load", LongType()).add(RANGE, LongType())
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{feed}")
        return rows if ranges is None else rows.filter(F.col(RANGE).isin(*ranges)) if ranges else rows.filter("false")

    def ranges(self, feed: str, load: int) -> set[int]:
        """The ranges that a load has rows of the feed in; one small number for each."""
        return {r[0] for r in self.read(feed).filter(F.col("load") == load).select(RANGE).distinct().collect()}
