"""Reading the staging feeds under their declared schemas.

A feed is either a Parquet file or folder whose column names and types must
equal the declared schema, or a folder of comma-separated files with one
header line each, whose fields bind to the declared columns by position. The
CSV reader aborts on the first malformed record, since a partial load would
silently change every count downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import FEEDS, STAGING_SCHEMAS


#: Strict CSV: a doubled quote stands for a quote, a quoted empty field is an empty text and an
#: unquoted one null (the null value is one that no text holds), and every field is checked even when few columns are read.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\0null\0", "mode": "FAILFAST",
    "enforceSchema": "true", "columnPruning": "false",
}


class FeedSchemaError(ValueError):
    """A feed's columns or types differ from the declared schema."""


def _describe(schema) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_feed_schema(df: DataFrame, feed: str) -> None:
    """Raise if ``df`` does not carry exactly the declared columns and types, in order."""
    expected = _describe(STAGING_SCHEMAS[feed])
    actual = _describe(df.schema)
    if actual != expected:
        raise FeedSchemaError(f"{feed}: expected columns {expected}, found {actual}")


def read_parquet_feed(spark: SparkSession, path: str, feed: str, check: bool = True) -> DataFrame:
    """Read a Parquet feed; with ``check`` its file schema must equal the declared one."""
    df = spark.read.parquet(path)
    if check:
        check_feed_schema(df, feed)
    return df


def files_with_broken_lines(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files at ``path``: those in which every record is a line, and those with line breaks inside quotes.

    A line ends inside quotes if an odd number of quotes came before, so the first such line of a file has an odd
    number itself.
    """
    lines = spark.read.text(path)
    odd = F.pmod(F.char_length("value") - F.char_length(F.translate("value", '"', "")), F.lit(2)) == 1
    broken = {urlsplit(r[0])[1:3] for r in lines.select("_metadata.file_path", "value").filter(odd).select("file_path").distinct().collect()}
    files = [(unquote(file), urlsplit(file)[1:3] in broken) for file in lines.inputFiles()]  # by host and path: file:/x is file:///x
    return [f for f, is_broken in files if not is_broken], [f for f, is_broken in files if is_broken]


def read_csv_feed(spark: SparkSession, path: str, feed: str, multi_line: bool = False) -> DataFrame:
    """Read a folder of CSV files of one feed, binding fields by position.

    Fields are comma separated with optional double quotes, a doubled quote
    stands for a quote, and each file's header line is skipped. A record with
    text in a numeric field or the wrong number of fields fails the read.
    ``multi_line`` allows quoted line breaks. Files that have some are then found first, since each must be read by one
    task; all other files are split.
    """
    reader = spark.read.schema(STAGING_SCHEMAS[feed]).options(**CSV_OPTIONS)
    if not multi_line:
        return reader.csv(path)
    whole, broken = files_with_broken_lines(spark, path)
    parts = [reader.option("multiLine", is_broken).csv(files) for files, is_broken in ((whole, False), (broken, True)) if files]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], STAGING_SCHEMAS[feed])


@dataclass
class StagingFeeds:
    """The twelve feeds found under one root folder.

    ``layout`` names each feed's path relative to ``root``; by default the
    Parquet file ``<feed>.parquet``. ``multi_line`` allows line breaks in the
    texts of CSV feeds. DataFrames are created once and reused,
    so Spark plans every consumer from the same scan definition.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    layout: str = "{feed}.parquet"
    check: bool = True
    multi_line: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.format(feed=feed)}"

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in STAGING_SCHEMAS:
            raise KeyError(feed)
        if feed not in self._cache:
            if self.fmt == "parquet":
                self._cache[feed] = read_parquet_feed(self.spark, self.path(feed), feed, self.check)
            elif self.fmt == "csv":
                self._cache[feed] = read_csv_feed(self.spark, self.path(feed), feed, self.multi_line)
            else:
                raise ValueError(f"unsupported feed format {self.fmt!r}")
        return self._cache[feed]

    def all(self) -> dict[str, DataFrame]:
        return {feed: self[feed] for feed in FEEDS}


def open_feeds(spark: SparkSession, root: str, fmt: str = "parquet") -> StagingFeeds:
    """The feeds ``<root>/<feed>.parquet`` or ``<root>/<feed>.csv``, files or folders of files."""
    return StagingFeeds(spark, root, fmt, f"{{feed}}.{fmt}")
