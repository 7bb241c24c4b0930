"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import scratch_path


def _stored(links: DataFrame) -> DataFrame:
    """The links written to the shared scratch folder and read back, so that a lost executor costs one round."""
    path = scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's least neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them. Expects ``a > b`` in every row."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    rest = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one ordered type, the ends of undirected links;
    repeated links and links of a node to itself do no harm, rows with a null end
    are ignored. Returns ``node`` and ``root``, the least node of its component.
    Nodes without links don't appear.

    Alternates two local steps, each one aggregation and one join, until every
    component is a star around its least node. The number of rounds grows with the
    logarithm of the component size. Each round is written to the shared folder.
    """
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter(
        F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other))).distinct()
    links, before = _stored(links), None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if seen == before or seen[0] == 0:
            break
        before = seen
        links = _stored(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
