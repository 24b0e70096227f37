"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_run_dir


def _nearest(pairs: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node itself, at the smallest of them all."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(smallest, "node").select("node", "other", F.least("node", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two columns of one orderable type, read as undirected links.
    Rows with a null end and links of a node to itself are ignored. The result has
    one row (``node``, ``component``) per node with a link to another node.

    Each round moves links to smaller nodes: first every node hands its larger
    neighbours to the smallest one, then its smaller neighbours. The number of links
    never grows, a long chain halves in each round, and the rounds end when the links
    are stars around the smallest nodes. Every round is written to the shared work
    folder, so a lost executor costs one round at most. Minima are aggregated before
    the shuffle, and a node with very many links is split by the adaptive skew join.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    first, second = edges.columns
    a, b = F.col(f"`{first}`"), F.col(f"`{second}`")
    links = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    before, step = None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _nearest(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        found = _nearest(larger)
        links = (
            found.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where(F.col("node") != F.col("other"))
            .distinct()
        )
    roots = links.select(F.col("other").alias("node")).distinct()
    return (
        links.select("node", F.col("other").alias("component"))
        .union(roots.select("node", F.col("node").alias("component")))
    )
