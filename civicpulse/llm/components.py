"""Connected components of a graph whose links lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a long, b long) with its component's smallest node.

    Nodes are re-linked to the smallest neighbour they know, alternately over
    their larger and their smaller neighbours, until every component is a star.
    The number of rounds grows with the logarithm of a component's size. Every
    round is stored, so a lost executor costs no earlier round. Minima are
    combined before the shuffle, and the joins have no aggregate on top, so
    that Spark can split a node with very many links.

    Returns (node, root) for every node that has a link to another one.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select("b", F.col("m")).toDF("a", "b")
        edges = materialize(smaller.union(least).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that changes whenever the set of links does."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
