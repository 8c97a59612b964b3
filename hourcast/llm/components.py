"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hourcast.llm.scratch import discard, new_folder, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its least node.

    Large-star and small-star steps alternate: each links the neighbours of a
    node to the least of them, until every node points at the least node of its
    component.  The number of steps grows with the logarithm of the longest path.
    Only minima per node are aggregated; neighbours are never gathered, so a node
    with very many edges needs no more memory than any other.  Self-edges give
    components of one node.  Null nodes are left out.
    """
    spark = edges.sparkSession
    own = edges.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    path, before = new_folder(spark, "links"), None
    links = stored(links, "links", path)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        last, path = path, new_folder(spark, "links")
        links = stored(links.select("e.*").filter("a <> b").distinct(), "links", path)
        discard(spark, last)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(own).groupBy("node").agg(F.min("component").alias("component"))
