"""Connected components of large graphs, as a short series of grouped joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``root`` is the least node that can be reached. Nodes may be of any type
    that Spark can order, structs included. Each round first ties the greater
    neighbours of a node to its least one, then the smaller neighbours, which
    halves long chains and leaves stars in the end. Every round is stored in
    the checkpoint folder, so the plan stays short and lost executors cost
    one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def tie(links: DataFrame) -> DataFrame:
        """Each node ``a`` with all its partners ``b`` and the least of them."""
        return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")

    edges = edges.select("a", "b").checkpoint()  # read twice, worked out once
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            break
        before = state
        mutual = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = tie(mutual).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        inward = tie(outward).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = inward.where("a <> b").distinct().checkpoint()
    return nodes.join(links.toDF("node", "root"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
