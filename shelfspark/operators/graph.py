"""Connected components of a large undirected graph as DataFrame rounds.

Alternating *large-star* and *small-star* rounds (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) converge in O(log n) rounds.  Each round is one
aggregation and one join; a hub node with millions of neighbours is
aggregated map-side and its join side is split by adaptive skew handling.
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder.

Groups of rows that share a key are linked through a node for the key
(a bipartite graph), never by emitting all pairs within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir


def _sym(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(F.col("u") != F.col("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _sym(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    e = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")) \
        .where(F.col("u") != F.col("v"))
    m = e.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    to_min = e.join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    out = to_min.unionByName(own)
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst).

    ``component`` is the smallest node id of the node's component.  Nodes
    must be comparable (strings or numbers) and non-null.  Rounds run until
    the edge set stops changing; a ``max_rounds`` given by the caller that is
    reached first raises rather than returning partly merged components.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))) \
        .distinct()
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    previous_count = None
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        current = _large_star(current)
        current = _small_star(current).checkpoint()
        signature = current.agg(F.count(F.lit(1)).alias("n"),
                                F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
        state = (signature["n"], signature["h"])
        if state == previous_count:
            break
        previous_count = state
    labels = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.least(F.coalesce("component", "node"), F.col("node")).alias("component")))
