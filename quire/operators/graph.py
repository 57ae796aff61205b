"""Hierarchies: transitive closure of parent links and cycle detection.

The closure grows by one edge per round (a semi-naive iteration): only the
pairs found in the last round are extended, and pairs already known are
removed with an anti join, so cycles terminate. Each round's new pairs are
checkpointed to the shared checkpoint folder, which cuts the lineage; the
known set is the union of those checkpoints, so nothing is rewritten. The
number of rounds is the depth of the deepest chain, not the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import checkpoint_root


def edges_from_arrays(df: DataFrame, id_col: str, parents_col: str) -> DataFrame:
    """Distinct ``(child, parent)`` edges from an array of parent IDs."""
    return (df.select(F.col(id_col).alias("child"), F.explode(parents_col).alias("parent"))
            .filter(F.col("parent").isNotNull()).distinct())


def closure(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """All ``(child, ancestor, depth)`` pairs reachable over ``edges``
    (``child``, ``parent``), ``depth`` the shortest path length. Ancestors
    that have no edges of their own are reached but not expanded; a node on
    a cycle reaches itself."""
    checkpoint_root(spark)
    step = edges.select("child", "parent").distinct().checkpoint()
    frontier = step.select("child", F.col("parent").alias("ancestor"), F.lit(1).alias("depth")).checkpoint()
    # ``known`` is the union of the checkpointed rounds: each round writes
    # only its own new pairs, never the pairs already known.
    known = frontier
    while True:
        f, e = frontier.alias("f"), step.alias("e")
        nxt = (f.join(e, F.col("f.ancestor") == F.col("e.child"))
               .select(F.col("f.child").alias("child"), F.col("e.parent").alias("ancestor"),
                       (F.col("f.depth") + 1).alias("depth"))
               .distinct()
               .join(known.select("child", "ancestor"), ["child", "ancestor"], "left_anti")
               .checkpoint())
        if nxt.isEmpty():
            break
        known = known.unionByName(nxt)
        frontier = nxt
    return known.select(F.col("child"), F.col("ancestor"), F.col("depth").cast("int"))


def on_cycle(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """IDs that lie on a cycle (they reach themselves)."""
    return closure(spark, edges).filter(F.col("child") == F.col("ancestor")).select(F.col("child").alias("id"))
