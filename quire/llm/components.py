"""Connected components of a graph that may be as large as the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_path

#: Links that one task handles. Rounds are many and short, so their tasks are few.
TASK_LINKS = 1_000_000


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and the smallest node that each one reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(nodes))
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return nodes, nodes[root]
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]


def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links, replaced by one from each node to the smallest that it reaches by them."""
    links = [(x.column("a").to_numpy(), x.column("b").to_numpy()) for x in batches]
    if links:
        nodes, roots = lowest_reachable(*map(np.concatenate, zip(*links)))
        hung = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(roots[hung])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (``a``, ``b``: longs), as ``node``
    and ``component``, its smallest node.

    Every task first shortens the paths within its own share of the links. Every
    round then hangs nodes under the smallest neighbour of their neighbours,
    so that long chains shrink fast; it ends when every node hangs under a root. Rounds are
    written to the shared work folder. Tables are joined as written, without a
    group in between, so that Spark can split the many links of one node."""
    spark = edges.sparkSession

    def written(frame: DataFrame) -> DataFrame:
        path = work_path(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    tasks = 1 + links.count() // TASK_LINKS  # the number of links never grows
    links = written(links.coalesce(tasks).mapInArrow(shorten, "a long, b long"))

    def lowest(links: DataFrame) -> DataFrame:
        return written(links.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks))

    while True:
        low = lowest(links)
        roots = low.select(F.col("low").alias("a")).distinct()
        if links.count() == low.count() and low.join(roots, "a", "left_semi").isEmpty():
            return low.select(F.col("a").alias("node"), F.col("low").alias("component")).union(roots.select("a", "a"))
        # Greater neighbours of a node go under its smallest neighbour ...
        links = written(links.join(low.withColumnRenamed("a", "b"), "b", "left")
                        .select("a", F.coalesce("low", "b").alias("b")).distinct()
                        .coalesce(tasks))
        # ... and so do the smaller ones.
        low = lowest(links)
        links = written(links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(low.select("a", "low")).distinct().coalesce(tasks))
