"""Nearest neighbours by a block matrix join.

Queries and vectors are dealt to the blocks of a grid. Each block multiplies
8-bit codes; the quantisation error of every product is bounded, so only pairs
that may still be among the nearest are computed again on the original
vectors. The blocks' short lists are then merged per query."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import work_path

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
STEP = 256


def usable(vector):
    """Whether a vector has a direction: finite components, not all zero."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes and the scale of each vector."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = np.finfo(float).tiny  # too small to scale: codes are 0 or saturate within the bound
    return np.clip(np.rint(vectors / scale[:, None]), -127, 127).astype(np.int8), scale


def nearest_in_block(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, vector index and inner product of the ``k`` nearest vectors
    of every query. ``same`` marks pairs to leave out."""
    exact = np.float32 if vectors.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # holds the integer sums
    (a, a_scale), (b, b_scale) = quantise(queries), quantise(vectors)
    about = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * a_scale[:, None] * b_scale
    # Each code is off by half a scale at most; the last term covers rounding.
    size_a, size_b = np.abs(queries).sum(axis=1), np.abs(vectors).sum(axis=1)
    error = 0.5 * (a_scale[:, None] * size_b + b_scale * size_a[:, None]
                   + 0.5 * queries.shape[1] * a_scale[:, None] * b_scale) * (1 + 1e-9)
    about[same] = -np.inf
    low = about - error
    if low.shape[1] > k:
        floor = -np.partition(-low, k - 1, axis=1)[:, k - 1:k]
    else:
        floor = np.full((len(low), 1), -np.inf)
    left, right = np.nonzero((about + error >= floor) & ~same)
    score = np.einsum("ij,ij->i", queries[left], vectors[right])
    order = np.lexsort((ids[right], -score, left))
    left, right, score = left[order], right[order], score[order]
    place = np.arange(len(left)) - np.searchsorted(left, left)
    return left[place < k], right[place < k], score[place < k]


def nearest(table: DataFrame, is_query, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    ``table`` has ``vec_id`` and a vector column of floats or doubles;
    ``is_query`` is a condition on it. Candidates are all other rows, also
    those that repeat a ``vec_id``. Rows whose id or vector is null, or whose
    vector is zero or holds a null or non-finite component, take no part;
    vectors of another length than the query's are no candidates. Ties go to
    the smaller ``vec_id``. Other columns are ignored.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``."""
    spark = table.sparkSession
    path = work_path(spark, "vectors")
    (table.where(F.col("vec_id").isNotNull() & usable(F.col(vector)))
     .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
             F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    total, asked = rows.select(F.count("*"), F.count_if("is_query")).first()
    down, across = -(-asked // BLOCK_QUERIES) or 1, -(-total // BLOCK_VECTORS) or 1

    def dealt(blocks: int):  # of the same type as a sequence, or equal keys would part ways
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")

    queries = (rows.where("is_query").withColumn("down", dealt(down))
               .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    vectors = (rows.withColumn("across", dealt(across))
               .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            b, ids, b_rows = np.stack(right["vector"]), right["vec_id"].to_numpy(), right["row"].to_numpy()
            for start in range(0, len(left), STEP):
                part = left.iloc[start:start + STEP]
                i, j, score = nearest_in_block(np.stack(part["vector"]), b, part["row"].to_numpy()[:, None] == b_rows,
                                               ids, k)
                found.append(pd.DataFrame({"query_row": part["row"].to_numpy()[i],
                                           "query_id": part["vec_id"].to_numpy()[i], "vec_id": ids[j],
                                           "score": score}))
        columns = {"query_row": "int64", "query_id": "int64", "vec_id": "int64", "score": "float64"}
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})

    keys = ["width", "down", "across"]
    found = (queries.groupBy(*keys).cogroup(vectors.groupBy(*keys))
             .applyInPandas(search, "query_row long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
