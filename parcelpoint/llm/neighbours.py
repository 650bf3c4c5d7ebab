"""Exact nearest neighbours of vectors by cosine distance.

Every query is compared with every vector, in blocks whose matrix product fits a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in the vectors, and in the queries, of one block; queries compared at once.
BLOCK_VALUES, LOOKUP_QUERIES = 1 << 20, 256
#: Distances are compared to so many decimals, so that equal vectors tie wherever they are computed.
DECIMALS = 9


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length 1; zero ones stay as they are."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.where(largest, largest, 1)  # squares of very large or small numbers would leave the range
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size, size, 1)


def _search(asked: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows nearest to each query of a block: `query_id`, `neighbour_id` and `distance`."""
    out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "neighbour_id": np.zeros(0, np.int64), "distance": np.zeros(0)})]
    if len(asked) and len(rows):
        ids, vectors = rows["id"].to_numpy(), _units(rows["vector"])
        query_ids, queries = asked["id"].to_numpy(), _units(asked["vector"])
        for at in range(0, len(queries), LOOKUP_QUERIES):
            some = query_ids[at : at + LOOKUP_QUERIES]
            apart = np.round(1 - queries[at : at + LOOKUP_QUERIES] @ vectors.T, DECIMALS) + 0.0
            apart[some[:, None] == ids] = np.inf
            last = min(k, len(ids)) - 1
            query, row = np.nonzero((apart <= np.partition(apart, last, axis=1)[:, last, None]) & (apart < np.inf))
            near = pd.DataFrame({"query_id": some[query], "neighbour_id": ids[row], "distance": apart[query, row]})
            out.append(near.sort_values(["query_id", "distance", "neighbour_id"]).groupby("query_id").head(k))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of `vectors` nearest to each row of `queries` (both: `id`, `vector`) by cosine distance.

    Returns `query_id`, `neighbour_id`, `distance` (0 to 2) and `rank` from 1;
    ties go to the smaller id. A row with the query's own id is left out. With
    fewer than k other rows all are returned. A zero vector is at distance 1
    from all. Vectors of different lengths are not compared; null or empty
    ones, and those with a null, NaN or infinite entry, are left out.
    """
    usable = "id is not null and size(vector) > 0 and forall(vector, x -> abs(x) < double('infinity'))"
    vectors, queries = (df.select(F.col("id").cast("long").alias("id"), "vector", F.size("vector").alias("length")).where(usable) for df in (vectors, queries))
    blocks, parts = (max(1, -(-(df.agg(F.sum("length")).first()[0] or 0) // BLOCK_VALUES)) for df in (vectors, queries))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("block", dealt(blocks)).withColumn("part", every(parts))
    asked = queries.withColumn("part", dealt(parts)).withColumn("block", every(blocks))
    keys = ["block", "part", "length"]
    found = (
        asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
        .applyInPandas(lambda asked, rows: _search(asked, rows, k), "query_id long, neighbour_id long, distance double")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
