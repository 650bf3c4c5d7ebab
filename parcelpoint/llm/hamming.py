"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is indexed by its four 16-bit segments. A search looks up all
segment values at distance 0, then 1, and so on: after radius r every code not
yet seen is at least 4 * (r + 1) bits away, which ends the search as soon as
the k-th best code found is nearer than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
#: Codes indexed, and queries answered, in one task; queries looked up at once.
BLOCK_ROWS, BLOCK_QUERIES, LOOKUP_QUERIES = 16_384, 2_048, 256


def _segments(codes: np.ndarray) -> np.ndarray:
    return codes.astype("<u8").view("<u2").reshape(len(codes), SEGMENTS)


def nearest_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k codes nearest to each query, by distance, then id: query index, id and distance."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
    by_distance = [values[np.bitwise_count(values) == r] for r in range(SEGMENT_BITS + 1)]
    parts = _segments(codes)
    order = [np.argsort(parts[:, s], kind="stable") for s in range(SEGMENTS)]
    first = [np.searchsorted(parts[order[s], s], np.arange((1 << SEGMENT_BITS) + 1)) for s in range(SEGMENTS)]
    out = []
    for at in range(0, len(queries), LOOKUP_QUERIES):
        open_ = np.arange(at, min(at + LOOKUP_QUERIES, len(queries)))
        found = np.zeros((3, 0), dtype=np.int64)
        for r, flips in enumerate(by_distance):
            new = [found]
            for s in range(SEGMENTS):
                probe = _segments(queries[open_])[:, s, None] ^ flips
                low, n = first[s][probe], first[s][probe.astype(np.int64) + 1] - first[s][probe]
                query, n, low = np.repeat(open_, n.sum(axis=1)), n.ravel(), low.ravel()
                row = order[s][np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)]
                apart = np.bitwise_count(_segments(queries[query] ^ codes[row]))
                fresh = (apart.min(axis=1) == r) & (apart.argmin(axis=1) == s)  # found neither before nor by another segment
                new.append(np.stack([query[fresh], ids[row[fresh]], apart[fresh].sum(axis=1)]).astype(np.int64))
            found = np.concatenate(new, axis=1)
            found = found[:, np.lexsort((found[1], found[2], found[0]))]
            start = np.searchsorted(found[0], found[0])
            found = found[:, np.arange(found.shape[1]) - start < k]
            last = np.searchsorted(found[0], open_, side="right") - 1
            full = np.searchsorted(found[0], open_, side="left") + k - 1 == last
            done = full & (found[2][last] < SEGMENTS * (r + 1)) if found.shape[1] else full
            out.append(found[:, np.isin(found[0], open_[done])])
            found, open_ = found[:, ~np.isin(found[0], open_[done])], open_[~done]
            if not len(open_):
                break
        out.append(found)
    query, neighbour, distance = np.concatenate(out, axis=1) if out else np.zeros((3, 0), dtype=np.int64)
    return query, neighbour, distance


def binary_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """`id` and 64-bit `code` of each vector: the signs of 64 random projections, from a fixed seed.

    Null or empty vectors, and those with a null, NaN or infinite entry, have no code and are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, codes = [], []
            for i, v in zip(batch["id"], batch["vector"]):
                v = np.array([] if v is None else v, dtype=np.float64)
                if len(v) and np.isfinite(v).all():
                    if len(v) not in planes:
                        planes[len(v)] = np.random.default_rng(len(v)).normal(size=(len(v), 64))
                    ids.append(i)
                    codes.append(np.packbits(v @ planes[len(v)] > 0).view(np.int64)[0])
            yield pd.DataFrame({"id": np.array(ids, dtype=np.int64), "code": np.array(codes, dtype=np.int64)})

    picked = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("id is not null")
    return picked.mapInPandas(run, "id long, code long")


def nearest_neighbours(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of `codes` nearest to each row of `queries` (both: `id`, `code`).

    Returns `query_id`, `neighbour_id`, `distance` and `rank` from 1; ties go to
    the smaller id. A query that is also a row finds itself. With fewer than k
    rows all are returned. Rows and queries meet in blocks of bounded size, and
    each block passes on its k best.
    """
    blocks = max(1, -(-codes.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = codes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        query, neighbour, distance = nearest_codes(
            rows["code"].to_numpy().view(np.uint64), rows["id"].to_numpy(), asked["code"].to_numpy().view(np.uint64), k
        )
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[query], "neighbour_id": neighbour, "distance": distance})

    found = (
        asked.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
        .applyInPandas(search, "query_id long, neighbour_id long, distance int")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
