"""Approximate nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few random axes and put in order along a Hilbert
curve through their shifted cells, on which close points mostly stay close.
Several such orderings, each with axes and a shift of its own, are cut into
blocks of rows; a query is compared with the blocks around its own place on
every curve, and the best of all curves are merged. How many blocks that takes
is not guessed: a sample of queries is answered exactly first, and windows are
made as wide as it takes to find the wanted share of those answers. Data without
any structure need wide windows, up to a comparison with everything.

A curve is cut into stretches as long as a window reaches, so a query goes to its
own stretch and to both neighbours, however wide that is. A task reads the rows of
a stretch as a stream and keeps only the best matches so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpoint.llm.tables import in_order, stored
from parcelpoint.operators.joins import hot_keys, split_lookup_join

AXES, BITS = 9, 7
BLOCK_ROWS = 1024
#: Queries that one task compares with a stretch of rows at a time.
QUERY_ROWS = 1 << 16
SAMPLE = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells: a row per cell, a column per axis with values below 2**bits.

    Cells with neighbouring places differ by one step along one axis.
    """
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo each level's rotation and reflection
        low = (1 << level) - 1
        for i in range(axes):
            far = (x[i] >> level & 1).astype(bool)
            swap = np.where(far, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(far, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> level & 1
    return keys


def _axes(curve: int, dimension: int) -> np.ndarray:
    """Random directions of one curve, at right angles as far as the dimension allows."""
    drawn = np.random.default_rng([20250611, curve]).standard_normal((max(dimension, AXES), AXES))
    return np.linalg.qr(drawn)[0][:dimension]


def _lifted(batch: pd.DataFrame, longest: float) -> np.ndarray:
    """All vectors brought to one length, so that the nearest points have the largest inner product.

    Queries are scaled to it; the others get one more component that makes up for what they lack.
    """
    vectors = np.stack(batch["vector"].to_numpy())
    norms = np.linalg.norm(vectors, axis=1)
    query = batch["query"].to_numpy()
    scale = np.where(query, longest / norms, 1.0)
    return np.column_stack([vectors * scale[:, None], np.where(query, 0.0, np.sqrt(np.maximum(longest**2 - norms**2, 0)))])


def _spread(points: DataFrame, curves: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of all points along every axis of every curve."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lifted = _lifted(batch, longest)
            along = np.column_stack([lifted @ _axes(c, lifted.shape[1]) for c in range(curves)])
            yield pd.DataFrame({"axis": np.arange(along.shape[1]), "n": len(along), "one": along.sum(0), "two": (along**2).sum(0)})

    total = points.select("vector", "query").mapInPandas(run, "axis int, n long, one double, two double")
    sums = total.groupBy("axis").agg(F.sum("n"), F.sum("one"), F.sum("two")).orderBy("axis").toPandas().to_numpy()
    mean = sums[:, 2] / sums[:, 1]
    deviation = np.sqrt(np.maximum(sums[:, 3] / sums[:, 1] - mean**2, 1e-24))
    return mean.reshape(curves, AXES), deviation.reshape(curves, AXES)


def _places(points: DataFrame, curves: int, longest: float) -> DataFrame:
    """In which block of BLOCK_ROWS points each one lies on each curve: `node`, `query`, `curve`, `block`."""
    mean, deviation = _spread(points, curves, longest)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lifted = _lifted(batch, longest)
            for c in range(curves):
                z = (lifted @ _axes(c, lifted.shape[1]) - mean[c]) / deviation[c]
                shift = np.random.default_rng([c, 7]).random(AXES)
                cells = (np.clip(z / 6 + 0.5, 0, 0.999999) + shift) / 2 * (1 << BITS)
                yield pd.DataFrame({"node": batch["node"], "query": batch["query"], "curve": c, "key": hilbert_keys(cells.astype(np.int64), BITS)})

    keyed = points.mapInPandas(run, "node long, query boolean, curve int, key long")
    placed = in_order(keyed, [F.asc(c) for c in ("curve", "key", "node", "query")], "place")
    return stored(placed.select("node", "query", "curve", F.floor(F.col("place") % points.count() / BLOCK_ROWS).cast("int").alias("block")), "curve_places")


class Matches:
    """The `k` largest inner products of each query with all vectors shown so far; ties go to smaller nodes."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.nodes = np.zeros((len(queries), k), dtype=np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def show(self, vectors: np.ndarray, nodes: np.ndarray) -> None:
        k, slack = self.k, 1e-9  # sums in another order differ in their last digits
        for at in range(0, len(self.queries), 512):
            for i, rough in enumerate(self.queries[at : at + 512] @ vectors.T, at):
                near = np.flatnonzero(rough >= self.scores[i, -1] - slack)
                if len(near) > k:
                    near = near[rough[near] >= np.partition(rough[near], -k)[-k] - slack]
                if len(near):
                    scores = np.concatenate([self.scores[i], (vectors[near] * self.queries[i]).sum(axis=1)])
                    among = np.concatenate([self.nodes[i], nodes[near]])
                    order = np.lexsort((among, -scores))[:k]
                    self.nodes[i], self.scores[i] = among[order], scores[order]

    def table(self, ids: np.ndarray) -> pd.DataFrame:
        found = np.isfinite(self.scores)
        return pd.DataFrame({"query": np.repeat(ids, found.sum(axis=1)), "node": self.nodes[found], "score": self.scores[found]})


def _blocks_needed(points: DataFrame, places: DataFrame, k: int, recall: float) -> int:
    """Half the width of windows that find the share `recall` of the neighbours of SAMPLE queries."""
    drawn = points.where("query").orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("node", "vector").toPandas()
    ids, asked = drawn["node"].to_numpy(), np.stack(drawn["vector"].to_numpy())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Matches(asked, k)
        for batch in batches:
            best.show(np.stack(batch["vector"].to_numpy()), batch["node"].to_numpy())
        yield best.table(ids)

    every = points.where("not query").mapInPandas(run, "query long, node long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    truth = every.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k).select(F.col("query").alias("asked"), "node")
    own = places.where("query").select(F.col("node").alias("asked"), "curve", F.col("block").alias("from"))
    apart = (
        places.where("not query").join(F.broadcast(truth), "node")
        .join(own, ["asked", "curve"]).groupBy("asked", "node").agg(F.min(F.abs(F.col("block") - F.col("from"))).alias("apart"))
    )
    distances = np.sort(apart.select("apart").toPandas()["apart"].to_numpy())  # at most SAMPLE * k
    return max(1, int(distances[int(np.ceil(recall * len(distances))) - 1]))


def _compare(k: int):
    """Answer the queries of each stretch from its rows, which follow them in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, asked, best = None, [], None
        for batch in batches:
            for stretch, rows in batch.groupby(["curve", "stretch", "slice"], sort=False):
                if stretch != now:
                    if best:
                        yield best.table(ids)
                    now, asked, best = stretch, [], None
                queries, rows = rows[rows["query"]], rows[~rows["query"]]
                if len(queries):
                    asked.append(queries)
                if len(rows) and asked:
                    if best is None:
                        ids = np.concatenate([part["node"].to_numpy() for part in asked])
                        best = Matches(np.stack([v for part in asked for v in part["vector"]]), k)
                    best.show(np.stack(rows["vector"].to_numpy()), rows["node"].to_numpy())
        if best:
            yield best.table(ids)

    return run


def _search(points: DataFrame, places: DataFrame, reach: int, k: int) -> DataFrame:
    """The best `k` nodes for each query among all within `reach` blocks of its own: `query`, `node`, `score`."""
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = -(-3 * reach * BLOCK_ROWS // QUERY_ROWS)  # a stretch meets at most this many times QUERY_ROWS queries
    place = F.floor(F.col("block") / reach).cast("int")
    stretches = F.when(F.col("query"), F.sequence(place - 1, place + 1)).otherwise(F.array(place))
    own = F.pmod("block", F.lit(slices)).cast("int")
    every = F.when(F.col("query"), F.array(own)).otherwise(F.sequence(F.lit(0), F.lit(slices - 1)))
    key = ["curve", "stretch", "slice"]
    dealt = (
        places.withColumn("stretch", F.explode(stretches)).withColumn("slice", F.explode(every))
        .join(points, ["node", "query"]).select(*key, "query", "node", "vector")
        .repartition(parts, *key).sortWithinPartitions(*key, F.desc("query"))
    )
    # Several curves find the same node: it takes one rank, whatever its repeats.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = dealt.mapInPandas(_compare(k), "query long, node long, score double")
    return found.withColumn("nth", F.dense_rank().over(best)).where(F.col("nth") <= k).select("query", "node", "score").distinct()


def _usable(rows: DataFrame) -> DataFrame:
    """`id` and `vector` in doubles, without vectors that have no direction."""
    finite = "vector is not null and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) and exists(vector, v -> v != 0)"
    found = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    alike = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))
    return found.where("id is not null").where(finite).withColumn("alike", alike)


def nearest_along_curves(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 4, recall: float = 0.97) -> DataFrame:
    """The `k` vectors of largest inner product with each query, itself left out.

    Both inputs have `id` and `vector`; a row of `vectors` with a query's id is
    that query. Returns `query_id`, `rank` (from 1), `id` and `score`, ties to
    smaller ids. About the share `recall` of the true neighbours is found, and
    every score is exact. Null and zero vectors, those with null, infinite or
    NaN components, and those of another length than most take no part. Equal
    vectors are searched for once, however many they are. Ids should be unique.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, id long, score double"
    usable = _usable(vectors)
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    usable = stored(usable.where(F.size("vector") == common.length), "vectors")
    asked = stored(_usable(queries).where(F.size("vector") == common.length), "vector_queries")

    # Of equal vectors only the k + 1 smallest ids can be among the nearest of anything.
    first = usable.withColumn("nth", F.row_number().over(Window.partitionBy("alike").orderBy("id"))).where(F.col("nth") <= k + 1)
    about = [F.min("id").alias("node"), F.first("vector").alias("vector")]
    groups = stored(first.groupBy("alike").agg(*about, F.sort_array(F.collect_list("id")).alias("ids")), "vector_groups")
    asked_groups = stored(asked.groupBy("alike").agg(*about), "vector_query_groups")
    points = stored(
        groups.select("node", F.lit(False).alias("query"), "vector").union(asked_groups.select("node", F.lit(True), "vector")), "curve_points"
    )
    if asked_groups.isEmpty():
        return spark.createDataFrame([], schema)
    longest = groups.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)))).first()[0]

    places = _places(points, curves, longest)
    near = _search(points, places, _blocks_needed(points, places, k + 1, recall), k + 1)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = (
        near.join(groups.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
        .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("found"))
        .join(asked_groups.select(F.col("node").alias("query"), "alike"), "query").select("alike", "found")
    )
    each = split_lookup_join(asked.select(F.col("id").alias("query_id"), "alike"), answers, "alike", hot_keys(asked, "alike"))
    others = F.slice(F.filter("found", lambda one: one.id != F.col("query_id")), 1, k)
    return each.select("query_id", F.posexplode(others).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.id", "one.score"
    )
