"""Shards of near-equal bytes by Karmarkar-Karp differencing.

A partial partition is a vector of shard sizes. The two with the largest spread
between their shards are combined in opposite order, largest onto smallest,
until one is left.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.tables import numbered, stored, texts

#: Groups, or partial partitions, combined in one task.
TASK_ITEMS = 10_000
TASK_PARTITIONS = 250


def difference(partial: np.ndarray) -> np.ndarray:
    """The shard of each entry of `partial` (partitions x shards), so that the shards' sums are near equal."""
    n, shards = partial.shape
    order = np.argsort(-partial, axis=1, kind="stable")
    sums = {i: partial[i, order[i]] for i in range(n)}
    heap = [(int(v[-1] - v[0]), i) for i, v in sums.items()]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums.pop(a) + sums.pop(b)[::-1]
        turn = np.argsort(-total, kind="stable")
        new = n + len(joined)
        sums[new] = total[turn]
        joined.append((a, b, turn.astype(np.int16)))
        heapq.heappush(heap, (int(total[turn[-1]] - total[turn[0]]), new))
    place = {heap[0][1]: np.arange(shards)} if heap else {}
    for new in range(n + len(joined) - 1, n - 1, -1):
        a, b, turn = joined[new - n]
        here = np.empty(shards, dtype=np.int64)
        here[turn] = place.pop(new)
        place[a], place[b] = here, here[::-1]
    shard = np.empty((n, shards), dtype=np.int64)
    for i in range(n):
        shard[i, order[i]] = place[i]
    return shard


def _combine(shards: int):
    """Combine a task's partial partitions, each given by its non-empty parts."""

    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["node", "part"], ignore_index=True)
        node, row = np.unique(items["node"], return_inverse=True)
        partial = np.zeros((len(node), shards), dtype=np.int64)
        partial[row, items["part"]] = items["bytes"]
        items["shard"] = difference(partial)[row, items["part"]]
        return items[["parent", "node", "part", "shard", "bytes"]]

    return run


def balanced_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Deal groups (`node` bigint, unique; `bytes` bigint) to shards: `node`, `shard`.

    Tasks partition up to about TASK_ITEMS groups each; their partial partitions
    are combined in the same way, level by level, so no task and no driver ever
    sees more than a bounded number of them.
    """
    schema = "parent long, node long, part int, shard int, bytes long"
    tasks = -(-groups.count() // TASK_ITEMS)
    level = groups.select("node", F.lit(0).alias("part"), "bytes").withColumn("parent", F.pmod(F.xxhash64("node"), F.lit(max(1, tasks))))
    dealt = None
    while True:
        done = stored(level.groupBy("parent").applyInPandas(_combine(shards), schema), "shards")
        if dealt is None:
            dealt = done.select(F.col("node").alias("group"), "parent", "shard")
        else:
            step = done.select(F.col("node").alias("parent"), F.col("part").alias("shard"), F.col("parent").alias("up"), F.col("shard").alias("to"))
            dealt = dealt.join(step, ["parent", "shard"]).select("group", F.col("up").alias("parent"), F.col("to").alias("shard"))
        if tasks <= 1:
            return dealt.select(F.col("group").alias("node"), "shard")
        tasks = -(-tasks // TASK_PARTITIONS)
        level = (
            done.groupBy(F.col("parent").alias("node"), F.col("shard").alias("part")).agg(F.sum("bytes").alias("bytes"))
            .withColumn("parent", F.pmod("node", F.lit(tasks)))
        )


def shard_documents(documents: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """Put documents into shards of near-equal bytes, equal texts together.

    Returns `doc_id`, `size` (UTF-8 bytes of the text plus `row_bytes`),
    `text_crc32`, `shard` and `slot`, the row's place in its shard from 0. A
    null text counts as an empty one. A group of equal texts is never divided,
    so a shard is larger than the others if one group alone is.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        texts(documents).select(
            "doc_id",
            (F.octet_length(text) + row_bytes).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("node"),
        ),
        "shard_rows",
    )
    groups = stored(rows.groupBy("node").agg(F.sum("size").alias("bytes")), "shard_groups")
    placed = rows.join(balanced_shards(groups, shards), "node")
    return numbered(placed, "shard", ["doc_id"], "slot", F.xxhash64("doc_id")).select("doc_id", "size", "text_crc32", "shard", "slot")
