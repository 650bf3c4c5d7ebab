"""Packing tokenized documents into fixed windows with minimum bin slack.

Documents are cut into whole windows and one rest each. How many rests there
are of each length is all that the packing needs: for the longest rest left,
the set of sums that the others can reach, held as the bits of one number,
shows what fills its window closest. The same filling is used as often as the
lengths last, so the work depends on the window, not on the number of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpoint.llm.tables import numbered, stored, texts

#: How a byte-level vocabulary of this kind splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ids that a task holds before it hands on their pieces; a longer document is handed on alone.
HELD_IDS = 1_000_000


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file, loaded once for all tasks of a worker."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # The file writes bytes as printable characters: those that aren't printable, in order, from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def fill_windows(counts: np.ndarray, window: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings of windows that use up `counts[n]` pieces of each length n: how often, and pieces by length."""
    left = {n: int(c) for n, c in enumerate(counts) if n and c}
    out = []
    while left:
        longest = max(left)
        room = window - longest
        left[longest] -= 1
        reach, steps = 1, []
        for n in sorted(left, reverse=True):
            most, times = min(left[n], room // n), 1
            while most > 0 and not reach >> room & 1:
                times = min(times, most)
                steps.append((n, times, reach))
                reach |= reach << n * times & (1 << room + 1) - 1
                most -= times
                times *= 2
        left[longest] += 1
        at, used = reach.bit_length() - 1, {longest: 1}
        for n, times, before in reversed(steps):
            if not before >> at & 1:
                used[n] = used.get(n, 0) + times
                at -= n * times
        repeat = min(left[n] // k for n, k in used.items())
        out.append((repeat, used))
        for n, k in used.items():
            left[n] -= k * repeat
            if not left[n]:
                del left[n]
    return out


def _places(spark: SparkSession, fillings: list[tuple[int, dict[int, int]]]) -> DataFrame:
    """Where the pieces of each length go, by ranges of their numbers."""
    rows, taken, sequence = [], {}, 0
    for repeat, used in fillings:
        offset = 0
        for n, k in used.items():
            first = taken.get(n, 0)
            taken[n] = first + k * repeat
            rows.append((n, first, taken[n], k, sequence, offset))
            offset += n * k
        sequence += repeat
    return spark.createDataFrame(rows, "length long, first long, beyond long, each long, sequence long, at long")


def _pieces(vocabulary: str, window: int, end_id: int, keep_ids: bool):
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).astype("<i4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), *([piece] if keep_ids else [])))
                held += len(ids)
                if held >= HELD_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return run


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, window: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Pack the token ids of whole documents, each closed by `end_id`, into windows.

    Returns a row per piece: `doc_id`, `start` (ids of its document before it),
    `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers),
    `doc_tokens`, `sequence_id` and `offset`, and with `keep_ids` the `ids`
    themselves. Each id is in exactly one piece;
    a sequence's pieces follow each other from offset 0. A null text counts as
    an empty one and has the closing id alone. `vocabulary` is a byte-level
    tokenizer file that every executor can read, by default
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids array<int>" if keep_ids else ""
    written = stored(texts(documents).mapInPandas(_pieces(vocabulary, window, end_id, keep_ids), schema), "pieces")
    pieces = written.drop("ids")
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    places = F.broadcast(_places(documents.sparkSession, fill_windows(counts, window)))
    ranked = numbered(pieces, "length", ["doc_id", "start"], "rank", F.xxhash64("doc_id", "start"))
    rank = F.col("rank") - F.col("first")
    packed = (
        ranked.join(places, "length").where("rank >= first and rank < beyond")
        .withColumn("sequence_id", F.col("sequence") + F.floor(rank / F.col("each")).cast("long"))
        .withColumn("offset", F.col("at") + rank % F.col("each") * F.col("length"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
    if not keep_ids:
        return packed
    ids = written.select(F.col("doc_id").alias("_doc"), F.col("start").alias("_start"), "ids")
    return packed.join(ids, (F.col("doc_id") == F.col("_doc")) & (F.col("start") == F.col("_start"))).drop("_doc", "_start")
