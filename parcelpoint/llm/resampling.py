"""Drawing documents that read like a target collection, by importance weights.

A document's features are its words and runs of neighbouring words, hashed into
a fixed number of buckets. A bucket's gain says how much more frequent it is in
the target than in the corpus; the mean gain of a document's features, with
random noise on top, decides which documents are drawn. Words come from an
untrained splitter that returns them with their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from parcelpoint.llm.tables import in_order, stored, texts
from parcelpoint.llm.texthash import LOWER

#: Letters, digits and all characters beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() or 65 <= b <= 90 for b in range(256)])

#: Longer texts are split in portions of about this many bytes, each ending between two words.
PORTION = 1 << 20


@lru_cache(maxsize=1)
def _splitter() -> Split:
    return Split(Regex(WORD), behavior="removed", invert=True)


def _portions(raw: bytes) -> Iterator[bytes]:
    while len(raw) > PORTION:
        gaps = np.flatnonzero(_BETWEEN[np.frombuffer(raw, dtype=np.uint8)])
        cut = int(gaps[max(0, np.searchsorted(gaps, PORTION) - 1)]) + 1 if len(gaps) else len(raw)
        yield raw[:cut]
        raw = raw[cut:]
    yield raw


def words(text: str) -> list[bytes]:
    """The words of a text in order, with A-Z lower-cased."""
    found = []
    for raw in _portions(text.encode("utf-8").translate(LOWER)):
        content = raw.decode("utf-8")
        spans = [span for _, span in _splitter().pre_tokenize_str(content)]
        if len(content) < len(raw):  # spans count code points
            at = np.append(np.flatnonzero((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80), len(raw)).tolist()
            spans = [(at[start], at[end]) for start, end in spans]
        found += [raw[start:end] for start, end in spans]
    return found


def feature_buckets(found: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to `longest` words, joined by single spaces."""
    sums = list(map(crc32, found))
    every = list(sums)
    for _ in range(1, longest):  # a run's checksum continues that of the run without its last word
        found = found[1:]
        sums = list(map(crc32, found, map(crc32, repeat(b" "), sums)))
        every += sums
    return np.array(every, dtype=np.int64) % buckets


def _features(longest: int, buckets: int):
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text or "")
                rows.append((doc_id, len(found), feature_buckets(found, longest, buckets).astype(kind).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "features"])

    return run


def _bucket_counts(featured: DataFrame, buckets: int, name: str) -> DataFrame:
    """How many features fall in each bucket; every task sends one row a bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch["features"]:
                counts += np.bincount(np.frombuffer(features, dtype=kind), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    return featured.select("features").mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    spark = corpus.sparkSession
    counts = (
        spark.range(buckets).withColumnRenamed("id", "bucket")
        .join(_bucket_counts(corpus, buckets, "s"), "bucket", "left").join(_bucket_counts(target, buckets, "t"), "bucket", "left")
        .orderBy("bucket").fillna(0)
    )
    s, t = counts.select("s", "t").toPandas().to_numpy(dtype=np.float64).T  # one row a bucket
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(gains: np.ndarray):
    kind = np.min_scalar_type(len(gains) - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(features, dtype=kind) for features in batch["features"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_words": batch["n_words"],
                "n_features": [len(f) for f in found],
                "weight": [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found],
            })

    return run


def importance_ranks(
    documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
    longest: int = 2, buckets: int = 10_000, least_words: int = 20,
) -> DataFrame:
    """Score all documents by likeness to the texts of `target` and rank those drawn.

    Returns `doc_id`, `n_features`, `weight` (mean gain of its features, 0
    without any), `score` (weight plus Gumbel noise) and `rank`: 1, 2, 3... for
    the `percent` of 100 highest scores among documents of at least
    `least_words` words, null for the others. Equal scores go by `doc_id`, which
    should be unique. Null texts count as empty; rows without `doc_id` are left
    out; other columns are ignored. An empty target only smooths the gains.
    """
    schema = "doc_id long, n_words long, features binary"
    featured = stored(texts(documents).mapInPandas(_features(longest, buckets), schema), "features")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInPandas(_features(longest, buckets), schema)
    gains = bucket_gains(featured, wanted, buckets)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    weighed = featured.mapInPandas(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = in_order(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).union(scored.where(~long_enough).select(*columns, F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, **settings: int) -> DataFrame:
    """The documents drawn by :func:`importance_ranks`, with all their columns."""
    drawn = importance_ranks(documents, target, percent, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return documents.join(drawn, F.col("doc_id") == F.col("_drawn"), "left_semi")
