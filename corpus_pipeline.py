"""From raw documents to packed training sequences, in five steps.

Each step takes the documents that the step before it kept, and is written to
the shared work folder before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpoint.llm.decontamination import SPAN, benchmark_overlaps, word_codes
from parcelpoint.llm.labels import labelled_texts
from parcelpoint.llm.near_join import near_duplicates
from parcelpoint.llm.packing import pack_documents
from parcelpoint.llm.quality import quality, train_quality
from parcelpoint.llm.secrets import find_secrets, mask_secrets
from parcelpoint.llm.tables import read, small_side, stored, without

#: Documents of lower quality are dropped.
LEAST_QUALITY = 0.3
#: Labelled texts drawn for each label, and their greatest length.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 50_000


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that pack better with bad examples than with good ones."""
    sample = labelled_texts(docs, read(spark, folder, "labels"), "quality", SAMPLE_ROWS, SAMPLE_CHARS)
    return docs.where(quality(train_quality(sample)) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates."""
    groups = stored(near_duplicates(docs, words=5, percent=80), "near_groups")
    return without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item or quote a part of it.

    An item of few words may stand in any text: it only counts against
    documents of which it makes up half or more.
    """
    leaks = stored(benchmark_overlaps(docs, read(spark, folder, "benchmark")), "benchmark_leaks")
    short = leaks.where(F.col("item_words") < SPAN).groupBy(F.col("doc_id").alias("_id")).agg(F.max("item_words").alias("_words"))
    little_else = docs.select("doc_id", "text").join(small_side(short), F.col("doc_id") == F.col("_id")).where(F.col("_words") * 2 >= F.size(word_codes("text")))
    return without(docs, leaks.where(F.col("item_words") >= SPAN).select("doc_id").union(little_else.select("doc_id")).distinct())


def mask_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with the secrets in their texts overwritten."""
    return mask_secrets(docs, stored(find_secrets(docs), "secrets"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents left into sequences of 2048, a row per piece with its ids."""
    return pack_documents(docs, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_bad_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, folder), name)
    return docs
