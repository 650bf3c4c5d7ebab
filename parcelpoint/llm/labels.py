"""Bounded samples of labelled texts, and which documents are held out of them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """A part of the documents by id: crc32 of the id's text modulo `parts`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> pd.DataFrame:
    """Up to `rows` texts of each label 0 and 1, with columns `text` and `label`, in a fixed order.

    Rows are drawn by a hash of `doc_id`; null texts and texts of more than
    `longest` characters are left out of the sample (never cut), which bounds
    what is fetched. Only the drawn ids are sent to the scan of the texts.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == v).orderBy(F.xxhash64("_id"), "_id").limit(rows) for v in (0, 1)]
    ids = F.broadcast(drawn[0].union(drawn[1]))
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest).join(ids, F.col("doc_id") == F.col("_id"))
    sample = texts.select("_id", "text", "label").toPandas()
    return sample.sort_values("_id", kind="stable", ignore_index=True)[["text", "label"]]
