"""Rearranging documents so that a model learns to fill in their middle.

A text is cut at two random token ranks, a token being a run of the letters
A-Z or any other single character. Both ranks are found in an indexable skip
list: its lowest lane holds the text's runs of letters and of other characters,
each express lane above it joins STRIDE nodes of the lane below, and every node
carries its width in tokens and in code points. Going right while the widths
stay within a rank, then down, gives the exact character at which to cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.tables import texts

STRIDE = 8
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def skip_list(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The lanes of a text, lowest first: widths of their nodes in tokens and in code points."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    if not len(data):
        return [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    letter = LETTERS[data]
    first = np.concatenate(([0], np.flatnonzero(letter[1:] != letter[:-1]) + 1))
    points = np.add.reduceat(((data & 0xC0) != 0x80).astype(np.int64), first)
    lanes = [(np.where(letter[first], 1, points), points)]
    while len(lanes[-1][0]) > STRIDE:
        ends = np.arange(0, len(lanes[-1][0]), STRIDE)
        lanes.append(tuple(np.add.reduceat(widths, ends) for widths in lanes[-1]))
    return lanes


def points_before(lanes: list[tuple[np.ndarray, np.ndarray]], rank: int) -> int:
    """How many code points precede the token of this rank; all of them for the rank after the last."""
    at = passed = 0
    for tokens, points in reversed(lanes):
        at *= STRIDE
        while at < len(tokens) and tokens[at] <= rank:
            rank -= int(tokens[at])
            passed += int(points[at])
            at += 1
    return passed + rank  # what is left of the rank lies in a run of single characters


def _cuts(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Number of tokens of each text, and the code points before either cut."""
    rows = []
    for content, a, b in zip(text, one, two):
        lanes = skip_list(content)
        tokens = int(lanes[-1][0].sum())
        low, high = sorted((a % (tokens + 1), b % (tokens + 1)))
        rows.append((tokens, points_before(lanes, low), points_before(lanes, high)))
    return pd.DataFrame(rows, columns=["tokens", "first", "second"])


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange whole documents for fill-in-middle training.

    Returns `doc_id`, `n` (tokens), `form`, `prefix_chars`, `middle_chars` and
    `output`. About `percent` of 100 documents are rearranged, as
    `<P>prefix<S>suffix<M>middle` (form psm) or, for `suffix_first` of 100,
    `<S>suffix<P>prefix<M>middle` (spm). The others keep their text (form
    plain, lengths null), and so do empty texts and those that hold a marker. A
    null text counts as an empty one. Rows without `doc_id` are left out; equal
    ids are cut at equal draws; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    drawn = texts(documents).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    cut = drawn.withColumn("cut", F.pandas_udf(_cuts, "tokens long, first long, second long")("text", "draw0", "draw1"))
    marked = F.greatest(*(F.instr("text", mark) for mark in (PREFIX, SUFFIX, MIDDLE))) > 0
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent)
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    return cut.withColumn("form", F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")).select(
        "doc_id",
        F.col("cut.tokens").alias("n"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that `output` was made from: rearranged texts hold each marker once."""
    parts, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def split(mark: str) -> tuple[Column, Column]:
        head = F.substring_index(parts, mark, 1)
        return F.substring(head, F.lit(len(PREFIX) + 1), F.length(head)), F.substring_index(parts, mark, -1)

    prefix, suffix = split(SUFFIX)
    last, first = split(PREFIX)
    return F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix)).otherwise(F.concat(first, middle, last))
