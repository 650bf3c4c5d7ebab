"""Benchmark passages in training documents, found by spaced seeds.

A seed looks at fixed places of a short run of words and ignores the others, so
a replaced word spoils only the seeds that look at it. Documents and benchmark
items that share a seed are laid over each other there and compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.tables import maybe_among, small_side, stored, texts

#: Places of a run of eight words that each seed looks at.
SEEDS = ((0, 1, 3, 4, 7), (0, 1, 2, 5, 7), (0, 2, 3, 6, 7))
SPAN = 8
#: A quotation is told by so many words of an item in a row, of which so many at least are in place.
QUOTED, QUOTED_SAME = 13, 11


#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"


def word_codes(text: str) -> Column:
    """A hash for each lower-cased run of letters and digits; each letter of an UNSPACED script is a word."""
    words = F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}]+|(?<={UNSPACED})|(?={UNSPACED})"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.expr("cast(array() as array<bigint>)"))


def _seeded(rows: DataFrame, key: str, words: Column, shapes: tuple[tuple[int, ...], ...] = SEEDS, span: int = SPAN) -> DataFrame:
    """Each seed of each text: `key`, `at` (its first word) and `seed`. `shapes` are the places looked at in runs of `span` words."""

    def seeds(words: Column) -> Column:
        at = lambda i: F.array(*(F.xxhash64(F.lit(n), *(words[i + p] for p in places)) for n, places in enumerate(shapes)))
        return F.when(F.size(words) >= span, F.flatten(F.transform(F.sequence(F.lit(0), F.size(words) - span), at)))

    # As a lambda's argument the words are computed once a text, not once for every use.
    found = F.transform(F.array(words), seeds)[0]
    return rows.select(key, F.posexplode(found).alias("n", "seed")).select(key, F.expr(f"n div {len(shapes)}").cast("int").alias("at"), "seed")


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents that hold at least `least_share` of a benchmark item's words in place, or quote a part of it.

    A quotation has QUOTED_SAME of QUOTED words in a row, however long the item is.

    Returns `doc_id`, `item_id`, `matched_words` and `item_words`, one row per
    pair. Words are compared without case and punctuation. An item may lie in a
    document in several pieces, as after an inserted word; a word of the item
    counts once. Items of fewer than SPAN words are found only where all their
    words stand in a row. Null or empty texts overlap with nothing. Repeated
    benchmark rows count once; other columns are ignored.
    """
    docs = texts(documents)
    items = stored(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), word_codes("text").alias("words")).distinct(),
        "benchmark_words",
    )
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct().orderBy("n").collect()]

    def placed(items: DataFrame, *shape) -> DataFrame:
        seeds = small_side(_seeded(items, "item_id", F.col("words"), *shape).withColumnRenamed("at", "item_at"))
        found = _seeded(docs, "doc_id", word_codes("text"), *shape).join(seeds, "seed")
        return found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))

    whole = [placed(items.where(F.size("words") == n), (tuple(range(n)),), n) for n in short]
    hits = stored(reduce(DataFrame.union, whole, placed(items)).distinct(), "benchmark_hits")

    hit_docs = maybe_among(docs, hits.select("doc_id").distinct()).where("_maybe").select("doc_id", word_codes("text").alias("words"))
    shifts = hits.join(items.withColumnRenamed("words", "item"), "item_id").join(hit_docs, "doc_id")
    same = F.expr("filter(sequence(0, size(item) - 1), i -> get(words, i + shift) = item[i])")
    more = QUOTED_SAME - 1
    quoted = f"exists(sequence(0, greatest(size(places) - {QUOTED_SAME}, 0)), i -> get(places, i + {more}) - get(places, i) < {QUOTED})"
    return (
        shifts.select("doc_id", "item_id", F.size("item").alias("item_words"), F.explode(same).alias("word")).distinct()
        .groupBy("doc_id", "item_id").agg(F.count("word").alias("matched_words"), F.max("item_words").alias("item_words"), F.sort_array(F.collect_list("word")).alias("places"))
        .where((F.col("matched_words") >= F.col("item_words") * least_share) | F.expr(quoted)).drop("places")
    )
