"""Exact Jaccard join of documents on word shingles, by parity sketches.

Every shingle toggles one bit of its document's sketch, so two sketches differ
in at most as many bits as the shingle sets differ in elements. Sets that are
similar enough, whose smaller one has `a` elements, differ in at most
`a * (100 - percent) / percent`. The sketch is cut into one segment more than
that, and at least one segment must then be equal: documents are joined on
equal segments within a band of sizes, dissimilar pairs are dropped by the
distance of a short sketch, and the rest are compared set by set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpoint.llm.tables import maybe_among, stored, texts
from parcelpoint.llm.texthash import chunks, mix, shingle_sets
from parcelpoint.operators.components import components

SKETCH_WORDS = 16
SMALL_SEGMENTS = 64

_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def size_bands(largest: int, percent: int) -> np.ndarray:
    """First size of each band; sets that can be similar lie in the same or in neighbouring bands."""
    first = [1, 2]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, (first[-1] - 1) * 100 // percent + 1))
    return np.array(first, dtype=np.int64)


def segment_keys(sets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of non-empty sets: for each, the index of its set, then the key.

    A segment's toggled bits are held as the XOR of one 64-bit code per
    shingle. Segments with at most one shingle are equal in many unrelated
    sets. In sketches of up to SMALL_SEGMENTS segments they count only together
    with an equal segment of a second sketch, which similar sets have as well.
    Larger sketches leave them out: two similar sets have so many equal
    segments that all of them are this short in fewer than one of 10**12 pairs.
    """
    bands = size_bands(int(sizes.max()), percent)
    own = np.searchsorted(bands, sizes, side="right") - 1
    owners, keys = [], []
    for step in (0, 1):  # as the smaller set of a pair, then as the larger one from the next band
        band = own - step
        use = band >= 0
        docs = np.flatnonzero(use)
        if not len(docs):
            continue
        count = (bands[band[docs] + 1] - 1) * (100 - percent) // percent + 1
        first = np.concatenate(([0], np.cumsum(count)))
        values = sets[np.repeat(use, sizes)]
        row = np.repeat(np.arange(len(docs)), sizes[docs])
        parts = count[row].astype(np.uint64)
        slot = ((values >> np.uint64(32)) * parts >> np.uint64(32)).astype(np.int64) + first[row]
        start = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
        length = np.diff(np.append(start, len(slot)))
        sketch = np.zeros(first[-1], dtype=np.uint64)
        held = np.zeros(first[-1], dtype=np.int64)
        sketch[slot[start]] = np.bitwise_xor.reduceat(mix(values), start)
        held[slot[start]] = length
        of = np.repeat(np.arange(len(docs)), count)
        at = np.arange(first[-1]) - first[of]
        label = mix((band[docs][of] * 1_000_003 + at).astype(np.uint64))
        full = (held > 1) | (count[of] == 1)
        owners.append(docs[of[full]])
        keys.append(mix(sketch[full] + label[full]))
        thin = np.flatnonzero(~full & (count[of] <= SMALL_SEGMENTS))
        if len(thin):
            again = mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            slot = ((again >> np.uint64(32)) * parts >> np.uint64(32)).astype(np.int64) + first[row]
            order = np.argsort(slot, kind="stable")
            start = np.flatnonzero(np.concatenate(([True], np.diff(slot[order]) != 0)))
            second = np.zeros(first[-1], dtype=np.uint64)
            second[slot[order][start]] = np.bitwise_xor.reduceat(mix(again)[order], start)
            pairs = count[of[thin]]
            one = np.repeat(thin, pairs)
            two = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs) + first[of[one]]
            owners.append(docs[of[one]])
            keys.append(mix(mix(sketch[one] + label[one]) + second[two] + label[two] * np.uint64(3)))
    return np.concatenate(owners), np.concatenate(keys)


def _describe(words: int, percent: int | None = None):
    """Per document its set size, set fingerprint and short sketch; with `percent` rows of a fingerprint and a join key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            for at, raw in chunks(batch["text"].tolist()):
                sets, sizes = shingle_sets(raw, words)
                n = len(raw)
                row = np.repeat(np.arange(n), sizes)
                codes = mix(sets + np.uint64(0x51ED270B))
                bits = np.bincount(row * 64 * SKETCH_WORDS + (codes >> np.uint64(54)).astype(np.int64), minlength=n * 64 * SKETCH_WORDS)
                short = np.packbits((bits & 1).astype(np.uint8)).view(np.int64).reshape(n, SKETCH_WORDS)
                full = np.flatnonzero(sizes)
                print_ = np.zeros(n, dtype=np.uint64)
                if len(full):
                    first = (np.cumsum(sizes) - sizes)[full]
                    print_[full] = mix(np.add.reduceat(codes, first) + sizes[full].astype(np.uint64))
                if percent is None:
                    out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[at : at + n].to_numpy(), "n_shingles": sizes, "class": print_.view(np.int64)})
                    for i, name in enumerate(_SKETCH):
                        out[name] = short[:, i]
                    yield out
                elif len(full):
                    owner, key = segment_keys(sets, sizes[full], percent)
                    new = np.zeros(len(full), dtype=bool)  # equal sets have equal keys
                    new[np.unique(print_[full], return_index=True)[1]] = True
                    new &= ~np.isin(print_[full], list(seen)) if seen else True
                    seen.update(print_[full][new].tolist())
                    use = new[owner]
                    yield pd.DataFrame({"class": print_[full][owner[use]].view(np.int64), "key": key[use].view(np.int64)})

    return run


def _shingles(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, raw in chunks(batch["text"].tolist()):
                sets, sizes = shingle_sets(raw, words)
                yield pd.DataFrame({"node": batch["doc_id"].iloc[at : at + len(raw)].to_numpy(), "shingles": np.split(sets.view(np.int64), np.cumsum(sizes)[:-1])})

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or short sketches prove them too different."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (apart * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = maybe_among(docs, ids).where("_maybe").mapInPandas(_shingles(words), "node long, shingles array<long>")
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .withColumn("common", F.size(F.array_intersect("left", "right")))
    )
    return both.where(F.col("common") * 100 >= (F.size("left") + F.size("right") - F.col("common")) * percent).select("a", "b")


def _merged(groups: DataFrame | None, pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The groups after linking those of the pairs of nodes, `a` and `b`, that are similar enough."""
    links = stored(_verified(stored(pairs, "near_pairs"), docs, words, percent), "near_links")
    if groups is None:
        return components(links)
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _ordered(one: str, two: str) -> list[Column]:
    return [F.least(one, two).alias("a"), F.greatest(one, two).alias("b")]


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs of nodes that their short sketches don't rule out."""
    about = F.struct("n_shingles", *_SKETCH)
    both = (
        pairs.distinct().join(classes.select(F.col("node").alias("a"), about.alias("one")), "a")
        .join(classes.select(F.col("node").alias("b"), about.alias("two")), "b")
    )
    return both.where(_may_link("one", "two", percent)).select("a", "b")


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those segments that more than one group shares, with their `component`."""
    whole = Window.partitionBy("key")
    known = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return known.withColumn("low", F.min("component").over(whole)).withColumn("high", F.max("component").over(whole)).where("low != high").drop("low", "high")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of `node` and `first` that are in different groups."""
    of_first = groups.select(F.col("node").alias("first"), F.col("component").alias("other"))
    known = pairs.join(groups, "node", "left").join(of_first, "first", "left")
    return known.where(F.coalesce("component", "node") != F.coalesce("other", "first")).select("node", "first")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by similar shingle sets: `doc_id`, `n_shingles`, `component_id`.

    Two documents are linked when `100 * |A & B| >= percent * |A | B|` for
    their sets of distinct `words`-word shingles; `component_id` is the
    smallest id reachable over links. A text with fewer words counts as one
    shingle. A null text, or one without words, has no shingles and is linked
    with nothing. `documents` needs unique `doc_id` and `text`; other columns
    are ignored. No link is lost and no group is capped: copies are reduced to
    one document first, and documents are compared with those in the midst of
    their copies before comparing what is still apart.
    """
    docs = texts(documents)
    schema = "doc_id long, n_shingles long, class long, " + ", ".join(f"{s} long" for s in _SKETCH)
    described = stored(docs.mapInPandas(_describe(words), schema), "near_described")
    classes = stored(
        described.where("n_shingles > 0").groupBy("class")
        .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), *(F.min(s).alias(s) for s in _SKETCH)),
        "near_classes",
    )

    # The keys outweigh the texts, so they go straight to the shuffle and are never stored.
    by_key = Window.partitionBy("key").orderBy("class")
    shared = (
        docs.mapInPandas(_describe(words, percent), "class long, key long")
        .withColumn("before", F.lag("class").over(by_key)).withColumn("after", F.lead("class").over(by_key))
        .where("before != class or after != class").select("key", "class").distinct()
    )
    segments = stored(shared.join(classes.select("class", "node"), "class").select("key", "node"), "near_segments")

    # A document that meets many others in its segments lies in the midst of its copies, and is likely to be linked with them.
    meets = segments.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).groupBy("node").agg(F.sum("n").alias("meets"))
    members = stored(segments.join(meets, "node"), "near_members")
    lead = Window.partitionBy("key").orderBy(F.desc("meets"), "node")
    star = stored(
        members.select("node", F.first("node").over(lead).alias("first")).where("node != first")
        .groupBy("node", "first").agg(F.count(F.lit(1)).alias("times")),
        "near_star",
    )

    # Each document is compared with the one that leads most of its segments, which joins large groups at once.
    nearest = star.groupBy("node").agg(F.max_by("first", F.struct("times", "first")).alias("first"))
    groups = _merged(None, _likely(nearest.select(*_ordered("node", "first")), classes, percent), docs, words, percent)

    # Then with those leading its other segments, unless they are in its group by now.
    groups = _merged(groups, _likely(_apart(star, groups).select(*_ordered("node", "first")), classes, percent), docs, words, percent)

    # Whatever shares a segment and is still in different groups is compared as well.
    about = F.struct("node", "n_shingles", *_SKETCH)
    placed = _placed(members, groups).withColumn("first", F.first("component").over(lead))
    rows = stored(placed.join(classes.select("node", about.alias("one")), "node").select("key", "one", "component", (F.col("component") == F.col("first")).alias("inner")), "near_placed")
    apart = rows.where("not inner").select("key", F.col("one").alias("two"), F.col("component").alias("other"))
    cross = rows.join(apart, "key").where("component != other and (inner or one.node < two.node)").where(_may_link("one", "two", percent))
    groups = _merged(groups, cross.select(*_ordered("one.node", "two.node")).distinct(), docs, words, percent)

    found = classes.select("class", "node").join(groups, "node", "left").select("class", F.coalesce("component", "node").alias("component"))
    return (
        described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
        .join(found, "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
