"""Scoring texts by an interpolated modified Kneser-Ney bigram model of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.count_tables import ROWS, CountTable, count_table, dealt, summed
from parcelpoint.llm.tables import texts
from parcelpoint.llm.texthash import chunks, word_hashes

#: The end of a text is a token; it also stands before the first word.
END = np.uint64(0x0123456789ABCDEF)
PART_BYTES = 64_000_000
#: Bits of a word's id; two ids make the key of a pair.
ID_BITS = 32


@dataclass(frozen=True)
class BigramModel:
    """`words`: counts by word hash; a word's number there is its id in the other tables.

    `pairs`: counts by two ids, 32 bits each. `facts`, by id and two bits: how
    many different words follow it once (0), twice (1) or more often (2), and
    how many different words come before it (3).
    """

    words: CountTable
    pairs: CountTable
    facts: CountTable
    tokens: int


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each closed by END, and the place of each text's first token."""
    hashes, sizes = [], []
    for _, raw in chunks(texts):
        words, first = word_hashes(raw)
        hashes.append(np.insert(words, first[1:], END))
        sizes.append(np.diff(first) + 1)
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64), np.cumsum(sizes) - sizes


def _ids(words: CountTable, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens' ids and counts, and which of them each token is."""
    distinct, which = np.unique(tokens, return_inverse=True)
    return *words.find(distinct), which


def _pair_keys(ids: np.ndarray, start: np.ndarray, end: int) -> np.ndarray:
    """Each token's id with that of the token before it."""
    before = np.concatenate(([end], ids[:-1]))
    before[start] = end
    return before.astype(np.uint64) << np.uint64(ID_BITS) | ids.astype(np.uint64)


def train_bigrams(documents: DataFrame) -> BigramModel:
    """Count the words and word pairs of all texts; a null text counts as an empty one."""
    corpus = documents.select("text")
    size = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size // PART_BYTES).bit_length())

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from dealt(*summed(_tokens(batch["text"].tolist())[0]), bits)

    words = count_table(corpus.mapInPandas(words_of, ROWS), bits)
    if len(words) >> ID_BITS:
        raise OverflowError(f"{len(words)} different words don't fit ids of {ID_BITS} bits")
    end = int(words.find(np.array([END]))[0][0])

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, start = _tokens(batch["text"].tolist())
            if len(tokens):
                ids, _, which = _ids(words, tokens)
                yield from dealt(*summed(_pair_keys(ids[which], start, end)), bits)

    pairs = count_table(corpus.mapInPandas(pairs_of, ROWS), bits)

    def facts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in batch["id"] if p in pairs.parts):
            keys, counts = pairs.read(part)
            before = keys >> np.uint64(ID_BITS) << np.uint64(2) | np.minimum(counts, 3).astype(np.uint64) - np.uint64(1)
            after = (keys & np.uint64(0xFFFFFFFF)) << np.uint64(2) | np.uint64(3)
            yield from dealt(*summed(np.concatenate([before, after])), bits)

    parts = documents.sparkSession.range(0, 1 << bits, 1, 1 << bits)
    facts = count_table(parts.mapInPandas(facts_of, ROWS), bits)
    tokens = sum(int(r[0]) for r in parts.mapInPandas(_totals(words), "n long").collect())
    return BigramModel(words, pairs, facts, tokens)


def _totals(table: CountTable):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n": [int(table.read(p)[1].sum(dtype=np.int64)) for p in batch["id"] if p in table.parts]}, dtype="int64")

    return run


def discounts(few: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many keys have counts 1 to 4.

    Always more than nothing, so that words unseen after another keep some
    probability: where the counts of counts are too few or too odd for an
    estimate, half of the count is taken off.
    """
    n = few[1:5].astype(float)
    y = n[0] / max(n[0] + 2 * n[1], 1)
    off = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.0 for k in (1, 2, 3)]
    return np.array([0.0, *(d if 0 < d < k else k / 2 for k, d in enumerate(off, 1))])


def score_texts(documents: DataFrame, model: BigramModel) -> DataFrame:
    """Score every whole text.

    Returns `doc_id`, `n_tokens` (words and the end), `n_known` (tokens that
    the training texts have), `base_score` (log10 probability by add-one word
    frequencies) and `score` (that of the bigram model). A null text counts as
    an empty one, which has its end alone.
    """
    vocabulary, total_pairs = len(model.words), max(1, len(model.pairs))
    off, off_low = discounts(model.pairs.few.sum(axis=0)), discounts(model.facts.few[3])
    once, twice = model.facts.few[3][1:3]
    spare = (off_low[1] * once + off_low[2] * twice + off_low[3] * (vocabulary - once - twice)) / total_pairs if vocabulary else 1.0
    end = int(model.words.find(np.array([END]))[0][0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, start = _tokens(batch["text"].tolist())
            if not len(tokens):
                continue
            ids, counts, which = _ids(model.words, tokens)
            fact = lambda k: model.facts.find(ids.astype(np.uint64) << np.uint64(2) | np.uint64(k))[1] * (ids >= 0)
            before = fact(3)
            low = (before - off_low[np.minimum(before, 3)]) / total_pairs + spare / (vocabulary + 1)
            held_back = sum(off[k + 1] * fact(k) for k in range(3)) / np.maximum(counts, 1)
            held_back[counts == 0] = 1.0
            last = np.concatenate(([0], which[:-1]))
            last[start] = np.searchsorted(np.unique(tokens), END)
            distinct, pair = np.unique(_pair_keys(ids[which], start, end), return_inverse=True)
            seen = model.pairs.find(distinct)[1][pair] * ((ids[which] >= 0) & (ids[last] >= 0))
            p = (seen - off[np.minimum(seen, 3)]) / np.maximum(counts[last], 1) + held_back[last] * low[which]
            base = np.log10((counts + 1) / (model.tokens + vocabulary + 1))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(np.append(start, len(tokens))),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64)[which], start),
                "base_score": np.add.reduceat(base[which], start),
                "score": np.add.reduceat(np.log10(p), start),
            })

    return texts(documents).mapInPandas(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
