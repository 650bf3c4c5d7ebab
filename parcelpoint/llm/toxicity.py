"""Toxicity by a factorization machine over hashed terms.

Besides a weight, each term has a vector; the product of two terms' vectors
adds to the score when both occur. Pairs such as an insult beside the name of a
group count so, even if neither term alone does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from parcelpoint.llm.tables import texts
from parcelpoint.llm.texthash import PUNCTUATION, chunks, word_hashes

TERM_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """`terms`: sorted hashed terms; `weights`: a weight and a vector for each."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def text_terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct hashed terms (runs of letters and digits) of each text."""
    for _, raw in chunks(texts):
        words, first = word_hashes(raw, PUNCTUATION)
        words = (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(words[a:b])


def _frequent(terms: list[np.ndarray], label: np.ndarray, least_texts: int, least_z: float) -> tuple[np.ndarray, np.ndarray]:
    """Terms of at least `least_texts` texts, and which of them occur with one label more often than chance explains."""
    total = np.bincount(np.concatenate(terms), minlength=1 << TERM_BITS)
    toxic = np.bincount(np.concatenate([t for t, y in zip(terms, label) if y]), minlength=1 << TERM_BITS)
    rate = label.mean()
    z = (toxic - total * rate) / np.sqrt(np.maximum(total * rate * (1 - rate), 1e-9))
    used = np.flatnonzero(total >= least_texts)
    return used, np.abs(z[used]) >= least_z


def _odds(weights: np.ndarray, bias: float, at: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of texts given by their terms' rows, one text after the other, and the sums they rest on."""
    w = weights[at]
    total = np.add.reduceat(w, start)
    pairs = total[:, 1:] ** 2 - np.add.reduceat(w[:, 1:] ** 2, start)
    return bias + total[:, 0] + pairs.sum(axis=1) / 2, total


def train_toxicity(sample: pd.DataFrame, factors: int = 8, steps: int = 600, least_texts: int = 5, least_z: float = 4.0) -> ToxicityModel | None:
    """A model from `text` and `label` (1: toxic), or None if either label is missing.

    Fitted by mini-batches with step sizes that shrink per weight (AdaGrad),
    from a fixed seed: first the terms that tell a label alone, then all terms
    of at least `least_texts` texts together, which learn from what is still
    missed, as one that tells nothing alone may do so beside another. The rarer label weighs more, by the root of the odds,
    as a missed toxic text costs more than its share of the rows.
    """
    label = sample["label"].to_numpy()
    if not {0, 1} <= set(label.tolist()):
        return None
    terms = list(text_terms(sample["text"].tolist()))
    used, telling = _frequent(terms, label, least_texts, least_z)
    row = np.full(1 << TERM_BITS, -1)
    row[used] = np.arange(len(used))
    every = [r[r >= 0] for r in (row[t] for t in terms)]
    rng = np.random.default_rng(1)
    weights = np.concatenate([np.zeros((len(used), 1)), rng.normal(0, 0.01, (len(used), factors))], axis=1)
    bias, seen, seen_bias, rate = float(np.log(label.mean() / (1 - label.mean()))), np.where(telling, 1e-6, 1e-3)[:, None] + np.zeros(weights.shape), 1e-6, 0.05
    weight = np.where(label == 1, np.sqrt((1 - label.mean()) / label.mean()), 1.0)
    batches = -(-len(every) // 256)
    rounds = -(-steps // batches)
    for rows in [[r[telling[r]] for r in every]] * rounds + [every] * rounds:
        for batch in np.array_split(rng.permutation(len(rows)), batches):
            size = np.array([len(rows[i]) for i in batch])
            at, full, odds = np.concatenate([rows[i] for i in batch]), size > 0, np.full(len(batch), bias)
            total = np.zeros((len(batch), 1 + factors))
            if full.any():
                odds[full], total[full] = _odds(weights, bias, at, (np.cumsum(size) - size)[full])
            miss = weight[batch] * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[batch])
            seen_bias += miss.mean() ** 2
            bias -= rate * miss.mean() / np.sqrt(seen_bias)
            if not full.any():
                continue
            each = np.repeat(miss, size)[:, None]
            slope = np.concatenate([each, each * (np.repeat(total[:, 1:], size, axis=0) - weights[at, 1:])], axis=1)
            order_at = np.argsort(at, kind="stable")
            touched, cut = np.unique(at[order_at], return_index=True)
            step = np.add.reduceat(slope[order_at], cut) / len(batch) + 3e-4 * weights[touched]
            seen[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(seen[touched])
    return ToxicityModel(used, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher is more toxic) of every whole text.

    A text without known terms, an empty or a null one gets the score of the
    bias alone. Without a model every score is 0. Columns other than `doc_id`
    and `text` are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = np.full(1 << TERM_BITS, -1, dtype=np.int32)
        if model:
            row[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            score = np.zeros(len(batch))
            if model and len(batch):
                rows = [r[r >= 0] for r in (row[t] for t in text_terms(batch["text"].tolist()))]
                size = np.array([len(r) for r in rows])
                odds, full = np.full(len(rows), model.bias), np.flatnonzero(size)
                if len(full):
                    odds[full] = _odds(model.weights, model.bias, np.concatenate(rows), (np.cumsum(size) - size)[full])[0]
                score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    return texts(documents).mapInPandas(run, "doc_id long, score double")
