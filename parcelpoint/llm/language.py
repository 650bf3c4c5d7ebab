"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.tables import texts

GRAM_BITS = 15
UNKNOWN = "und"

_NOT_LETTER = np.array([not chr(c).isalpha() for c in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """`log_probability`: a row for each hashed n-gram, a column for each language."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray


def text_grams(text: str) -> np.ndarray:
    """Hashed pairs and triples of a text's lower-case characters; all but letters count as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    low = codes < 256
    codes[low] = np.where(_NOT_LETTER[codes[low]], 32, codes[low])
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x165667B1)
    return np.concatenate([(two * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - GRAM_BITS), (three * np.uint32(0x297A2D39)) >> np.uint32(32 - GRAM_BITS)])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of a task's texts, counted by language; entry -1 has the number of texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            held = counts.setdefault(lang, np.zeros((1 << GRAM_BITS) + 1, dtype=np.int64))
            held[:-1] += np.bincount(text_grams(text), minlength=1 << GRAM_BITS)
            held[-1] += 1
    for lang, held in counts.items():
        at = np.flatnonzero(held)
        yield pd.DataFrame({"lang": lang, "gram": np.where(at == 1 << GRAM_BITS, -1, at), "n": held[at]})


def train_languages(documents: DataFrame) -> LanguageModel | None:
    """Count the n-grams of all texts with a non-null `lang`; None if there are none.

    The matrix has 2**GRAM_BITS rows and a column for each language, whatever
    the number of documents.
    """
    known = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInPandas(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if not len(counts):
        return None
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    texts = counts["gram"].to_numpy() == -1
    prior = np.zeros(len(languages))
    prior[column[texts]] = counts["n"][texts]
    grams = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    grams[counts["gram"][~texts], column[~texts]] += counts["n"][~texts]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`doc_id`, `lang_pred` and its probability `score` for every whole text.

    Texts that are null or have no letter get `und` and 0, as do all without a
    model. On a tie the alphabetically first language is taken. Columns other
    than `doc_id` and `text` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                if model and text and any(map(str.isalpha, text)):
                    found = np.bincount(text_grams(text), minlength=1 << GRAM_BITS)
                    at = np.flatnonzero(found)
                    odds = model.log_prior + found[at] @ model.log_probability[at].astype(np.float64)
                    best = int(odds.argmax())
                    names[i], scores[i] = model.languages[best], 1 / np.exp(odds - odds[best]).sum()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return texts(documents).mapInPandas(run, "doc_id long, lang_pred string, score double")
