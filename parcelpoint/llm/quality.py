"""Text quality by compression: a text that packs better with good examples is good."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.tables import texts

LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the line from size difference to log-odds."""

    good: bytes
    bad: bytes
    slope: float
    bias: float


def _dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"\n".join(texts)[:size]


def _differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """How many bytes more each text takes with the bad dictionary, by the root of its length."""
    packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]
    sizes = np.array([[len(p.compress(t)) for p in packers] for t in texts], dtype=np.float64).reshape(-1, 2)
    return (sizes[:, 1] - sizes[:, 0]) / np.sqrt([len(t) + 1 for t in texts])


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a one-variable logistic regression, lightly held to zero."""
    w = np.zeros(2)
    a = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train_quality(sample: pd.DataFrame, dictionary_bytes: int = 64_000) -> QualityModel | None:
    """A model from `text` and `label` (1: good), or None if either label is missing.

    Three of four texts fill the dictionaries, the others set the calibration,
    since a text packs too well with a dictionary made from itself.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in sample["text"]]
    label = sample["label"].to_numpy()
    if not {0, 1} <= set(label.tolist()):
        return None
    tuning = np.zeros(len(label), dtype=bool)
    for v in (0, 1):
        tuning[np.flatnonzero(label == v)[3::4]] = True
    fill = lambda v: [t for t, one, held in zip(raw, label, tuning) if one == v and not held]
    good, bad = _dictionary(fill(1), dictionary_bytes), _dictionary(fill(0), dictionary_bytes)
    held = tuning if len(set(label[tuning].tolist())) == 2 else np.ones(len(label), dtype=bool)
    slope, bias = _fit_line(_differences([t for t, h in zip(raw, held) if h], good, bad), label[held])
    return QualityModel(good, bad, slope, bias)


def quality(model: QualityModel | None) -> Column:
    """The quality of the column `text`, 0 to 1; higher is better.

    A null text scores as an empty one, which gives no evidence: its score is
    the calibration's at no difference. Without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in column]
        if model is None or not raw:
            return pd.Series(np.full(len(raw), 0.5))
        odds = model.slope * _differences(raw, model.good, model.bad) + model.bias
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score("text")


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """`doc_id` and `score` of every whole text; other columns are ignored."""
    return texts(documents).select("doc_id", quality(model).alias("score"))
