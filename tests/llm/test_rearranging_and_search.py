"""Fill-in-middle texts, importance resampling and curve search against plain Python."""

import hashlib
import math
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelpoint.llm import resampling
from parcelpoint.llm.curves import hilbert_keys, nearest_along_curves
from parcelpoint.llm.infilling import fill_in_middle, original_text, points_before, skip_list
from parcelpoint.llm.resampling import importance_ranks, resample, words

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "The cat, the HAT and 3 mice.", None, "", " ", "a", "héllo wörld 日本語 \n\t x\x7fy 😀!", "has <P> inside", "ends with <", "P>S>M> <", "İstanbul ß",
    *(f"row {i} of the cat and the hat, twice {i}; the cat sat on mat number {i * 7} and then it left for good again" for i in range(60)),
    "ab 1" * 5000, "x" * 3000,
]


def draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def rearranged(doc_id, text):
    tokens, h = TOKEN.findall(text), draws(1, doc_id)
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    return (n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else (n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_fill_in_middle(documents):
    cut = fill_in_middle(documents(TEXTS)).withColumn("back", original_text(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in cut.collect()}
    assert len(got) == len(TEXTS) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(i, text or "") and r.back == (text or "")
    assert fill_in_middle(documents([])).count() == 0


def test_skip_list_reaches_every_rank():
    text = "one 2 thrée, 4!! 五 six  " * 30 + "end"
    lanes, ends = skip_list(text), [0]
    assert len(lanes) > 2
    for token in TOKEN.findall(text):
        ends.append(ends[-1] + len(token))
    assert [points_before(lanes, rank) for rank in range(len(ends))] == ends


def _features(text):
    found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return len(found), [zlib.crc32(f.encode()) % 10_000 for f in found + [" ".join(two) for two in zip(found, found[1:])]]


@pytest.mark.parametrize("target", [["The cat sat on a mat.", None, "cat cat"], []])
def test_importance_ranks(documents, target):
    features, wanted = [_features(t) for t in TEXTS], [b for t in target for b in _features(t)[1]]
    s = np.bincount([b for _, f in features for b in f], minlength=10_000) + 0.0
    t = np.bincount(np.array(wanted, dtype=int), minlength=10_000) + 0.0
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    want = {}
    for i, (n, f) in enumerate(features):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        want[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((draws(7, i)[0] + 0.5) / 2**32))), None]
    long_enough = sorted((i for i, (n, _) in enumerate(features) if n >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(long_enough[: 25 * len(long_enough) // 100], 1):
        want[i][3] = rank
    got = importance_ranks(documents(TEXTS), documents(target)).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want and len(got) == len(TEXTS)
    assert {r.doc_id for r in resample(documents(TEXTS), documents(target)).collect()} == {i for i, w in want.items() if w[3]}


def test_long_texts_are_split_between_words(monkeypatch):
    text = "ab, cd " * 50 + "é" * 90 + " x"
    whole = words(text)
    monkeypatch.setattr(resampling, "PORTION", 40)
    assert words(text) == whole == [w.encode() for w in WORD.findall(text)]


def test_hilbert_curve_visits_neighbours():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=axes)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _search(spark, vectors, k, **settings):
    rows = spark.createDataFrame([(i, v, "other") for i, v in vectors.items()], "id long, vector array<double>, score string")
    found = {}
    for r in nearest_along_curves(rows, rows.where("id % 20 = 0"), k, **settings).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.id, r.score))
    return found


def test_curve_search_recall(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 24)) * 2
    made = centres[draw.integers(0, 40, 12_000)] + draw.standard_normal((12_000, 24)) * 0.6  # lengths differ
    found, hits = _search(spark, {i: v.tolist() for i, v in enumerate(made)}, 10), 0
    assert len(found) == 600
    for query, near in found.items():
        scores = made @ made[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {i for i, _ in near})
        assert all(abs(score - made[i] @ made[query]) < 1e-9 for i, score in near)
    assert hits / 6000 >= 0.9


def test_curve_search_of_odd_vectors(spark):
    vectors = {i: [1.0, 0.0] for i in range(50)} | {60: [0.5, 0.5], 61: [0.0, 0.0], 62: None, 63: [None, 1.0], 64: [math.nan, 1.0], 65: [math.inf, 0.0], 66: [9.0] * 3, 80: [0.0, 2.0]}
    found = _search(spark, vectors, 4)
    assert found[0] == [(i, 1.0) for i in (1, 2, 3, 4)] and found[20] == [(i, 1.0) for i in (0, 1, 2, 3)]
    assert found[80] == [(60, 1.0), (0, 0.0), (1, 0.0), (2, 0.0)] and set(found) == {0, 20, 40, 60, 80}
    assert _search(spark, {20: [1.0], 1: [2.0]}, 4) == {20: [(1, 2.0)]}
    assert _search(spark, {20: None}, 4) == _search(spark, {}, 4) == {}
