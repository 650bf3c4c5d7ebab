"""The whole corpus pipeline on a small folder of tables made for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("lor", "mes", "tan", "vik", "pol", "ura") for b in ("em", "ado", "ine", "ost", "ul", "ari")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0-39, copies of them, one with a leaked item, ones without text; extra columns with common names."""
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    clean, leaked = [text(60) for _ in range(40)], text(30)
    rows = [*enumerate(clean), (100, clean[3]), (101, clean[4] + " more"), (102, f"{text(20)} {leaked} {text(5)}"), (103, "yes"), (104, ""), (105, None), (106, f"yes {text(50)}")]
    junk = [(200 + i, "".join(draw.choices("#@%0123456789", k=300))) for i in range(40)]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "x", True, 1) for i, t in rows + junk], "doc_id long, text string, label string, maybe boolean, _id int")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(40), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, dict(rows)


def test_pipeline_keeps_clean_documents_whole(spark, folder):
    path, texts = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == p.length and len(ids.setdefault(p.doc_id, [])) == p.start
        ids[p.doc_id] += p.ids
    assert set(range(40)) | {106} <= set(ids)  # a short item drops no ordinary document
    assert not {100, 101, 102, 103} & set(ids) and not set(range(200, 240)) & set(ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, found in ids.items():
        assert found == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
