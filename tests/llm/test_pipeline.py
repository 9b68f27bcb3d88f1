"""The corpus pipeline as chained, over small tables of made-up documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose and what each stage should drop: shouting, a copy, a near copy and a benchmark passage."""
    rng = np.random.default_rng(9)
    plain = [f"w{k}" for k in range(400)]
    prose = [" ".join(rng.choice(plain, 400)) for _ in range(60)]
    item = " ".join(rng.choice(plain, 30))
    near = prose[2].split()
    near[7] = "changed"
    clean = dict(enumerate(prose))
    dropped = {
        "quality classifier": {i: " ".join(rng.choice(plain, 60)).upper() + " !!" for i in range(100, 130)},
        "exact dedup": {200: prose[1].replace(" ", "\n")},
        "near dedup": {300: " ".join(near)},
        "benchmark decontamination": {400: f"{prose[3][:900]} {item} {prose[4][:900]}"},
    }
    return clean, dropped, item


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    clean, dropped, item = corpus
    texts = clean | {i: t for part in dropped.values() for i, t in part.items()}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    ratings = [(i, int(i not in dropped["quality classifier"]), 0) for i in texts if i < 50 or 100 <= i < 120]
    spark.createDataFrame(ratings, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_its_own_documents_only(spark, corpus, folder, tokenizer_dir):
    clean, dropped, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder))
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        gone = left - now
        if name in ("exact dedup", "near dedup"):  # one of each pair goes, by a rule of its own
            assert docs.columns == columns and gone in ({*dropped[name]}, {1 if name == "exact dedup" else 2})
        else:
            assert docs.columns == columns and gone == {*dropped[name]}, name
        left = now
    assert len(left) == len(clean)


def test_packed_sequences_hold_the_texts_that_are_left(spark, corpus, folder, tokenizer_dir):
    clean, _, _ = corpus
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    whole: dict[int, bytes] = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect():
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    assert len(whole) == len(clean) and {*clean} - {*whole} <= {1, 2}
    for i in {*clean} & {*whole}:
        assert np.frombuffer(whole[i], "<u4").tolist() == [*library.encode(clean[i], add_special_tokens=False).ids, 0]
