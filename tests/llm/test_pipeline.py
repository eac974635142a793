"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the river bends where old stones hold warm light under wide clouds and quiet trees".split(),
         "de": "über dem Fluß stehen große Bäume während müde Wolken langsam nach Süden ziehen".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, position string, kept string, component_id string"


def text(seed: int, lang: str = "en", n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(50)) for _ in range(n))


def write(spark, folder, docs, items) -> str:
    spark.createDataFrame([(*d, "clash", "clash", None, None) for d in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_decisions_take_effect(spark, tmp_path):
    docs = [(i, text(i, "de" if i % 2 else "en"), "de" if i % 2 else "en", f"s{i % 3}") for i in range(60)]
    passage = " ".join(f"item{i}" for i in range(14))
    docs += [(100, docs[0][1], "en", "s1"),                                  # a copy
             (101, text(101) + " " + passage + " " + text(102), "en", "s1"),  # holds a benchmark passage
             (102, "same words here now and " * 30, "en", "s2"),              # repeats itself
             (103, None, None, None), (104, "", "en", "s0"), (None, text(300), None, None), (105, text(105, n=9_000), "en", "long")]
    found = corpus_pipeline.run(spark, write(spark, tmp_path, docs, [("q", passage), ("null", None)]))
    rows = found.collect()
    ids = {r.doc_id for r in rows}
    assert ids == {*range(60), None, 105}
    assert found.columns == ["doc_id", "text", "lang", "source", "n_words", "kept", "component_id", "epoch", "position"]


def test_empty_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [("q", "a b")])).count() == 0
