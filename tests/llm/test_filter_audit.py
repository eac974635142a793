"""The filter audit against plain counts, on documents made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

from shelfspark.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, shard string, digest string"


def failures(docs) -> list[tuple]:
    """(part, failed filters, doc_id) of each document."""
    out = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [d for d, t, _ in docs if (t or "") == text and d is not None and (doc_id is None or d < doc_id)]
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), bool(smaller)]
        out.append((lang or "", {f for f, failed in zip("ABCDE", checks) if failed}, doc_id))
    return out


def test_report_equals_plain_counts(spark, monkeypatch):
    long = " ".join(f"wörd{i}" for i in range(150))
    texts = [None, "", "a b", long, long, long + " $", " ".join("xy"[i % 2] for i in range(120)), "ABC " * 101, long.upper() + " *",
             "  é　x " * 110, " ".join(str(i) for i in range(30_000)), long]
    docs = [(i, t, [None, "", "de", "fr"][i % 4]) for i, t in enumerate(texts)] + [(3, long, "fr"), (None, long, "de"), (None, "solo", "de")]
    labels = [(3, 1, 0), (4, 1, 1), (5, 0, 1), (5, 1, 0), (7, None, 1), (99, 1, 1)]
    monkeypatch.setattr(filter_audit, "SHARD_ENTRIES", 300)
    monkeypatch.setattr(filter_audit, "BUCKET_WORDS", 50)
    frame = spark.createDataFrame([(*d, "clash", None, "clash") for d in docs], DOCS).repartition(3)
    rows = filter_audit.audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    failed = failures(docs)
    good, toxic = {3, 4, 5}, {4, 5, 7}
    assert len(rows) == 3 * 120 * 5
    for r in rows:
        before, name = set(r.filter_order[:r.step - 1]), r.filter_order[r.step - 1]
        mine = [(f, d) for part, f, d in failed if part == r.part]
        removed = [d for f, d in mine if name in f and not f & before]
        assert r.kept == sum(not f & (before | {name}) for f, _ in mine)
        assert (r.removed, r.redundant) == (len(removed), sum(name in f for f, _ in mine) - len(removed))
        assert r.unique_fails == sum(f == {name} for f, _ in mine)
        assert (r.good_lost, r.toxic_lost) == (sum(d in good for d in removed), sum(d in toxic for d in removed))
        assert r.shapley == sum(name in f and not f & set(o[:o.index(name)]) for o in permutations("ABCDE") for f, _ in mine)


def test_matrix_numbers_words_alike_everywhere(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_ENTRIES", 4)
    monkeypatch.setattr(filter_audit, "BUCKET_WORDS", 3)
    texts = ["b a b", "c a", "", "d b b b e", "e a"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    number: dict[int, str] = {}
    for r in filter_audit.document_term_matrix(docs).collect():
        words = texts[r.doc.doc_id].split()
        assert sorted(r.counts) == sorted(words.count(w) for w in set(words))
        if len(set(words)) == 1 or r.doc.doc_id % 5 == 0:
            for n, c in zip(r.columns, r.counts):
                assert number.setdefault(n, {2: "b", 1: "a"}[c]) == {2: "b", 1: "a"}[c]
    assert len(number) == 2
    numbers = {n for r in filter_audit.document_term_matrix(docs).collect() for n in r.columns}
    assert numbers == set(range(5))


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
