"""Spelling variants against plain edit distances, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from shelfspark.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str | None]) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 7 and c >= 2}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(close[w]), n.get(form[w]))
    return out


def test_forms_equal_plain_edit_distances(spark, monkeypatch):
    rng = random.Random(5)
    words = ["riverbed", "riverbad", "riverbd", "rivérbed", "harbours", "harbour", "barbours", "harbors"]
    counts = [300, 30, 3, 2, 40, 40, 4, 2]
    for _ in range(300):  # anagrams and their neighbours share letter counts
        words.append("".join(rng.choices("abÿé", k=rng.randint(6, 9))))
        counts.append(rng.choice([1, 2, 2, 3, 25]))
    long = "ab" * 3_000
    words += [long, long + "a", "a" * 40, "a" * 41, "a" * 39 + "b"]
    counts += [2, 20, 2, 2, 30]
    rows = [w for w, c in zip(words, counts) for _ in range(c)] + [None, "", "short", "short"]
    frame = spark.createDataFrame([(w, "clash", 1) for w in rows], "word string, form string, n int").repartition(5)
    monkeypatch.setattr(spelling, "PART_WORDS", 20)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(frame).collect()}
    assert found == expected(rows)
    assert found["riverbd"][:2] == ("riverbed", "riverbed") and found["riverbad"][0] == "riverbed"


def test_crowded_leaves_are_cut_into_blocks(spark, monkeypatch):
    words = ["".join(w) for w in {tuple(random.Random(i).sample("abcdefg", 7)) for i in range(120)}]
    words += [w[:3] + "z" + w[4:] for w in words[:20]]
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    frame = spark.createDataFrame([(w,) for w in words * 2], "word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(frame).collect()}
    assert found == expected(words * 2)


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Über-MAGAZINES été, naïveté×x 12abcdefgh"), (2, None), (None, "")], "doc_id long, text string")
    assert sorted(r.run for r in spelling.letter_runs(docs).collect()) == ["abcdefgh", "magazines", "naïveté×x"]
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
