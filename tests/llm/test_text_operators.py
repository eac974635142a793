"""Per-document operators against plain re-implementations, on small rows made up for the tests."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, language_id, language_model, licenses, quality, simhash
from shelfspark.llm.elias_fano import EliasFano, encode

DOCS = "doc_id long, text string, lang string, source string, n_words string, kept string, word string"
WORDS = "red green blue stone river cloud light wood iron sand salt leaf".split()


def text_of(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and very long texts, repeated rows, nulls elsewhere, columns with clashing names."""
    texts = [None, "", " \t\n", "a", "a\nb\n\nb\na", text_of(1, 40), text_of(1, 40), text_of(2, 30_000), "é# <&> É\x0bx",
             text_of(3, 60) + "\n" + text_of(1, 40), text_of(4, 25)]
    rows = [(i, t, "xx" if i % 2 else None, None if i == 4 else f"s{i % 3}", "clash", "clash", None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, text_of(5, 12), None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_quality_measures(docs):
    measured = quality.measure(docs)
    rows = quality.judge(measured, quality.host_verdicts(measured)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words, lines, seen, repeated = spaced(r.doc.text), (r.doc.text or "").split("\n"), set(), 0
        for line in lines:
            repeated += line in seen and bool(spaced(line))
            seen.add(line)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), repeated, len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.doc.text or ""))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_bad_hosts_lose_their_documents_and_small_ones_are_spared(spark):
    good, bad = text_of(7, 3) + " " + " ".join(map(str, range(20))), "too short"
    rows = [(i, good if i % 10 else bad, "bad" if i % 10 == 0 else "fine") for i in range(200)]
    rows += [(1000 + i, bad, "worst") for i in range(60)] + [(1100, good, "worst"), (1200, bad, "tiny"), (1201, good, "tiny")]
    docs = spark.createDataFrame([(i, t, "fine" if s == "bad" else s) for i, t, s in rows], "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert 1100 not in kept and 1201 in kept and 1 in kept and 0 not in kept


def test_quality_of_an_empty_table(docs):
    assert quality.keep_good_documents(docs.limit(0)).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def fingerprint(text: str | None) -> int:
    words = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest id reachable over links of up to ``max_bits`` bits, by comparing all pairs."""
    found = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= max_bits and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_simhash_groups(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: r.fp % 2 ** 64 for r in rows}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert prints == {i: fingerprint(t) for i, t in texts.items()}
    expected = components({i: p for i, p in prints.items() if i is not None}, 3)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()} >= set(expected.values())
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Ids that are shared or missing never take a unique text along, nor spare a copy."""
    a, b, c, d = (text_of(seed, 60) for seed in (11, 12, 13, 14))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (3, d), (None, d), (4, ""), (4, None)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(kept.collect(), key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (4, "")], key=str)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that crowded signatures are cut into blocks
    rng = np.random.default_rng(3)
    values = set()
    for centre in rng.integers(0, 2 ** 63, 6).tolist():
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 4), replace=False).tolist()
            values.add(centre ^ sum(1 << b for b in flips))
    values = sorted(values)
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 3 for a, b in links)
    joined = {v: v for v in signed}

    def root(v: int) -> int:
        while joined[v] != v:
            v = joined[v]
        return v

    for a, b in links:
        joined[max(root(a), root(b))] = min(root(a), root(b))
    expected = components(dict(enumerate(values)), 3)
    groups = {}
    for i, v in enumerate(signed):
        groups.setdefault(root(v), set()).add(expected[i])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected.values()))


def test_simhash_signatures_are_never_broadcast(spark):
    """There are 66 for each fingerprint, however small the table of fingerprints looks."""
    links = simhash.fingerprint_links(spark.range(50).select(F.xxhash64("id").alias("fp")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_contamination(spark, docs):
    passage = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame(
        [(1, text_of(1, 40)), (2, "Ab, c-d"), (10, passage), (11, None), (12, ""), (13, "w3 w4 w5")], "item_id long, text string")
    more = [(100, "x " * 20 + passage.upper() + "!", None), (101, " ".join(passage.split()[4:13]), None),
            (102, " ".join(passage.split()[4:14]), None), (103, "ab c d ab\nC d", None), (104, "ab c", None)]
    texts = docs.select("doc_id", "text", "word").unionByName(spark.createDataFrame(more, "doc_id long, text string, word string"))
    found = {r.doc_id: r for r in decontamination.find_contamination(texts, items).collect()}
    benchmark = {r.item_id: plain(r.text) for r in items.collect()}
    for r in texts.collect():
        words, hit, ids = plain(r.text), set(), set()
        for item, own in benchmark.items():
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids.add(str(item))
        got = found[r.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(ids)), r.doc_id
    clean = {r.doc_id for r in decontamination.keep_clean_documents(texts, items).collect()}
    assert clean == {i for i, r in found.items() if not r.n_hit}
    assert decontamination.find_contamination(texts, items.limit(0)).where("n_hit > 0").count() == 0


def test_elias_fano_finds_and_returns_every_number():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 9), (1, 2 ** 64 - 1), (300, 300), (4_000, 2 ** 50)):
        values = np.unique(rng.integers(0, universe, n, dtype=np.uint64))
        coded, places = EliasFano(encode(values, universe)), np.arange(len(values))
        other = np.setdiff1d(rng.integers(0, universe, 100, dtype=np.uint64), values)
        assert (coded.find(other) == -1).all() and (coded.find(values) == places).all()
        assert not n or (coded.get(places) == values).all()


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_matches_plain_counts(docs, order):
    train = docs.where("doc_id < 7")
    trie = language_model.fit_trie(train, order=order, min_count=2, tokens_per_part=40)
    sequences = [[*spaced((r.text or "").lower()), None] for r in train.collect()]
    one = Counter(t for s in sequences for t in s)
    total, kinds = one.total(), len(one)
    assert (trie.tokens, trie.words) == (total, kinds)
    pairs = Counter(p for s in sequences for p in pairwise(s))
    discount = trie.discount
    scored = {r.doc_id: r for r in language_model.score_texts(docs, trie).collect()}
    for r in docs.collect():
        tokens = [*spaced((r.text or "").lower()), None]
        got = scored[r.doc_id]
        assert (got.n_tokens, got.n_known) == (len(tokens), sum(one[t] > 0 for t in tokens))
        assert got.base_score == pytest.approx(sum(np.log10((one[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert got.score <= 0
    # All words that can follow a known word have a total probability of one.
    assert sum((c - discount) / total for c in one.values()) + discount * kinds / total == pytest.approx(1)
    if order == 2:
        word = max((w for w in one if w), key=lambda w: one[w])
        hashes = {t: next(language_model.token_runs([(t or "").encode()]))[0][0] for t in one}
        run = np.array([h for t in one for h in (hashes[word], hashes[t])], dtype=np.uint64)
        _, _, logs, _ = trie.score(run, np.arange(len(run)) % 2 == 0, 2)
        unseen = trie.score(np.array([hashes[word], 12345], dtype=np.uint64), np.array([True, False]), 2)[2][1]
        assert (10 ** logs[1::2]).sum() + 10 ** unseen == pytest.approx(1, abs=1e-3)
        assert any(n > 1 for (a, _), n in pairs.items() if a == word)


def test_language_model_uses_two_words_of_context_seen_once(spark):
    """Only the word before "b" tells which of two equally frequent words follows it."""
    texts = spark.createDataFrame([("a b c",), ("x b d",)], "text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(asked, language_model.fit_trie(texts)).collect()}
    assert score[1] > score[2] + 0.1


def test_successor_counts_take_memory_by_distinct_successors():
    """A frequent word's successors come in many packed runs, which must not pile up."""
    keys = np.cumsum(np.arange(5_000, dtype=np.uint64) % 7 + 1, dtype=np.uint64)
    columns = [np.diff(keys, prepend=np.uint64(0)), np.full(5_000, 3, np.uint32), (keys % 99).astype(np.uint16)]
    batch = pa.RecordBatch.from_arrays([pa.array([language_model._planes(c)] * 20) for c in columns], ["keys", "counts", "lower"])
    tracemalloc.start()
    found, counts, lower = language_model.merged_counts(iter([batch] * 30), most=20_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == keys).all() and (counts == 1_800).all() and (lower == columns[2]).all()
    assert peak < 600 * 5_000 * 14 / 10  # bytes: a tenth of what all runs hold


def test_distinct_successor_counts_are_held_once():
    """A frequent word can have millions of successors; merging their counts must not copy them all."""
    rng, rows = np.random.default_rng(3), []
    for _ in range(40):
        keys = np.unique(rng.integers(0, 10**12, 50_000, dtype=np.uint64))
        columns = (np.diff(keys, prepend=np.uint64(0)), np.ones(len(keys), np.uint32), (keys % 99).astype(np.uint16))
        rows.append([language_model._planes(c) for c in columns])
    batches = [pa.RecordBatch.from_arrays([pa.array([c]) for c in row], ["keys", "counts", "lower"]) for row in rows]
    tracemalloc.start()
    found, counts, lower = language_model.merged_counts(iter(batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.diff(found) > 0).all() and counts.sum() >= len(found) and (lower == found % 99).all()
    assert peak < 50 * len(found)  # bytes, of which 18 are the result


def test_language_model_without_training_text(docs):
    trie = language_model.fit_trie(docs.limit(0))
    assert language_model.score_texts(docs, trie).where("n_known = 0").count() == docs.count()


def test_language_identification(spark, docs):
    """Two made-up languages with letters of their own; a quarter of the texts is held out."""
    rng = np.random.default_rng(5)
    letters = {"aa": list("abcdefgh"), "bb": list("ijklmnéü")}
    rows = [(i, " ".join("".join(rng.choice(letters[lang], 4)) for _ in range(rng.integers(3, 200))), lang)
            for i in range(200) for lang in (("aa", "bb")[i % 2],)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_languages(labelled.where("doc_id < 150"))
    found = language_id.identify_languages(labelled.where("doc_id >= 150"), network).collect()
    assert sum(r.lang_pred == r.doc.lang for r in found) >= 49
    odd = {r.doc.doc_id: r for r in language_id.identify_languages(docs, network).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[7].lang_pred in letters
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.fit_languages(labelled.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_documents_that_no_network_can_judge_stay(spark, monkeypatch):
    rows = [(i, "abc abd" if i % 3 else "xyz xzy", "aa" if i % 3 else "bb") for i in range(60)] + [(60, "12 !", "bb")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unlabelled = labelled.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language_id.keep_known_languages(unlabelled).collect()} == set(range(60))
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    kept = language_id.keep_known_languages(labelled, min_score=2)  # nothing that the network judges can reach this
    assert kept.columns == labelled.columns and {r.doc_id for r in kept.collect()} == set(range(0, 60, 3))


def test_licenses(spark, docs):
    """Notices made up for the test."""
    texts = {0: None, 1: "Under the GNU  General-Public\nLicense. MIT license, mit License", 2: "ccby summit license",
             3: "x\n// SPDX-License-Identifier: (MIT OR GPL-3.0-only WITH Foo-exception) AND Zlib */\n", 4: "CC BY-NC 4.0"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 2, 8, "gpl,mit")
    assert (found[2].n_base, found[2].first_word, found[2].labels) == (0, None, "")
    assert found[3].labels == "gpl-3.0-only,mit,zlib" and found[3].score == licenses.UNKNOWN
    assert found[4].labels == "cc-by,cc-by-nc" and found[0].score == 0
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert [r.n_words for r in licenses.scan_licenses(docs.where("doc_id = 7")).collect()] == [30_000]


@pytest.mark.parametrize("expression, labels, free", [
    ("mit", {"mit"}, 1.0), ("GPL-2.0 or MIT and GPL-2.0", {"gpl-2.0", "mit"}, 0.4), ("(gpl-2.0 or mit) and mit", {"gpl-2.0", "mit"}, 1.0),
    ("mit or", {"mit"}, 1.0), ("(mit", {"mit"}, 1.0), ("mit mit", {"mit"}, 1.0)])
def test_license_expressions(expression, labels, free):
    assert licenses.evaluate(expression) == (labels, pytest.approx(free))


def test_no_license_expression():
    assert licenses.evaluate("") is None and licenses.evaluate(") or mit") is None and licenses.evaluate("(") is None


def test_rare_spaces_are_parts_of_words(spark):
    item = "one two three four five six seven eight nine ten"
    texts = ["zero " + item.replace("six", "six b") + " end", "a　b " + item + " c d", item.replace("ten", "ten　x")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit) for r in found} == {0: (12, 0), 1: (12, 10), 2: (10, 0)}


def test_numerals_are_no_letters(spark):
    network = language_id.ByteNetwork(["a", "b"], np.random.default_rng(1))
    found = [lang for lang, _ in language_id.predict(network, ["½ ² ①".encode(), b"12_3", "Ⅷ é".encode()])]
    assert found[:2] == ["und", "und"] and found[2] != "und"


def test_repeated_ids_do_not_swell_the_language_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "train", lambda windows, labels, languages: seen.append(len(windows)))
    rows = [(1, "some words", "en")] * 60 + [(2, "des mots", "fr"), (None, "rien", "fr")]
    language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert seen == [2]
