"""Mixing, archives, chats and URL lists, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import chat, source_mixing, url_filter, web_archive
from shelfspark.llm.bloom import build_bloom
from shelfspark.session import scratch_path

DOCS = "doc_id long, text string, source string, size string, target string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(0, 60)), ("big", "big", "mid", "wee")[i % 4] if i < 390 else None, "clash", None)
            for i in range(400)]
    rows += [(400, None, "empty", None, None), (401, "a b", "wee", None, None), (401, "a b", "wee", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def targets(sizes: dict) -> dict:
    """The shares settled one source at a time."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    out, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        rate = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * rate > 3 * sizes[s]}
        for s in above or open_:
            out[s] = 3 * sizes[s] if above else weights[s] * rate
            left -= out[s] if above else 0
        open_ -= above or open_
    return out


def test_mix_meets_its_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r["size"] and len(r.positions) <= 3
        assert list(r.positions) == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    expected = targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.5
    again = {(r.doc_id, r.taken) for r in source_mixing.mix_sources(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_demand_is_inverted(spark):
    """Integrating a schedule up to the due progress gives back the share."""
    for schedule in (*source_mixing.SCHEDULES, ((0.0, 0.0), (1.0, 2.0)), ((0.0, 1.0), (0.3, 0.0), (1.0, 4.0))):
        shares = spark.range(1, 20).select((F.col("id") / 20).alias("s"))
        for s, x in shares.select("s", source_mixing.due_progress(schedule)(F.col("s"))).collect():
            grid = np.linspace(0, x, 20_001)
            area = np.trapezoid(np.interp(grid, *zip(*schedule)), grid)
            assert area / source_mixing.integral(schedule) == pytest.approx(s, abs=1e-4)


def test_training_sequence(docs):
    rows = source_mixing.training_sequence(docs).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert {r.doc_id for r in rows if r.source == "wee"} and rows[0].target in ("clash", None)
    assert source_mixing.training_sequence(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    pages = [(1, "http://a/é x\r\nHost: b", "x" * 100_000), (2, None, None), (3, "", ""), (4, "http://c", "a\r\n\r\nWARC/1.1\r\n0\r\n\r\n"),
             (5, "u", "é" * 40_000), (6, "v", "x" * 100_000), (6, "v", "x" * 100_000), (None, "n", "own"), (None, "n", "x" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = scratch_path(spark, "archive-test")
    web_archive.write_archives(table, path)
    rows = web_archive.reassemble(web_archive.read_records(spark, path)).collect()
    assert len(rows) == len(set(pages)) and all(r.complete for r in rows)
    found = {r.record_id.split(":")[2]: r for r in rows}
    assert found["1"].payload == b"x" * 100_000 and found["5"].payload == ("é" * 40_000).encode()
    assert found["4"].payload == pages[3][2].encode() and found["2"].payload == b""
    assert {k for k, r in found.items() if r.type == "revisit"} >= {"3", "6"}
    assert found["6"].refers_to == found["1"].record_id


def test_pages_that_differ_in_url_alone_stay_apart(spark):
    pages = [(None, "a", "x"), (None, "b", "x"), (1, "a", "y"), (1, "b", "y"), (1, None, "y")]
    path = scratch_path(spark, "archive-urls")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = web_archive.reassemble(web_archive.read_records(spark, path)).collect()
    assert len(rows) == 5 and {r.refers_to for r in rows} - {None} <= {r.record_id for r in rows if r.type == "response"}


def test_missing_segments_are_noticed(spark):
    path = scratch_path(spark, "archive-gap")
    web_archive.write_archives(spark.createDataFrame([(1, "u", "x" * 100_000)], "page_id long, url string, html string"), path)
    records = web_archive.read_records(spark, path)
    last = records.agg(F.max("segment")).first()[0]
    for gone in (2, last):
        row = web_archive.reassemble(records.where(F.col("segment") != gone)).first()
        assert not row.complete and row.payload is None


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "root", 1.0), ("t", 2, 1, "assistant", "left", 5.0), ("t", 3, 1, "assistant", "right", 4.0),
            ("t", 4, 3, "user", "more", 2.0), ("t", 5, 2, "user", "less", 0.5), ("u", 1, 9, None, None, None),
            ("loop", 1, 2, "user", "a", 1.0), ("loop", 2, 1, "user", "b", 1.0)]
    rows += [("long", i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = {r.tree: chat.read_turns(r.formatted) for r in chat.format_conversations(messages).collect()}
    assert found == {"t": [("user", "root"), ("assistant", "right"), ("user", "more")], "u": [("", "")],
                     "long": [("user", str(i)) for i in range(70)]}
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_every_branch_can_be_formatted(spark):
    rows = [("t", 1, None, "root", 1.0), ("t", 2, 1, "left", 5.0), ("t", 3, 1, "right", 4.0), ("t", 4, 3, "more", 2.0), ("t", 5, 1, "last", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, text string, score double").withColumn("role", F.lit("user"))
    paths = [(1, 4, ["root", "right", "more"]), (2, 2, ["root", "left"]), (3, 5, ["root", "last"])]
    for branches, expected in ((2, paths[:2]), (None, paths)):
        found = chat.format_conversations(messages, branches=branches).collect()
        assert sorted((r.rank, r.leaf, [text for _, text in chat.read_turns(r.formatted)]) for r in found) == expected


def test_control_strings_survive():
    """Turns made up to collide with the template."""
    pieces = ["\\", "#", "</turn>\n", "### user: ", ":", "/", "<", "x"]
    rng = np.random.default_rng(4)
    for _ in range(3_000):
        turns = [("".join(rng.choice(pieces, 2)), "".join(rng.choice(pieces, 5))) for _ in range(2)] + [("assistant", "a</turn>")]
        formatted, spans = chat.format_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert formatted.count("</turn>") == 3 and chat.unescape(formatted[spans[-2]:spans[-1]]) == "a</turn>"


def test_turns_become_threads(spark):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", None), (1, 1, "assistant", None), (2, None, None, "x")],
                                  "conv_id long, turn long, role string, text string")
    digests = chat.conversation_digests(chat.format_conversations(chat.thread_messages(turns)))
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in digests.collect()} == {(1, 3, 0), (2, 1, 0)}


def test_url_rules_and_list(spark):
    urls = ["http://A.example.net/en/1", "https://b.net/", "b.net/x", None, "http://b.net", "http://x.org/fr/?a", "http://example.com/de/#",
            "ftp://www.Listed.com:80/p/?ref=1&a=2#t", "http://listed.com/p?a=3", "http://knet/", "http://a.com://b.net/en/"]
    pages = spark.createDataFrame([(u, "clash") for u in [*urls, urls[7]]], "url string, host string")
    blocked = spark.createDataFrame([("listed.com/p?a=2",), ("listed.com/p?a=2",), (None,)], "address string")
    rows = url_filter.judge_urls(pages, blocked).collect()
    found = {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 12
    assert found[urls[0]] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[urls[1]] == ("b.net", "/", "net/", "block") and found[urls[4]] == ("b.net", "", None, "allow")
    assert found[urls[2]] == found[None] == ("", "", None, "allow")
    assert found[urls[5]][2:] == ("org/fr/", "allow") and found[urls[6]][2:] == ("example.com/de/", "block")
    assert found[urls[7]][2:] == (None, "block") and found[urls[8]][2:] == (None, "allow") and found[urls[9]][2] is None


def test_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(5_000).select(F.xxhash64("id").alias("h"))
    held = np.array([r.h for r in keys.collect()])
    other = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 20_000)
    full = build_bloom(keys, "h")
    assert full.may_hold(held.view(np.uint64)).all() and full.may_hold(other.view(np.uint64)).mean() < 0.01
    assert build_bloom(keys, "h", max_blocks=8).may_hold(held.view(np.uint64)).all()
    assert not build_bloom(keys.limit(0), "h").may_hold(held.view(np.uint64)).any()


def test_damaged_payloads_are_noticed(spark):
    records = web_archive.page_records("<urn:page:1:x:>", "http://a", b"made up", web_archive.payload_digest(b"other")[5:], None, "d")
    rows = [(f["warc-record-id"], f["warc-type"], None, f["warc-payload-digest"], None, None, 1, None, block)
            for f, block in web_archive.split_records(b"".join(r + b"\r\n\r\n" for r in records))]
    row = web_archive.reassemble(spark.createDataFrame(rows, web_archive._RECORD)).first()
    assert (row.payload, row.complete) == (None, False)


def test_pages_stored_twice_do_not_claim_an_address_twice(spark, tmp_path):
    rows = [(1, "http://a.example/x"), (1, "http://a.example/x"), (2, "http://b.example/y"), (3, "http://b.example/y")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = url_filter.page_url_verdicts(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "allow"), (1, "allow"), (2, "block"), (3, "block")]


def test_training_sequence_with_odd_rows(spark):
    rows = [(1, "a b", "s", 0.5, "x"), (1, "c d e", "s", 0.5, "x"), (None, None, "s", None, None), (None, "f", "t", None, None), (2, " ", "t", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position double, epoch string")
    found = source_mixing.training_sequence(docs)
    assert found.columns == ["doc_id", "text", "source", "epoch", "position"]
    assert {r.text for r in found.collect()} == {"a b", "c d e", "f"}
