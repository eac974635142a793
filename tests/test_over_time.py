"""Histories, change points, tag reception, re-read depth and master records against plain versions."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from table_helpers import data_dir
from shelfspark import schemas as S
from shelfspark.plans import captures, reception, review_store, selectors
from shelfspark.sources import tables, versions


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def current(spark, root):
    return review_store.review_store_current(spark, root).select("id", "pid", "comment", "star", "date").collect()


def test_star_change_points(spark, root, current):
    reviews = defaultdict(list)
    for r in current:
        if r.date is not None and r.star is not None:
            reviews[r.pid].append((r.date, r.star))
    expected = {}
    for pid, rows in reviews.items():
        splits = []
        for day in sorted({d for d, _ in rows})[1:]:
            a, b = [s for d, s in rows if d < day], [s for d, s in rows if d >= day]
            m1, m2 = sum(a) / len(a), sum(b) / len(b)
            splits.append((len(a) * len(b) / len(rows) * (m1 - m2) ** 2, day, len(a), len(b), m1, m2))
        if splits:
            most = max(s[0] for s in splits)
            expected[pid] = next(s[1:] for s in splits if most - s[0] <= 1e-9 * (1 + most))
    found = {r.pid: tuple(r)[1:] for r in reception.star_change_points(spark, root).collect()}
    assert found.keys() == expected.keys()
    for pid, row in expected.items():
        assert found[pid][:3] == row[:3] and found[pid][3:] == pytest.approx(row[3:])


def test_highlight_tag_reception(spark, root, current):
    def compared(text: str) -> str:
        return re.sub(r"[\s\x08]", "", unicodedata.normalize("NFKC", text).lower())

    tags, said = defaultdict(set), defaultdict(list)
    for r in tables.read_catalog(spark, root).where("platform = 'Amazon'").collect():
        tags[r.pid] |= {compared(t) for t in r.tags or () if t is not None} - {""}
    for r in current:
        if r.comment is not None and r.star is not None:
            said[r.pid].append((compared(r.comment), r.star))
    expected = {}
    for pid, reviews in said.items():
        for tag in tags.get(pid, ()):
            hit, rest = [s for c, s in reviews if tag in c], [s for c, s in reviews if tag not in c]
            if hit:
                expected[pid, tag] = (len(hit), sum(hit) / len(hit), len(rest), sum(rest) / len(rest) if rest else None)
    found = {(r.pid, r.tag): tuple(r)[2:] for r in reception.highlight_tag_reception(spark, root).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_selector_health(spark, root):
    good = {(r.url, r.run_date, r.attempt) for r in tables.read_snapshots(spark, root).where("status = 200 AND html IS NOT NULL")
            .select("url", "run_date", "attempt").collect()}
    reviews = captures.extract_reviews(spark, root).collect()
    kinds = {"search": captures.extract_search_hits(spark, root).collect(), "product": captures.extract_products(spark, root).collect(),
             "header": captures.extract_polarity_headers(spark, root).collect(), "review": reviews}
    found = selectors.selector_health(spark, root).collect()
    before = {}
    for r in sorted(found, key=lambda r: r.run_date):
        if r.page_kind == "list":
            listed = {(x.url, x.run_date, x.attempt) for x in reviews} & good
            assert r.filled == sum(run == r.run_date for _, run, _ in listed) <= r.records
        else:
            values = [x[r.field] for x in kinds[r.page_kind] if x.run_date == r.run_date and (x.url, x.run_date, x.attempt) in good]
            filled = sum(bool(v.strip()) if isinstance(v, str) else bool(v) for v in values)
            assert (r.records, r.filled) == (len(values), filled)
        assert r.share == r.filled / r.records and r.previous_share == before.get((r.page_kind, r.field))
        before[r.page_kind, r.field] = r.share
    assert len(before) == 2 + 9 + 1 + 1 + 7
