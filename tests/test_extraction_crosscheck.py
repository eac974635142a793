"""Extraction cross-checked with plain regular expressions run by DuckDB.

The captured pages are regular enough that a regex finds the same review
blocks and count headers on complete pages; this checks the HTML readers on
the real tables without trusting them.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir, duck
from shelfspark.operators import extract as X
from shelfspark.sources import tables

BLOCK = r'<div id="([^"]*)"[^>]*class="a-section review aok-relative"'


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_block_ids_match_regex(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    want = {}
    for url, run_date, attempt, ids in con.sql(f"""
        SELECT url, run_date, attempt, regexp_extract_all(html, '{BLOCK}', 1)
        FROM snapshots
        WHERE html IS NOT NULL AND url LIKE '%/product-reviews/%pageNumber=_%'
          AND lower(html) LIKE '%</html>%' AND html LIKE '%id="cm_cr-review_list"%'""").fetchall():
        want[(url, run_date, attempt)] = list(ids)
    pages = X.review_pages(tables.read_snapshots(spark, root)).select(
        "url", "run_date", "attempt", F.transform("reviews", lambda r: r["id"]).alias("ids"))
    got = {(r["url"], r["run_date"], r["attempt"]): list(r["ids"]) for r in pages.collect()}
    assert want
    for key, ids in want.items():
        assert got[key] == ids, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_numbers_match_regex(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    want = {(u, d, a): n for u, d, a, n in con.sql("""
        SELECT url, run_date, attempt,
               replace(regexp_extract(html, '([0-9][0-9,]*) グローバルレビュー', 1), ',', '')
        FROM snapshots WHERE html IS NOT NULL AND url LIKE '%pageNumber=' AND html LIKE '%filter-info-section%'
    """).fetchall() if n}
    heads = X.header_pages(tables.read_snapshots(spark, root)).collect()
    got = {(r["url"], r["run_date"], r["attempt"]): r["header_text"] for r in heads}
    assert want
    for key, n in want.items():
        assert got[key] is not None and f"{int(n):,} グローバルレビュー" in got[key], key


def _regex_blocks(html: str) -> list[dict]:
    """Review fields of a complete list page read with plain regexes."""
    import html as htmllib
    import re

    def text(fragment):
        return None if fragment is None else htmllib.unescape(re.sub(r"<[^>]*>", "", fragment))

    def first(pattern, block):
        m = re.search(pattern, block, re.S)
        return None if m is None else m.group(1)

    starts = [m for m in re.finditer(BLOCK, html)]
    out = []
    for i, m in enumerate(starts):
        end = starts[i + 1].start() if i + 1 < len(starts) else len(html)
        block = html[m.start():end]
        tiles = first(r'<div class="review-image-tile-section">(.*?)</div>', block) or ""
        out.append({
            "id": m.group(1),
            "name_text": text(first(r'<span class="a-profile-name">(.*?)</span>', block)),
            "star_text": text(first(r'<i [^>]*review-rating[^>]*><span[^>]*>(.*?)</span>', block)),
            "title_text": text(first(r'<a [^>]*review-title-content[^>]*><span>(.*?)</span>', block)),
            "date_text": text(first(r'<span [^>]*review-date[^>]*>(.*?)</span>', block)),
            "model_text": text(first(r'<div class="[^"]*review-format-strip[^"]*">(.*?)</div>', block)),
            "comment_text": text(first(r'<span [^>]*review-text-content[^>]*><span>(.*?)</span></span>', block)),
            "images": re.findall(r'<img [^>]*src="([^"]*)"', tiles),
            "videos": re.findall(r'<input [^>]*class="video-url"[^>]*value="([^"]*)"', block),
        })
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_fields_match_regex(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    pages = con.sql("""
        SELECT url, run_date, attempt, html FROM snapshots
        WHERE html IS NOT NULL AND url LIKE '%/product-reviews/%pageNumber=_%'
          AND lower(html) LIKE '%</html>%' AND html LIKE '%id="cm_cr-review_list"%'""").fetchall()
    want = {(u, d, a): _regex_blocks(h) for u, d, a, h in pages}
    read = X.review_pages(tables.read_snapshots(spark, root)).collect()
    fields = ["id", "name_text", "star_text", "title_text", "date_text", "model_text", "comment_text",
              "images", "videos"]
    got = {(r["url"], r["run_date"], r["attempt"]): [{f: (list(b[f]) if f in ("images", "videos") else b[f])
                                                       for f in fields} for b in r["reviews"]]
           for r in read}
    assert want
    checked = 0
    for key, blocks in want.items():
        assert got[key] == blocks, key
        checked += len(blocks)
    assert checked > 100


def _regex_product(html: str) -> dict:
    import html as htmllib
    import re

    def text(fragment):
        if fragment is None:
            return None
        return " ".join(htmllib.unescape(re.sub(r"<[^>]*>", "", fragment)).split())

    def first(pattern):
        m = re.search(pattern, html, re.S)
        return None if m is None else m.group(1)

    average = first(r'<span data-hook="rating-out-of-text"><span[^>]*>(.*?)</span>')
    return {
        "has_byline": 'id="bylineInfo"' in html,
        "brand_text": text(first(r'<a id="bylineInfo"[^>]*>(.*?)</a>')),
        "average_text": text(average),
        "has_count": 'id="acrCustomerReviewText"' in html,
        "count_text": text(first(r'<span id="acrCustomerReviewText"[^>]*>(.*?)</span>')),
        "tag_texts": [text(t) for t in re.findall(r'<span class="cr-lighthouse-term">(.*?)</span>', html, re.S)],
        "histogram_texts": [text(t) for t in re.findall(
            r'<td class="a-text-right a-nowrap"><span class="a-size-base"><a class="a-link-normal"[^>]*>(.*?)</a>',
            html, re.S)],
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_fields_match_regex(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    pages = con.sql("""
        SELECT url, run_date, attempt, html FROM snapshots
        WHERE html IS NOT NULL AND url LIKE '%/dp/%' AND lower(html) LIKE '%</html>%'
          AND html LIKE '%id="productTitle"%'""").fetchall()
    want = {(u, d, a): _regex_product(h) for u, d, a, h in pages}
    read = X.product_pages(tables.read_snapshots(spark, root)).collect()
    got = {(r["url"], r["run_date"], r["attempt"]): r for r in read}
    assert want
    for key, values in want.items():
        row = got[key]
        for field, value in values.items():
            have = list(row[field]) if field in ("tag_texts", "histogram_texts") else row[field]
            assert have == value, (key, field)
