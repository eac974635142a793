"""Page readers on hand-written HTML, including broken and hostile markup.

All pages here are made up for the tests.
"""

from __future__ import annotations

import gc

from shelfspark.functions.pages import (read_header_page, read_product_page, read_review_page,
                                        read_search_page)

SEARCH = """<html><body><div id="search"><div><div><div class="s-main-slot"><div>
<span></span><span></span><span data-component-type="s-search-results">
<div class="info"></div><div class="list"><div class="sg-col"></div><div class="sg-col-inner">
<div class="s-result-item"><h2><a><span class="a-size-base-plus a-color-base a-text-normal">
  Fēnixa   7 &amp; GPS </span></a></h2></div></div></div></span></div></div></div></div></div></body></html>"""


def test_search_slot_and_title():
    assert read_search_page(SEARCH) == (True, "Fēnixa 7 & GPS")


def test_search_slot_without_title():
    page = SEARCH.replace("a-text-normal", "other")
    assert read_search_page(page) == (True, None)


def test_search_without_slot():
    page = SEARCH.replace('<span data-component-type="s-search-results">', "<p>").replace("</span></div></div>", "</p></div></div>")
    assert read_search_page(page)[0] is False
    assert read_search_page("") == (False, None)
    assert read_search_page("<html><body><div id='search'>") == (False, None)


PRODUCT = """<html><body>
<div id="bylineInfo_feature_div"><div class="a-section a-spacing-none"><a id="bylineInfo">ブランド: KORVAN</a></div></div>
<div id="reviewsMedley"><div><div><span><div><div class="a-section"><table>
<tr><td class="a-text-right a-nowrap"><span class="a-size-base"><a class="a-link-normal">57%</a></span></td></tr>
<tr><td class="a-text-right a-nowrap"><span class="a-size-base"><a class="a-link-normal">20%</a></span></td></tr>
</table></div></div></span><div class="a-row"></div><div><div><div><div></div><div><div><span><span>5つ星のうち4.3</span></span></div></div></div></div></div>
<div class="a-row"><span id="acrCustomerReviewText">1,234個の評価</span></div></div></div>
<span class="cr-lighthouse-term">battery life</span><span class="cr-lighthouse-term"></span><span class="cr-lighthouse-term">GPS</span>
</body></html>"""


def test_product_page_values():
    got = read_product_page(PRODUCT)
    assert got["has_byline"] and got["has_average"] and got["has_histogram"] and got["has_count"]
    assert got["brand_text"] == "ブランド: KORVAN"
    assert got["average_text"] == "5つ星のうち4.3"
    assert got["histogram_texts"] == ["57%", "20%"]
    assert got["count_text"] == "1,234個の評価"
    assert got["tag_texts"] == ["battery life", "", "GPS"]


def test_product_page_missing_gates():
    got = read_product_page(PRODUCT.replace('id="bylineInfo"', 'id="other"')
                            .replace('id="acrCustomerReviewText"', 'id="x"'))
    assert not got["has_byline"] and not got["has_count"]
    assert got["brand_text"] is None and got["count_text"] is None
    empty = read_product_page("<html")
    assert empty["tag_texts"] == [] and empty["histogram_texts"] == [] and not empty["has_average"]


def test_header_text():
    page = ('<div id="filter-info-section"><div><span>絞り込み</span></div>'
            '<div class="a-row"><span>2,000 グローバル評価 |\n 1,234 グローバルレビュー</span></div></div>')
    assert read_header_page(page) == "2,000 グローバル評価 | 1,234 グローバルレビュー"
    assert read_header_page("<html><body>Robot Check</body></html>") is None


def block(rid, title=True, name=True, strip=True, body="本文<br/>です", images=(), videos=()):
    parts = [f'<div id="{rid}" class="a-section review aok-relative">']
    if name:
        parts.append('<div class="a-row"><span class="a-profile-name">カケ</span></div>')
    parts.append('<i class="a-icon review-rating"><span class="a-icon-alt">5つ星のうち4.0</span></i>')
    if title:
        parts.append(f'<a class="review-title review-title-content"><span>T{rid}</span></a>')
    parts.append('<span class="review-date">2021年3月5日に日本でレビュー済み</span>')
    if strip:
        parts.append('<div class="a-row a-spacing-mini review-data review-format-strip"><a>色: ブラック</a>'
                     '<span><span>Amazonで購入</span></span></div>')
    parts.append(f'<div class="a-row review-data"><span class="review-text review-text-content"><span>{body}</span></span></div>')
    if images:
        parts.append('<div class="review-image-tile-section">' + "".join(f'<img src="{u}">' for u in images) + "</div>")
    parts.extend(f'<input class="video-url" type="hidden" value="{v}">' for v in videos)
    parts.append("</div>")
    return "".join(parts)


def test_review_blocks_are_read_inside_each_block():
    page = ('<html><body><div id="cm_cr-review_list">' + block("R1", title=False, name=False, strip=False)
            + block("R2", body="  a&lt;br&gt;b 😀 ", images=["x._SY88.jpg", "y.jpg"], videos=["v.mp4"])
            + "</div></body></html>")
    has_list, rows = read_review_page(page)
    assert has_list and [r["position"] for r in rows] == [1, 2]
    first, second = rows
    assert first["id"] == "R1" and first["title_text"] is None and first["name_text"] is None
    assert first["model_text"] is None and first["comment_text"] == "本文です"
    assert second["title_text"] == "TR2" and second["name_text"] == "カケ"
    assert second["model_text"] == "色: ブラックAmazonで購入"
    assert second["comment_text"] == "  a<br>b 😀 "
    assert second["images"] == ["x._SY88.jpg", "y.jpg"] and second["videos"] == ["v.mp4"]
    assert second["star_text"] == "5つ星のうち4.0"


def test_review_page_without_container_or_blocks():
    assert read_review_page("<html><title>Robot Check</title></html>") == (False, [])
    assert read_review_page('<div id="cm_cr-review_list" class="a"></div>') == (True, [])


def test_cut_page_keeps_complete_blocks():
    page = '<div id="cm_cr-review_list">' + block("R1") + block("R2")
    cut = page[: page.index('id="R2"') + 70]
    has_list, rows = read_review_page(cut)
    assert has_list and rows[0]["id"] == "R1" and rows[1]["id"] == "R2"


def test_broken_markup_never_raises():
    for page in ["<", "<div", "</div></div>", "<div id='cm_cr-review_list'><<<>>>", "&#xZZ;", "<!--",
                 "<script>if (a<b) {}</script>", "\x00\x01"]:
        read_search_page(page)
        read_product_page(page)
        read_header_page(page)
        read_review_page(page)


def test_read_pages_leave_no_memory_to_collect():
    gc.collect()
    gc.disable()
    try:
        read_search_page(SEARCH)
        assert gc.collect() == 0
    finally:
        gc.enable()
