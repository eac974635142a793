"""Golden cases for the column expressions that clean and type page values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.operators import products as PR
from shelfspark.operators import review_pages as RP


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


TITLES = [
    ("Garmin fēnix 6 Black", "FENIX 6", "fenix Series"),
    ("GARMIN(ガーミン) vívoactive 4", "VIVOACTIVE 4", "vivo Series"),
    ("Garmin Approach S40", "APPROACH S", "Approach Series"),
    ("Garmin GPSMAP 66i", "MAP 66I", "Handy GPS products"),
    ("Garmin GPS 73", "73", ""),
    ("Edge 010-01702-22", "EDGE 012", ""),
    ("Swim 2 fenix band", "SWIM 2 FENIX BAND", "others"),
    ("Legacy Star Wars", "LEGACY", "vivo Series"),
    ("ForeAthlete 245 Music", "FOREATHLETE 245", "ForeAthlete Series"),
    ("ガーミン", "", ""),
    ("Starter kit", "TER KIT", ""),
    ("4010", "4", ""),
]


@pytest.mark.parametrize("raw,title,series", TITLES)
def test_title_and_series(spark, raw, title, series):
    df = spark.createDataFrame([(raw,)], "t string")
    ori = N.resolve_title(F.col("t"), F.lit(None).cast("string"))
    cols = PR.title_columns(ori)
    row = df.select(cols["title"].alias("title"), cols["series"].alias("series")).first()
    assert (row["title"], row["series"]) == (title, series)


def test_null_title_gives_null_title_and_empty_series(spark):
    df = spark.createDataFrame([(None,)], "t string")
    cols = PR.title_columns(F.col("t"))
    row = df.select(cols["title"].alias("a"), cols["series"].alias("b")).first()
    assert row["a"] is None and row["b"] == ""


def test_title_falls_back_to_item(spark):
    df = spark.createDataFrame([(None, "Vívolo 4S")], "t string, item string")
    assert df.select(N.resolve_title(F.col("t"), F.col("item"))).first()[0] == "VIVOLO 4S"


@pytest.mark.parametrize("url,country", [
    ("https://www.amazon.com.au/dp/X", "Others"),
    ("https://www.mall.example.com.au/dp/X", "USA"),
    ("https://www.mall.example.co.uk/dp/X", "UK"),
    ("https://www.mall.example.co.jp/dp/X", "JP"),
    ("https://www.mall.example.de/dp/X", "Others"),
    (None, "Others"),
])
def test_country(spark, url, country):
    assert one(spark, urls.country_of, url) == country


def test_clean_tags_keeps_order_and_duplicates(spark):
    got = one(spark, N.clean_tags, ["battery life", " ", "x", "x", "a\bb\n", None, "　"],
              "v array<string>")
    assert got == ["batterylife", "x", "x", "ab", "　"]


@pytest.mark.parametrize("text,value", [
    ("星5つ中の4.3", 4.3), ("5つ星のうち4.0", 4.0), ("4.0 out of 5 stars", None), (None, None)])
def test_rating(spark, text, value):
    assert one(spark, N.parse_rating, text) == value


def test_star_shares_five_cells(spark):
    df = spark.createDataFrame([(["57%", "20%", "10%", "5%", "8%"],)], "c array<string>")
    shares = N.star_shares(F.col("c"))
    row = df.select(*[shares[f"star{k}"].alias(f"s{k}") for k in range(1, 6)]).first()
    assert [row[f"s{k}"] for k in range(5, 0, -1)] == pytest.approx([0.57, 0.2, 0.1, 0.05, 0.08])


def test_star_shares_three_cells_are_null(spark):
    df = spark.createDataFrame([(["70%", "20%", "10%"],)], "c array<string>")
    shares = N.star_shares(F.col("c"))
    row = df.select(*[shares[f"star{k}"].alias(f"s{k}") for k in range(1, 6)]).first()
    assert all(row[f"s{k}"] is None for k in range(1, 6))


@pytest.mark.parametrize("text,value", [("1,234個の評価", 1234), ("17個の評価", 17), ("1,234 ratings", None)])
def test_rating_count(spark, text, value):
    assert one(spark, N.parse_count, text) == value


@pytest.mark.parametrize("text,value,compat", [
    ("80 グローバル評価 | 56 グローバルレビュー", 56, 56),
    ("2,000 グローバル評価 | 1,234 グローバルレビュー", 1234, 234),
    ("2,000 グローバル評価 | 1,000 グローバルレビュー", 1000, 0),
    ("絞り込み", None, None),
])
def test_review_total(spark, text, value, compat):
    assert one(spark, N.parse_review_total, text) == value
    assert one(spark, lambda c: N.parse_review_total(c, compat=True), text) == compat


@pytest.mark.parametrize("text,value", [("色: ブラックAmazonで購入", "ブラック"), ("色: 黄色", "黄"), (None, None)])
def test_variant(spark, text, value):
    assert one(spark, N.clean_variant, text) == value


@pytest.mark.parametrize("text,value", [
    ("2021年3月5日に日本でレビュー済み", datetime.date(2021, 3, 5)),
    ("2020年12月31日にアメリカ合衆国でレビュー済み", datetime.date(2020, 12, 31)),
    ("2021年3月5日に英国でレビュー済み", datetime.date(2021, 3, 5)),
    ("March 5, 2021", datetime.date(2021, 3, 5)),
    ("May 31, 2025", datetime.date(2025, 5, 31)),
    ("2021-3-5", datetime.date(2021, 3, 5)),
    ("5 March 2021", datetime.date(2021, 3, 5)),
    ("2021年2月30日に日本でレビュー済み", None),
    ("someday", None),
])
def test_review_date(spark, text, value):
    assert one(spark, N.parse_review_date, text) == value


def test_review_date_compat_only_cleans_known_countries(spark):
    assert one(spark, lambda c: N.parse_review_date(c, compat=True),
               "2020年12月31日にアメリカ合衆国でレビュー済み") == datetime.date(2020, 12, 31)
    assert one(spark, lambda c: N.parse_review_date(c, compat=True), "2021年3月5日に英国でレビュー済み") is None


def test_comment_replaces_literal_br_only(spark):
    assert one(spark, N.clean_comment, " a<br>b ") == " a b "


@pytest.mark.parametrize("url,fixed,compat", [
    ("a._SY88.jpg", "a._SY1600.jpg", "a._SY1600.jpg"),
    ("a._SY256.jpg", "a._SY1600.jpg", "a._SY21600.jpg"),
    ("a._SY21600.jpg", "a._SY1600.jpg", "a._SY2161600.jpg"),
    ("a.jpg", "a.jpg", "1600.jpg"),
])
def test_image_upscale(spark, url, fixed, compat):
    assert one(spark, N.upscale_images, [url], "v array<string>") == [fixed]
    assert one(spark, lambda c: N.upscale_images(c, compat=True), [url], "v array<string>") == [compat]


def test_page_plan_counts(spark):
    totals = spark.createDataFrame(
        [(datetime.date(2026, 5, 4), "P", "positive", n) for n in (0, 1, 10, 11, 21)] +
        [(datetime.date(2026, 5, 4), "Q", "negative", None)],
        "run_date date, pid string, review_type string, n bigint")
    plan = RP.plan_review_pages(totals)
    counts = {r["n"]: r["c"] for r in plan.groupBy("n").agg(F.count("*").alias("c")).collect()}
    assert counts == {1: 1, 10: 1, 11: 2, 21: 3}


def test_list_url_round_trip(spark):
    df = spark.createDataFrame([("B0ABC", "negative", 3)], "pid string, t string, n int")
    url = df.select(urls.list_url(F.col("pid"), F.col("t"), F.col("n")).alias("u")).first()["u"]
    assert url.endswith("filterByStar=critical&pageNumber=3")
    parsed = urls.parse_list_url(F.lit(url))
    row = spark.range(1).select(parsed["pid"].alias("p"), parsed["review_type"].alias("t"),
                                parsed["page_no"].alias("n")).first()
    assert (row["p"], row["t"], row["n"]) == ("B0ABC", "negative", 3)


def test_nfkc_and_normalized_title(spark):
    assert one(spark, N.normalized_title, "  ＡＢＣ　 ｶﾞ  x ") == "ABC ガ X"
    assert one(spark, N.normalized_title, "   ") is None
