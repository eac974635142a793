"""Builders of small made-up snapshot tables for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

BASE = "https://www.mall.example.co.jp"
RUN = datetime.date(2026, 5, 25)

SNAPSHOTS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("html", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
])


def list_url(pid: str, kind: str, n="") -> str:
    side, star = ("lft", "positive") if kind == "positive" else ("rgt", "critical")
    return (f"{BASE}/product-reviews/{pid}/ref=cm_cr_arp_d_viewpnt_{side}?ie=UTF8"
            f"&reviewerType=all_reviews&filterByStar={star}&pageNumber={n}")


def header_html(n: int) -> str:
    return ('<html><body><div id="filter-info-section"><div><span>x</span></div>'
            f'<div class="a-row"><span>{n * 3:,} グローバル評価 | {n:,} グローバルレビュー</span></div>'
            '</div></body></html>')


def review_block(rid: str, star="5つ星のうち4.0", date="2021年3月5日に日本でレビュー済み", body="良い") -> str:
    return (f'<div id="{rid}" class="a-section review aok-relative">'
            '<span class="a-profile-name">名前</span>'
            f'<i class="review-rating"><span>{star}</span></i>'
            f'<a class="review-title-content"><span>T</span></a>'
            f'<span class="review-date">{date}</span>'
            f'<div class="review-data"><span class="review-text-content"><span>{body}</span></span></div>'
            '</div>')


def list_html(blocks) -> str:
    return '<html><body><div id="cm_cr-review_list">' + "".join(blocks) + "</div></body></html>"


CAPTCHA = "<html><head><title>Robot Check</title></head><body></body></html>"


def row(url, html, attempt, status=200, run_date=RUN, minute=0):
    fetched = datetime.datetime(run_date.year, run_date.month, run_date.day, 3, 0) + \
        datetime.timedelta(minutes=minute + attempt)
    return (url, html, run_date, attempt, fetched, status)


def write_snapshots(spark, rows, folder) -> str:
    spark.createDataFrame(rows, SNAPSHOTS).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/snapshots.parquet")
    return folder
