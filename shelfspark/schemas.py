"""Fixed schemas of the tables the engine reads, extracts and writes."""

from __future__ import annotations

from pyspark.sql import types as T

from shelfspark.profile import FOREIGN_CATALOG_COLUMNS

PRODUCT_FIELDS = (
    "platform", "item_url", "pid", "ori_title", "title", "series", "brand", "country",
    "creatDate", "tags", "average_star", "star1", "star2", "star3", "star4", "star5",
    "review_count", "pos_count", "neg_count", "review_url",
)
"""The 20 fields a product refresh sets, in store order."""

PRODUCT_KEY = ("platform", "item_url")

PRODUCTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("item_url", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("ori_title", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("creatDate", T.DateType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("average_star", T.DoubleType()),
    T.StructField("star1", T.DoubleType()),
    T.StructField("star2", T.DoubleType()),
    T.StructField("star3", T.DoubleType()),
    T.StructField("star4", T.DoubleType()),
    T.StructField("star5", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("pos_count", T.LongType()),
    T.StructField("neg_count", T.LongType()),
    T.StructField("review_url", T.StringType()),
])

CATALOG = T.StructType(
    [T.StructField("_id", T.StringType()), *PRODUCTS.fields]
    + [T.StructField(name, T.StringType()) for name in FOREIGN_CATALOG_COLUMNS if name not in ("_id", *PRODUCT_FIELDS)])
"""Stored products of all platforms, with the fields that only other platforms fill."""

REVIEW_FIELDS = (
    "id", "pid", "comment", "name", "star", "title", "date", "model", "review_type",
    "image_count", "src", "mp4", "reply_url", "platform",
)
"""The 14 fields a review refresh sets."""

REVIEW_KEY = ("id", "comment", "pid")

REVIEWS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("star", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("review_type", T.StringType()),
    T.StructField("image_count", T.IntegerType()),
    T.StructField("src", T.ArrayType(T.StringType())),
    T.StructField("mp4", T.ArrayType(T.StringType())),
    T.StructField("reply_url", T.StringType()),
    T.StructField("platform", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

_STR = T.StringType()
_STRS = T.ArrayType(T.StringType())

RAW_REVIEW = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("id", _STR),
    T.StructField("name_text", _STR),
    T.StructField("star_text", _STR),
    T.StructField("title_text", _STR),
    T.StructField("date_text", _STR),
    T.StructField("model_text", _STR),
    T.StructField("comment_text", _STR),
    T.StructField("images", _STRS),
    T.StructField("videos", _STRS),
])
