"""How reviews receive a product: what they say of its highlights, and when their stars shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import normalize as N
from shelfspark.plans.catalog import mall_rows
from shelfspark.plans.review_store import _current
from shelfspark.sources import tables


def _compared(text: Column) -> Column:
    """NFKC, lower-cased, without white space and backspaces, which stored tags may have lost."""
    return F.regexp_replace(F.lower(N.nfkc(text)), r"(?U)[\s\x08]+", "")


def highlight_tag_reception(spark: SparkSession, root: str) -> DataFrame:
    """Mean star of the reviews that mention each highlight tag of a product, and of its other reviews.

    A product's tags travel as one list to its reviews, and only mentions
    become rows, so a best-selling product's reviews are read once.
    """
    tags = (mall_rows(tables.read_catalog(spark, root)).select("pid", F.explode("tags").alias("tag"))
            .select("pid", _compared(F.col("tag")).alias("tag")).where("tag != ''").groupBy("pid").agg(F.collect_set("tag").alias("tags")))
    reviews = _current(spark, root, "pid", "comment", "star").where("comment IS NOT NULL AND star IS NOT NULL")
    rated = reviews.join(tags, "pid").select("pid", "star", "tags", _compared(F.col("comment")).alias("said"))
    mentions = (rated.select("pid", "star", F.explode(F.filter("tags", lambda t: F.contains(F.col("said"), t))).alias("tag"))
                .groupBy("pid", "tag").agg(F.count(F.lit(1)).alias("mentions"), F.sum("star").alias("stars")))
    every = reviews.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.sum("star").alias("all"))
    others = F.col("n") - F.col("mentions")
    return mentions.join(every, "pid").select(
        "pid", "tag", "mentions", (F.col("stars") / F.col("mentions")).alias("mention_star"), others.alias("other_reviews"),
        F.when(others > 0, (F.col("all") - F.col("stars")) / others).alias("other_star"))


def star_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The day that best splits each product's reviews into two levels of stars.

    Days are weighed by the drop in squared deviation that a split there
    gives.  The running sums cover one row for each product and day.
    """
    days = (_current(spark, root, "pid", "date", "star").where("date IS NOT NULL AND star IS NOT NULL")
            .groupBy("pid", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("star").alias("stars")))
    product = Window.partitionBy("pid")
    before = product.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select("pid", "date", F.sum("n").over(before).alias("n1"), F.sum("stars").over(before).alias("s1"),
                        F.sum("n").over(product).alias("n"), F.sum("stars").over(product).alias("s")).where("n1 IS NOT NULL")
    split = split.select("pid", "date", "n1", (F.col("n") - F.col("n1")).alias("n2"), (F.col("s1") / F.col("n1")).alias("m1"),
                         ((F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))).alias("m2"))
    score = F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")) * F.pow(F.col("m1") - F.col("m2"), F.lit(2))
    split = split.withColumn("score", score).withColumn("most", F.max("score").over(product))
    tied = split.where(F.col("most") - F.col("score") <= 1e-9 * (1 + F.col("most")))  # equal but for rounding
    return tied.groupBy("pid").agg(F.min_by(F.struct("date", "n1", "n2", "m1", "m2"), "date").alias("c")).select(
        "pid", F.col("c.date").alias("change_date"), F.col("c.n1").alias("before_reviews"), F.col("c.n2").alias("after_reviews"),
        F.col("c.m1").alias("before_star"), F.col("c.m2").alias("after_star"))
