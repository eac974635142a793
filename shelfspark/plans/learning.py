"""Learned and statistical scores over stored reviews.

The polarity classifier is a Spark ML pipeline (hashed character n-grams and
words, IDF weights, logistic regression), trained and applied on executors.  The
anomaly score combines per-review signals computed with aggregations.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.operators.similarity import char_ngrams
from shelfspark.plans.review_store import _current, _named, product_series
from shelfspark.session import checkpoint_dir, materialize
from shelfspark.sources import tables


def text_terms(comment: Column) -> Column:
    """Features of a review text: character bigrams and trigrams, and lower-cased words."""
    text = F.lower(comment)
    words = F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda w: F.length(w) > 0)
    return F.concat(char_ngrams(text, 2), char_ngrams(text, 3),
                    F.transform(words, lambda w: F.concat(F.lit("w:"), w)))


NUM_FEATURES = 1 << 16


def polarity_pipeline(reg: float = 0.1, max_iter: int = 15) -> Pipeline:
    """IDF weights for hashed term counts and an L2-regularised logistic regression."""
    return Pipeline(stages=[
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ])


def review_polarity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on reviews whose id ends in a letter; score those whose id ends in a digit.

    Only comment text and the list label are used to learn.  Equal comments
    get equal features and therefore equal scores.
    """
    cur = (_current(spark, root, "review_type", "comment")
           .where(F.col("comment").isNotNull() & F.col("review_type").isin("positive", "negative"))
           .select("id", "pid", "review_type", "comment"))
    # Three passes read the features (IDF fit, model fit, scoring): they are
    # written once, as files that many tasks share, for they are much larger
    # than the texts.
    terms = cur.select("id", "pid", "review_type", text_terms(F.col("comment")).alias("terms"),
                       (F.col("review_type") == "negative").cast("double").alias("label"))
    hashing = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    data = materialize(hashing.transform(terms).drop("terms"), "review-features")
    train = data.where(F.col("id").rlike("[A-Za-z]$"))
    held = data.where(F.col("id").rlike("[0-9]$"))
    model = polarity_pipeline().fit(train)
    scored = model.transform(held)
    return scored.select("id", "pid", "review_type",
                         vector_to_array("probability")[1].alias("p_negative"))


def area_under_roc(scored: DataFrame, score: str = "p_negative", positive: str = "negative") -> float:
    """Area under the ROC curve of ``score`` for ``review_type == positive``.

    Spark ML's evaluator with ``numBins=0`` is exact (tied scores form one
    step) and sorts the scores across the cluster instead of in one task.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    d = scored.select((F.col("review_type") == positive).cast("double").alias("y"),
                      F.col(score).cast("double").alias("s"))
    counts = d.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["p"] or counts["p"] == counts["n"]:
        return float("nan")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(d))


def review_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each current review looks, to flag possible fake or spam reviews.

    Signals, each a non-negative number:
    * ``copies``: other reviews with exactly the same comment text;
    * ``same_day``: other reviews by the same display name on the same day;
    * ``star_gap``: distance between the star and the product's displayed mean;
    * ``length_z``: how far the comment length (log scale) is from its list's mean;
    * ``mismatch``: 1 when the star contradicts the list the review came from.
    ``score`` is their sum with copies and same-day counts on a log scale;
    higher means more unusual.
    """
    cur = _current(spark, root, "_id", "comment", "name", "date", "star", "review_type")
    text_key = F.struct(F.xxhash64("comment").alias("h"), F.length("comment").alias("n"))
    with_key = (cur.withColumn("text_key", F.when(F.col("comment").isNotNull(), text_key))
                .withColumn("text_length", F.coalesce(F.length("comment"), F.lit(0))).drop("comment"))
    copies = with_key.where(F.col("text_key").isNotNull()).groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"))
    named = _named(cur).where(F.col("date").isNotNull()).groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("same_day"))
    cat = (tables.read_catalog(spark, root)
           .where((F.col("platform") == P.PLATFORM) & F.col("pid").isNotNull())
           .groupBy("pid").agg(F.max_by("average_star", "_id").alias("shown_star")))
    loglen = F.log1p(F.col("text_length").cast("double"))
    # One row per review polarity, so broadcasting it is bounded whatever the data size.
    stats = with_key.groupBy("review_type").agg(F.avg(loglen).alias("mu"), F.stddev_pop(loglen).alias("sd"))
    base = (with_key.withColumn("tname", F.regexp_replace("name", "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$", ""))
            .join(copies, "text_key", "left")
            .join(named.withColumnRenamed("name", "tname"), ["tname", "date"], "left")
            .join(cat, "pid", "left")
            .join(F.broadcast(stats), "review_type", "left"))
    copies_c = F.greatest(F.coalesce(F.col("copies"), F.lit(1)) - 1, F.lit(0))
    same_c = F.greatest(F.coalesce(F.col("same_day"), F.lit(1)) - 1, F.lit(0))
    gap = F.coalesce(F.abs(F.col("star") - F.col("shown_star")), F.lit(0.0))
    z = F.coalesce(F.abs(loglen - F.col("mu")) / F.when(F.col("sd") > 0, F.col("sd")), F.lit(0.0))
    mismatch = F.when(((F.col("review_type") == "positive") & (F.col("star") < 4))
                      | ((F.col("review_type") == "negative") & (F.col("star") > 3)), 1.0).otherwise(0.0)
    out = base.select("_id", "id", "pid", copies_c.alias("copies"), same_c.alias("same_day"),
                      gap.alias("star_gap"), z.alias("length_z"), mismatch.alias("mismatch"))
    score = (F.log1p("copies") + F.log1p("same_day") + F.col("star_gap") / 2.0 + F.col("length_z") / 2.0
             + F.col("mismatch"))
    return out.withColumn("score", score)


def complaint_themes(spark: SparkSession, root: str, themes: int = 8, words_shown: int = 10,
                     vocabulary_size: int = 20_000) -> DataFrame:
    """Recurring themes of critical reviews and their weight in each product family.

    A topic model (LDA) over the reviews' content words; ``weight`` is the
    theme's mean share of a family's reviews, ``terms`` its leading words.
    Themes are made of the ``vocabulary_size`` most frequent words; the
    family's reviews with none of them are only counted, as ``unthemed``.
    """
    cur = (_current(spark, root, "review_type", "comment")
           .where((F.col("review_type") == "negative") & F.col("comment").isNotNull()))
    # Latin words, and runs of katakana or kanji, which carry the content of Japanese text.
    words = F.regexp_extract_all(F.lower("comment"), F.lit("[a-z]{3,}|[\\u30a1-\\u30fa\\u30fc]{2,}|[\\u4e00-\\u9fff]{2,}"), F.lit(0))
    said = cur.select("pid", words.alias("words")).where(F.size("words") > 0)
    if not said.limit(1).count():
        return spark.createDataFrame([], "series string, theme int, terms array<string>, weight double, reviews bigint, unthemed bigint")
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary_size, maxDF=0.5).fit(said)
    checkpoint_dir(spark)
    known = frozenset(counter.vocabulary)

    @F.pandas_udf("boolean")
    def has_known(words: pd.Series) -> pd.Series:
        return words.map(lambda said: not known.isdisjoint(said))

    series = product_series(spark, root)
    family = F.coalesce("series", F.lit("unknown")).alias("series")
    said = said.withColumn("known", has_known("words"))
    unthemed = said.where("NOT known").join(series, "pid", "left").groupBy(family).agg(F.count(F.lit(1)).alias("unthemed"))
    counted = counter.transform(said.where("known")).select("pid", "features").checkpoint()
    model = LDA(k=themes, maxIter=20, seed=11).fit(counted)
    named = model.describeTopics(words_shown).select(
        F.col("topic").alias("theme"), "termIndices").collect()  # one row for each theme
    named = spark.createDataFrame([(t, [counter.vocabulary[i] for i in at]) for t, at in named], "theme int, terms array<string>")
    shares = model.transform(counted).select("pid", F.posexplode(vector_to_array("topicDistribution")).alias("theme", "share"))
    weights = shares.join(series, "pid", "left").groupBy(family, "theme").agg(
        F.avg("share").alias("weight"), F.count(F.lit(1)).alias("reviews"))
    return weights.join(named, "theme").join(unthemed, "series", "left").select(
        "series", "theme", "terms", "weight", "reviews", F.coalesce("unthemed", F.lit(0)).alias("unthemed"))
