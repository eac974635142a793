"""Graph groups, near-duplicate pairs, learned scores and estimates against brute force."""

from __future__ import annotations

import itertools
import unicodedata

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir
from shelfspark.operators.graph import connected_components
from shelfspark.plans import catalog as CA
from shelfspark.plans import learning as L
from shelfspark.plans import review_store as RS


def _norm_title(t):
    if t is None:
        return None
    n = " ".join(unicodedata.normalize("NFKC", t).upper().split())
    return n or None


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_of_a_long_path_and_a_round_limit(spark):
    n = 40
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(100, 101)], "src long, dst long")
    labels = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(n)}, 100: 100, 101: 100}
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=1).collect()


def test_polarity_classifier_auc(spark):
    scored = L.review_polarity_classifier(spark, data_dir("sf0.01"))
    assert scored.where((F.col("p_negative") < 0) | (F.col("p_negative") > 1)).count() == 0
    assert scored.where(~F.col("id").rlike("[0-9]$")).count() == 0
    assert L.area_under_roc(scored) >= 0.75


def test_polarity_features_are_read_in_parts(spark):
    """The features lie in files, which tasks share however few partitions the texts had."""
    scored = L.review_polarity_classifier(spark, data_dir("sf0.001"))
    assert "FileScan parquet" in scored._jdf.queryExecution().executedPlan().toString()


def test_anomaly_scores_cover_current_reviews(spark):
    root = data_dir("odd")
    scores = L.review_anomaly_scores(spark, root)
    assert scores.count() == RS.review_store_current(spark, root).count()
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_error(spark, folder):
    root = data_dir(folder)
    got = {r["series"]: (r["reviews"], r["reviewers"]) for r in RS.approx_distinct_reviewers(spark, root).collect()}
    cur = RS._named(RS._current(spark, root))
    cat = spark.read.parquet(f"{root}/catalog.parquet").where("platform = 'Amazon' AND pid IS NOT NULL")
    series = (cat.groupBy("pid").agg(F.max_by("ori_title", "_id").alias("o"))
              .select("pid", CA.recomputed_series(F.col("o")).alias("series")))
    exact = (cur.join(series, "pid", "left").withColumn("series", F.coalesce("series", F.lit("unknown")))
             .groupBy("series").agg(F.count("*").alias("n"), F.countDistinct("name").alias("d")))
    for r in exact.collect():
        reviews, est = got[r["series"]]
        assert reviews == r["n"]
        if r["d"] < 100:
            assert est == r["d"]
        else:
            assert abs(est - r["d"]) <= 0.05 * r["d"]


def test_comment_length_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r["review_type"]: r for r in RS.comment_length_quantiles(spark, root).collect()}
    cur = RS._current(spark, root).where("comment IS NOT NULL").select("review_type", F.length("comment").alias("n"))
    for t, g in got.items():
        lengths = sorted(r["n"] for r in cur.where(F.col("review_type") == t).collect())
        n = len(lengths)
        assert g["reviews"] == n
        for q, v in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            assert v in lengths
            ranks = [i for i, x in enumerate(lengths) if x == v]
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitter_tags_match_exact_counts(spark):
    root = data_dir("sf0.01")
    exact = {r["tag"]: r["occurrences"] for r in CA.tag_frequency(spark, root).collect()}
    got = {r["tag"]: r["occurrences"] for r in CA.heavy_hitter_tags(spark, root).collect()}
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.02 * exact[tag]
        assert exact[tag] >= 0.95 * twentieth
    for tag, n in exact.items():
        if n > 1.05 * twentieth:
            assert tag in got


def test_review_sample_is_repeatable_and_sized(spark):
    root = data_dir("sf0.1")
    a = RS.review_sample(spark, root, seed=7)
    b = RS.review_sample(spark, root, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    cur = RS.review_store_current(spark, root)
    sizes = {r["review_type"]: r["c"] for r in cur.groupBy("review_type").agg(F.count("*").alias("c")).collect()}
    sampled = {r["review_type"]: r["c"] for r in a.groupBy("review_type").agg(F.count("*").alias("c")).collect()}
    for t, n in sizes.items():
        mean = 0.01 * n
        assert mean - 3 * mean ** 0.5 - 1 <= sampled.get(t, 0) <= mean + 3 * mean ** 0.5 + 1
    assert a.join(cur.select("id", "pid"), ["id", "pid"], "left_anti").count() == 0


def test_pseudonyms_are_stable_distinct_and_keyed(spark):
    root = data_dir("odd")
    a = RS.review_pii_mask(spark, root, key="k1").select("_id", "name").collect()
    b = RS.review_pii_mask(spark, root, key="k1").select("_id", "name").collect()
    c = RS.review_pii_mask(spark, root, key="k2").select("_id", "name").collect()
    orig = {r["_id"]: r["name"] for r in spark.read.parquet(f"{root}/review_store.parquet").collect()}
    assert sorted(a) == sorted(b)
    pairs = {}
    for r in a:
        o = orig[r["_id"]]
        if o is None:
            assert r["name"] is None
        elif o == "":
            assert r["name"] == ""
        else:
            assert r["name"].startswith("user_") and len(r["name"]) == 21
            assert pairs.setdefault(o, r["name"]) == r["name"]
    assert len(set(pairs.values())) == len(pairs)
    other = {r["_id"]: r["name"] for r in c}
    assert any(other[i] != n for i, n in ((r["_id"], r["name"]) for r in a) if n)
