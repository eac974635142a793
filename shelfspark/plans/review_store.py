"""Queries over the stored reviews: current versions, quality checks and reports.

Most reports read the *current* reviews: one row per (id, pid), the latest
edit of each review.  The best-selling product holds a large share of the
store and one reviewer name can hold a quarter of it, so per-product and
per-name work aggregates first (map-side combine) and runs windows only
over those bounded aggregates (one row per product and day or month).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.operators import products as PR
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import checkpoint_dir
from shelfspark.sources import tables, versions

STORE_COLUMNS = ("_id", "id", "pid", "comment", "name", "star", "title", "date", "model",
                 "review_type", "image_count", "src", "mp4", "reply_url", "platform")


def current_reviews(store: DataFrame, columns=None) -> DataFrame:
    """One row per (id, pid): the longest comment (code points), ties to the greatest _id.

    A NULL comment counts as shortest.  An aggregation with ``max_by``;
    ``columns`` names the columns the caller needs, so that only they (and
    the choosing key) travel through the shuffle.
    """
    cols = [c for c in (columns or store.columns) if c not in ("id", "pid")]
    order = F.struct(F.coalesce(F.length("comment"), F.lit(-1)), F.col("_id"))
    return (store.groupBy("id", "pid").agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("id", "pid", *[F.col(f"r.{c}").alias(c) for c in cols]))


def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return current_reviews(tables.read_review_store(spark, root), list(columns) or None)


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$", "")


def review_store_current(spark: SparkSession, root: str) -> DataFrame:
    """The review store reduced to one current row per review and product."""
    store = tables.read_review_store(spark, root)
    return current_reviews(store).select(*store.columns)


def repair_media(store: DataFrame) -> DataFrame:
    """Rows with non-null src, image links pointed at the large size."""
    rows = store.where(F.col("src").isNotNull())
    fixed = N.upscale_images(F.col("src"))
    return rows.select("_id", fixed.alias("new_src"), F.col("src").alias("old_src")) \
        .select("_id", F.col("new_src").alias("src"),
                (~F.col("new_src").eqNullSafe(F.col("old_src"))).alias("changed"))


def review_media_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored image links an old rule spoiled, repaired."""
    return repair_media(tables.read_review_store(spark, root))


def edited_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews stored in several text versions, with every version."""
    store = tables.read_review_store(spark, root)
    g = store.groupBy("id", "pid").agg(
        F.array_sort(F.collect_set(F.when(F.col("comment").isNotNull(),
                                          F.struct(F.length("comment").alias("n"), F.col("comment").alias("c"))))
                     ).alias("v"),
        F.array_sort(F.collect_set("star")).alias("stars"))
    return (g.where(F.size("v") >= 2)
            .select("id", "pid", F.size("v").cast("int").alias("versions"),
                    F.transform("v", lambda x: x["c"]).alias("comments"), "stars"))


def shared_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids listed under more than one product."""
    store = tables.read_review_store(spark, root)
    g = store.groupBy("id").agg(F.array_sort(F.collect_set("pid")).alias("pids"))
    return g.where(F.size("pids") >= 2).select("id", "pids", F.size("pids").cast("int").alias("n_pids"))


def _has_media(image_count: Column, mp4: Column) -> Column:
    return (F.coalesce(image_count, F.lit(0)) > 0) | (F.coalesce(F.size(mp4), F.lit(-1)) > 0)


def review_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per product, calendar month and list, with how many carry media."""
    cur = _current(spark, root, "date", "review_type", "image_count", "mp4").where(F.col("date").isNotNull())
    return (cur.groupBy("pid", F.trunc("date", "month").alias("month"), "review_type")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(_has_media(F.col("image_count"), F.col("mp4")), 1)).alias("with_media")))


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean star per product and month, with the running mean up to each month."""
    cur = _current(spark, root, "date", "star").where(F.col("date").isNotNull() & F.col("star").isNotNull())
    monthly = (cur.groupBy("pid", F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.sum("star").alias("s")))
    w = Window.partitionBy("pid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "pid", "month", "reviews", (F.col("s") / F.col("reviews")).alias("mean_star"),
        F.sum("reviews").over(w).alias("cum_reviews"),
        (F.sum("s").over(w) / F.sum("reviews").over(w)).alias("cum_mean_star"))


def sliding_star_average(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Mean star over the seven days ending on each day a product was reviewed."""
    cur = _current(spark, root, "date", "star").where(F.col("date").isNotNull() & F.col("star").isNotNull())
    daily = (cur.groupBy("pid", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("star").alias("s"))
             .withColumn("day", F.unix_date("date")))
    w = Window.partitionBy("pid").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select("pid", "date", F.sum("n").over(w).alias("window_reviews"),
                        (F.sum("s").over(w) / F.sum("n").over(w)).alias("window_mean_star"))


def _mall_one_per_key(catalog: DataFrame, columns) -> DataFrame:
    """The mall's stored rows with a pid, one per (platform, item_url), greatest _id."""
    from shelfspark.plans.catalog import one_row_per_key

    return one_row_per_key(catalog.where((F.col("platform") == P.PLATFORM) & F.col("pid").isNotNull()), columns)


def star_histogram_check(spark: SparkSession, root: str) -> DataFrame:
    """Displayed star shares of each stored product against its stored reviews."""
    cur = _current(spark, root, "star").where(F.col("star").isNotNull())
    per_pid = cur.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.count(F.when(F.col("star") == k, 1)).alias(f"c{k}") for k in range(1, 6)])
    cat = _mall_one_per_key(tables.read_catalog(spark, root), ["pid", *[f"star{k}" for k in range(1, 6)]])
    joined = cat.select("pid", "item_url", *[f"star{k}" for k in range(1, 6)]).join(per_pid, "pid")
    shares = {k: (F.col(f"c{k}") / F.col("n_reviews")) for k in range(1, 6)}
    gaps = [F.abs(F.col(f"star{k}") - shares[k]) for k in range(1, 6)]
    return joined.select("pid", "item_url", "n_reviews",
                         *[shares[k].alias(f"share{k}") for k in range(1, 6)],
                         F.greatest(*gaps).alias("max_gap"))


def polarity_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Displayed positive and critical counts of each stored product against stored reviews."""
    cur = _current(spark, root, "review_type")
    per_pid = cur.groupBy("pid").agg(
        F.count(F.when(F.col("review_type") == "positive", 1)).alias("found_pos"),
        F.count(F.when(F.col("review_type") == "negative", 1)).alias("found_neg"))
    cat = _mall_one_per_key(tables.read_catalog(spark, root), ["pid", "pos_count", "neg_count"])
    j = cat.select("pid", "item_url", "pos_count", "neg_count").join(per_pid, "pid", "left")
    fp = F.coalesce("found_pos", F.lit(0).cast("bigint"))
    fn = F.coalesce("found_neg", F.lit(0).cast("bigint"))
    return j.select("pid", "item_url", "pos_count", "neg_count", fp.alias("found_pos"),
                    fn.alias("found_neg"), (F.col("pos_count") - fp).alias("pos_gap"),
                    (F.col("neg_count") - fn).alias("neg_gap"))


def variant_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Purchased variants of each product: reviews, share and mean star."""
    cur = _current(spark, root, "model", "star").where(F.col("model").isNotNull() & (F.col("model") != ""))
    g = cur.groupBy("pid", "model").agg(F.count(F.lit(1)).alias("reviews"),
                                        F.avg("star").alias("mean_star"))
    w = Window.partitionBy("pid")
    return g.select("pid", "model", "reviews", (F.col("reviews") / F.sum("reviews").over(w)).alias("share"),
                    "mean_star")


def media_share_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: reviews with images or video, and images in total."""
    cur = _current(spark, root, "image_count", "mp4")
    g = cur.groupBy("pid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.coalesce("image_count", F.lit(0)) > 0, 1)).alias("with_images"),
        F.count(F.when(F.coalesce(F.size("mp4"), F.lit(-1)) > 0, 1)).alias("with_video"),
        F.coalesce(F.sum("image_count"), F.lit(0)).cast("bigint").alias("images"))
    return g.withColumn("image_share", F.col("with_images") / F.col("reviews"))


def _named(cur: DataFrame) -> DataFrame:
    return (cur.withColumn("name", trim_ws(F.col("name")))
            .where(F.col("name").isNotNull() & (F.col("name") != "")))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer display name: reviews, products, mean star and active period."""
    cur = _named(_current(spark, root, "name", "star", "date"))
    per_pair = cur.groupBy("name", "pid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star").alias("s"), F.count("star").alias("ns"),
        F.min("date").alias("d0"), F.max("date").alias("d1"))
    return per_pair.groupBy("name").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("products"),
        (F.sum("s") / F.sum("ns")).alias("mean_star"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))


def reviewer_bursts(spark: SparkSession, root: str, gap_days: int = 1, min_reviews: int = 3) -> DataFrame:
    """Runs of reviews by one name on consecutive days (sessions of at least three).

    Sessions are found over (name, day) aggregates, so a prolific name adds
    one row per active day to the window, not one per review.
    """
    cur = _named(_current(spark, root, "name", "date")).where(F.col("date").isNotNull())
    triples = cur.groupBy("name", "date", "pid").agg(F.count(F.lit(1)).alias("n"))
    days = triples.groupBy("name", "date").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("name").orderBy("date")
    starts = (days.withColumn("prev", F.lag("date").over(w))
              .withColumn("new", F.col("prev").isNull() | (F.datediff("date", "prev") > gap_days))
              .withColumn("session_start", F.max(F.when(F.col("new"), F.col("date"))).over(
                  w.rowsBetween(Window.unboundedPreceding, 0))))
    sessions = starts.select("name", "date", "session_start")
    per = (triples.join(sessions, ["name", "date"])
           .groupBy("name", "session_start", "pid")
           .agg(F.sum("n").alias("n"), F.max("date").alias("last")))
    out = per.groupBy("name", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("products"))
    return (out.where(F.col("reviews") >= min_reviews)
            .select("name", "session_start", "session_end", "reviews", "products"))


def _pseudonym_key(spark: SparkSession, key: str | None) -> str:
    if key:
        return key
    configured = spark.conf.get("spark.shelfspark.pseudonym.key", None)
    if configured:
        return configured
    folder = checkpoint_dir(spark)
    stored = versions.read_marker(spark, folder, "_pseudonym_key") if versions.exists(spark, folder) else None
    if stored:
        return stored.strip()
    import secrets

    fresh = secrets.token_hex(32)
    versions.write_marker(spark, folder, "_pseudonym_key", fresh)
    return fresh


def pseudonym(name: Column, key: Column) -> Column:
    """'user_' and 16 hex digits of a keyed hash of the name; '' and NULL kept."""
    inner = F.sha2(F.concat(key, F.lit("\u0000"), name), 256)
    outer = F.sha2(F.concat(key, F.lit("\u0001"), inner), 256)
    return (F.when(name.isNull(), F.lit(None).cast("string")).when(name == "", F.lit(""))
            .otherwise(F.concat(F.lit("user_"), F.substring(outer, 1, 16))))


def mask_names(store: DataFrame, key: str) -> DataFrame:
    """``store`` with pseudonyms for names.

    The key comes in as a table of one row: a literal would show in query
    plans and event logs.
    """
    row = F.broadcast(store.sparkSession.createDataFrame([(key,)], "__key string"))
    return (store.join(row, F.lit(True), "left")
            .withColumn("name", pseudonym(F.col("name"), F.col("__key"))).select(*store.columns))


def review_pii_mask(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The review store with reviewer names replaced by stable keyed pseudonyms."""
    store = tables.read_review_store(spark, root)
    return mask_names(store, _pseudonym_key(spark, key))


def comment_keyword_hits(spark: SparkSession, root: str,
                         keywords=("バッテリー", "battery", "gps")) -> DataFrame:
    """Reviews mentioning each keyword per list, ignoring case and character width."""
    cur = _current(spark, root, "review_type", "comment").where(F.col("comment").isNotNull())
    norm = F.lower(N.nfkc(F.col("comment")))
    kw = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lower(N.nfkc(F.lit(k))).alias("needle"))
                   for k in keywords])
    rows = cur.select("review_type", norm.alias("c"), F.explode(kw).alias("k"))
    g = rows.groupBy(F.col("k.keyword").alias("keyword"), "review_type").agg(
        F.count(F.when(F.col("c").contains(F.col("k.needle")), 1)).alias("reviews"),
        F.count(F.lit(1)).alias("total"))
    return g.select("keyword", "review_type", "reviews", (F.col("reviews") / F.col("total")).alias("share"))


def comment_terms(comment: Column) -> Column:
    """Distinct terms: ASCII letter runs of 3+ (lower-cased) and katakana runs of 2+."""
    latin = F.transform(F.regexp_extract_all(comment, F.lit("[A-Za-z]{3,}"), 0), lambda t: F.lower(t))
    kana = F.regexp_extract_all(comment, F.lit("[ァ-ヺー]{2,}"), 0)
    return F.array_distinct(F.concat(latin, kana))


def polarity_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The words most often found in positive and in critical reviews."""
    cur = _current(spark, root, "review_type", "comment").where(F.col("comment").isNotNull())
    terms = cur.select("review_type", F.explode(comment_terms(F.col("comment"))).alias("term"))
    g = terms.groupBy("review_type", "term").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("review_type").orderBy(F.desc("reviews"), F.asc("term"))
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("review_type", F.col("rank").cast("int"), "term", "reviews"))


def negative_share_ranking(spark: SparkSession, root: str, min_reviews: int = 20, k: int = 50) -> DataFrame:
    """Products with enough reviews ranked by their share of critical reviews."""
    cur = _current(spark, root, "review_type")
    g = (cur.groupBy("pid").agg(F.count(F.lit(1)).alias("reviews"),
                                F.count(F.when(F.col("review_type") == "negative", 1)).alias("negatives"))
         .where(F.col("reviews") >= min_reviews)
         .withColumn("negative_share", F.col("negatives") / F.col("reviews")))
    order = [F.desc("negative_share"), F.desc("reviews"), F.asc("pid")]
    top = g.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pid", "reviews", "negatives", "negative_share")


def product_review_span(spark: SparkSession, root: str) -> DataFrame:
    """Each product's reviewing period: first and last review, active days, rate."""
    cur = _current(spark, root, "date").where(F.col("date").isNotNull())
    per_day = cur.groupBy("pid", "date").agg(F.count(F.lit(1)).alias("n"))
    g = per_day.groupBy("pid").agg(F.sum("n").alias("reviews"), F.min("date").alias("first_date"),
                                   F.max("date").alias("last_date"), F.count(F.lit(1)).alias("active_days"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return g.select("pid", "reviews", "first_date", "last_date", "active_days", span.alias("span_days"),
                    (F.col("reviews") * 30.0 / span).alias("reviews_per_30_days"))


LATIN_CHARS = "A-Za-zＡ-Ｚａ-ｚ"
CJK_CHARS = "぀-ゟ゠-ヿ一-鿿"


def comment_script_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per product, how many reviews are written mainly in Latin script."""
    cur = _current(spark, root, "comment").where(F.col("comment").isNotNull())
    latin = F.length(F.regexp_replace("comment", f"[^{LATIN_CHARS}]", ""))
    cjk = F.length(F.regexp_replace("comment", f"[^{CJK_CHARS}]", ""))
    g = cur.select("pid", (latin > cjk).alias("is_latin")).groupBy("pid").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("is_latin"), 1)).alias("latin_reviews"))
    return g.withColumn("latin_share", F.col("latin_reviews") / F.col("reviews"))


def review_store_validation(spark: SparkSession, root: str, as_of="2026-05-25",
                            profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stored reviews that break the review table's rules, with the first reason."""
    store = tables.read_review_store(spark, root)
    as_of_date = datetime.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    star = F.col("star")
    rt = F.col("review_type")
    n_src = F.when(F.col("src").isNull(), F.lit(0)).otherwise(F.size("src"))
    reason = (F.when(~F.coalesce(rt.isin("positive", "negative"), F.lit(False)), "bad_type")
              .when(star.isNull() | ~star.isin(1.0, 2.0, 3.0, 4.0, 5.0), "bad_star")
              .when(((rt == "positive") & (star < 4)) | ((rt == "negative") & (star > 3)), "star_mismatch")
              .when(F.col("date").isNull() | (F.col("date") < F.lit(datetime.date(2000, 1, 1)))
                    | (F.col("date") > F.lit(as_of_date)), "bad_date")
              .when(F.col("image_count").isNull() | (F.col("image_count") != n_src), "bad_images")
              .when(~F.coalesce(F.col("reply_url") == urls.permalink(F.col("id"), profile), F.lit(False)),
                    "bad_permalink"))
    return store.select("_id", "id", "pid", reason.alias("reason")).where(F.col("reason").isNotNull())


def review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable random sample of current reviews, drawn separately per list.

    Each review is kept when a seeded 64-bit hash of its (id, pid) key falls
    below ``fraction``: independent per review, the same for the same seed,
    and independent of partitioning.
    """
    cur = _current(spark, root, "_id", "review_type", "star", "date", "comment")
    h = F.xxhash64(F.lit(seed), F.col("review_type"), F.col("id"), F.col("pid"))
    u = (F.abs(h % F.lit(1 << 40)).cast("double") / float(1 << 40))
    return cur.where(u < fraction).select("_id", "id", "pid", "review_type", "star", "date", "comment")


def comment_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of comment length per list (rank error 1/accuracy)."""
    cur = _current(spark, root, "review_type", "comment").where(F.col("comment").isNotNull())
    q = F.percentile_approx(F.length("comment"), [0.5, 0.9, 0.99], accuracy)
    g = cur.groupBy("review_type").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return g.select("review_type", "reviews", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def product_series(spark: SparkSession, root: str) -> DataFrame:
    """(pid, series) of the mall's stored products."""
    cat = tables.read_catalog(spark, root).where(F.col("platform") == P.PLATFORM)
    return (cat.where(F.col("pid").isNotNull())
            .groupBy("pid").agg(F.max_by("ori_title", "_id").alias("ori_title"))
            .select("pid", PR.title_columns(F.col("ori_title"))["series"].alias("series")))


def family_review_report(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, products, mean star and critical share per family and month, with totals.

    A null family or month stands for all of them.  Reviews are first summed
    per product and month, so the totals are taken over few rows.
    """
    cur = _current(spark, root, "date", "star", "review_type").where(F.col("date").isNotNull() & F.col("star").isNotNull())
    monthly = cur.groupBy("pid", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("star").alias("stars"), F.count_if(F.col("review_type") == "negative").alias("critical"))
    rows = monthly.join(product_series(spark, root), "pid", "left").withColumn("series", F.coalesce("series", F.lit("unknown")))
    reviews = F.sum("n")
    return rows.cube("series", "month").agg(
        reviews.alias("reviews"), F.count_distinct("pid").alias("products"), (F.sum("stars") / reviews).alias("mean_star"),
        (F.sum("critical") / reviews).alias("critical_share")).where(F.col("reviews").isNotNull())


def approx_distinct_reviewers(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewer names per product family (HLL sketches, mergeable).

    With lgK = 14 the estimate is exact while a family has fewer than about
    1,500 names (the sketch still lists them) and within about 1% above.
    """
    cur = _named(_current(spark, root, "name"))
    rows = cur.select("pid", "name").join(product_series(spark, root), "pid", "left") \
        .withColumn("series", F.coalesce("series", F.lit("unknown")))
    g = rows.groupBy("series").agg(F.count(F.lit(1)).alias("reviews"),
                                   F.hll_sketch_agg("name", lg_k).alias("sk"))
    return g.select("series", "reviews", F.hll_sketch_estimate("sk").alias("reviewers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above on small tables.

CURRENT_SQL = """cur AS (
  SELECT * FROM review_store
  QUALIFY row_number() OVER (PARTITION BY id, pid
                             ORDER BY coalesce(length(comment), -1) DESC, _id DESC) = 1)"""

TRIMMED_NAME_SQL = "regexp_replace(name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"

MALL_WITH_PID_SQL = """cat AS (
  SELECT * FROM catalog WHERE platform = 'Amazon' AND pid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY platform, item_url ORDER BY _id DESC) = 1)"""

REVIEW_STORE_CURRENT_SQL = f"WITH {CURRENT_SQL} SELECT * FROM cur"

REVIEW_MEDIA_BACKFILL_SQL = """
WITH f AS (
  SELECT _id, src AS old_src,
         list_transform(src, lambda u: regexp_replace(u, '\\._SY[0-9]+\\.jpg$', '._SY1600.jpg')) AS src
  FROM review_store WHERE src IS NOT NULL)
SELECT _id, src, src IS DISTINCT FROM old_src AS changed FROM f
"""

EDITED_REVIEWS_SQL = """
WITH g AS (SELECT DISTINCT id, pid, comment FROM review_store WHERE comment IS NOT NULL),
c AS (SELECT id, pid, count(*) AS versions, array_agg(comment ORDER BY length(comment), comment) AS comments
      FROM g GROUP BY id, pid HAVING count(*) >= 2),
s AS (SELECT id, pid, list_sort(list_distinct(list(star))) AS stars FROM review_store GROUP BY id, pid)
SELECT c.id, c.pid, CAST(c.versions AS INTEGER) AS versions, c.comments, s.stars
FROM c JOIN s ON c.id = s.id AND c.pid = s.pid
"""

SHARED_REVIEW_IDS_SQL = """
SELECT id, list_sort(list_distinct(list(pid))) AS pids, CAST(count(DISTINCT pid) AS INTEGER) AS n_pids
FROM review_store GROUP BY id HAVING count(DISTINCT pid) >= 2
"""

REVIEW_MONTHLY_VOLUME_SQL = f"""
WITH {CURRENT_SQL}
SELECT pid, CAST(date_trunc('month', date) AS DATE) AS month, review_type, count(*) AS reviews,
       count(*) FILTER (WHERE coalesce(image_count, 0) > 0 OR coalesce(len(mp4), 0) > 0) AS with_media
FROM cur WHERE date IS NOT NULL GROUP BY ALL
"""

RATING_TREND_SQL = f"""
WITH {CURRENT_SQL},
m AS (SELECT pid, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, sum(star) AS s
      FROM cur WHERE date IS NOT NULL AND star IS NOT NULL GROUP BY ALL)
SELECT pid, month, reviews, s / reviews AS mean_star,
       CAST(sum(reviews) OVER w AS BIGINT) AS cum_reviews, sum(s) OVER w / sum(reviews) OVER w AS cum_mean_star
FROM m WINDOW w AS (PARTITION BY pid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SLIDING_STAR_AVERAGE_SQL = f"""
WITH {CURRENT_SQL},
d AS (SELECT pid, date, count(*) AS n, sum(star) AS s FROM cur
      WHERE date IS NOT NULL AND star IS NOT NULL GROUP BY ALL)
SELECT pid, date, CAST(sum(n) OVER w AS BIGINT) AS window_reviews, sum(s) OVER w / sum(n) OVER w AS window_mean_star
FROM d WINDOW w AS (PARTITION BY pid ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

STAR_HISTOGRAM_CHECK_SQL = f"""
WITH {CURRENT_SQL}, {MALL_WITH_PID_SQL},
r AS (SELECT pid, count(*) AS n,
             count(*) FILTER (WHERE star = 1) AS c1, count(*) FILTER (WHERE star = 2) AS c2,
             count(*) FILTER (WHERE star = 3) AS c3, count(*) FILTER (WHERE star = 4) AS c4,
             count(*) FILTER (WHERE star = 5) AS c5
      FROM cur WHERE star IS NOT NULL GROUP BY pid)
SELECT cat.pid, cat.item_url, r.n AS n_reviews, c1 / n AS share1, c2 / n AS share2, c3 / n AS share3,
       c4 / n AS share4, c5 / n AS share5,
       greatest(abs(star1 - c1 / n), abs(star2 - c2 / n), abs(star3 - c3 / n), abs(star4 - c4 / n),
                abs(star5 - c5 / n)) AS max_gap
FROM cat JOIN r ON cat.pid = r.pid
"""

POLARITY_COUNT_CHECK_SQL = f"""
WITH {CURRENT_SQL}, {MALL_WITH_PID_SQL},
r AS (SELECT pid, count(*) FILTER (WHERE review_type = 'positive') AS fp,
             count(*) FILTER (WHERE review_type = 'negative') AS fn FROM cur GROUP BY pid)
SELECT cat.pid, cat.item_url, pos_count, neg_count, coalesce(fp, 0) AS found_pos, coalesce(fn, 0) AS found_neg,
       pos_count - coalesce(fp, 0) AS pos_gap, neg_count - coalesce(fn, 0) AS neg_gap
FROM cat LEFT JOIN r ON cat.pid = r.pid
"""

VARIANT_POPULARITY_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT pid, model, count(*) AS reviews, avg(star) AS mean_star FROM cur
      WHERE model IS NOT NULL AND model <> '' GROUP BY pid, model)
SELECT pid, model, reviews, reviews / sum(reviews) OVER (PARTITION BY pid) AS share, mean_star FROM g
"""

MEDIA_SHARE_BY_PRODUCT_SQL = f"""
WITH {CURRENT_SQL}
SELECT pid, count(*) AS reviews, count(*) FILTER (WHERE coalesce(image_count, 0) > 0) AS with_images,
       count(*) FILTER (WHERE coalesce(len(mp4), 0) > 0) AS with_video,
       CAST(coalesce(sum(image_count), 0) AS BIGINT) AS images,
       count(*) FILTER (WHERE coalesce(image_count, 0) > 0) / count(*) AS image_share
FROM cur GROUP BY pid
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH {CURRENT_SQL},
n AS (SELECT {TRIMMED_NAME_SQL} AS name, pid, star, date FROM cur)
SELECT name, count(*) AS reviews, count(DISTINCT pid) AS products, avg(star) AS mean_star,
       min(date) AS first_date, max(date) AS last_date
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name
"""

REVIEWER_BURSTS_SQL = f"""
WITH {CURRENT_SQL},
n AS (SELECT {TRIMMED_NAME_SQL} AS name, pid, date FROM cur),
r AS (SELECT * FROM n WHERE name IS NOT NULL AND name <> '' AND date IS NOT NULL),
d AS (SELECT DISTINCT name, date FROM r),
l AS (SELECT name, date, lag(date) OVER (PARTITION BY name ORDER BY date) AS prev FROM d),
s AS (SELECT name, date, sum(CASE WHEN prev IS NULL OR date - prev > 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT r.name, min(r.date) AS session_start, max(r.date) AS session_end, count(*) AS reviews,
       count(DISTINCT r.pid) AS products
FROM r JOIN s ON r.name = s.name AND r.date = s.date
GROUP BY r.name, s.sid HAVING count(*) >= 3
"""

POLARITY_TERMS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT review_type,
             list_distinct(list_concat(
               list_transform(regexp_extract_all(comment, '[A-Za-z]{{3,}}'), lambda x: lower(x)),
               regexp_extract_all(comment, '[ァ-ヺー]{{2,}}'))) AS terms
      FROM cur WHERE comment IS NOT NULL),
u AS (SELECT review_type, unnest(terms) AS term FROM t),
g AS (SELECT review_type, term, count(*) AS reviews FROM u GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY review_type ORDER BY reviews DESC, term ASC) AS rank FROM g)
SELECT review_type, CAST(rank AS INTEGER) AS rank, term, reviews FROM k WHERE rank <= 20
"""

NEGATIVE_SHARE_RANKING_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT pid, count(*) AS reviews, count(*) FILTER (WHERE review_type = 'negative') AS negatives
      FROM cur GROUP BY pid HAVING count(*) >= 20),
k AS (SELECT *, negatives / reviews AS negative_share,
             row_number() OVER (ORDER BY negatives / reviews DESC, reviews DESC, pid ASC) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, pid, reviews, negatives, negative_share FROM k WHERE rank <= 50
"""

PRODUCT_REVIEW_SPAN_SQL = f"""
WITH {CURRENT_SQL}
SELECT pid, count(*) AS reviews, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       CAST(count(*) AS DOUBLE) * 30 / (max(date) - min(date) + 1) AS reviews_per_30_days
FROM cur WHERE date IS NOT NULL GROUP BY pid
"""

COMMENT_SCRIPT_MIX_SQL = f"""
WITH {CURRENT_SQL},
c AS (SELECT pid,
             length(regexp_replace(comment, '[^{LATIN_CHARS}]', '', 'g'))
               > length(regexp_replace(comment, '[^{CJK_CHARS}]', '', 'g')) AS is_latin
      FROM cur WHERE comment IS NOT NULL)
SELECT pid, count(*) AS reviews, count(*) FILTER (WHERE is_latin) AS latin_reviews,
       count(*) FILTER (WHERE is_latin) / count(*) AS latin_share
FROM c GROUP BY pid
"""

REVIEW_STORE_VALIDATION_SQL = """
WITH v AS (
  SELECT _id, id, pid,
    CASE
      WHEN review_type IS NULL OR review_type NOT IN ('positive', 'negative') THEN 'bad_type'
      WHEN star IS NULL OR star NOT IN (1, 2, 3, 4, 5) THEN 'bad_star'
      WHEN (review_type = 'positive' AND star < 4) OR (review_type = 'negative' AND star > 3) THEN 'star_mismatch'
      WHEN date IS NULL OR date < DATE '2000-01-01' OR date > DATE '2026-05-25' THEN 'bad_date'
      WHEN image_count IS NULL OR image_count <> coalesce(len(src), 0) THEN 'bad_images'
      WHEN reply_url IS NULL OR reply_url <> 'https://www.mall.example.co.jp/gp/customer-reviews/' || id
        THEN 'bad_permalink'
    END AS reason
  FROM review_store)
SELECT _id, id, pid, reason FROM v WHERE reason IS NOT NULL
"""
