"""Queries over the stored product catalog (all platforms).

The catalog is shared with other platforms; most reports look at the mall's
rows only, one per (platform, item_url) key (the greatest ``_id`` when a key
is stored twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.operators import products as PR
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.sources import tables

KEY = ["platform", "item_url"]


def one_row_per_key(catalog: DataFrame, columns=None) -> DataFrame:
    """One stored row per (platform, item_url): the greatest ``_id``.

    An aggregation rather than a window.  ``columns`` names the columns the
    caller needs; only those travel through the shuffle (and only those are
    read from the scan), since Catalyst cannot prune inside the aggregate.
    """
    cols = [c for c in (columns or catalog.columns) if c not in KEY and c != "_id"]
    return (catalog.groupBy(*KEY).agg(F.max_by(F.struct(F.col("_id"), *cols), F.col("_id")).alias("r"))
            .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in ["_id", *cols]]))


def mall_rows(catalog: DataFrame, platform: str = P.PLATFORM) -> DataFrame:
    return catalog.where(F.col("platform") == platform)


def mall_products(catalog: DataFrame, columns=None, platform: str = P.PLATFORM) -> DataFrame:
    """The mall's stored products, one row per key, with the given columns."""
    return one_row_per_key(mall_rows(catalog, platform), columns)


def recomputed_series(ori_title: Column) -> Column:
    return PR.title_columns(ori_title)["series"]


def catalog_products_for_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One stored row per mall product id: the lowest rating count, then the lowest URL."""
    cat = tables.read_catalog(spark, root)
    rows = mall_rows(cat).where(F.col("pid").isNotNull()).drop(*P.FOREIGN_CATALOG_COLUMNS)
    payload = [c for c in rows.columns if c != "pid"]
    order = F.struct(F.col("review_count").isNull(), F.col("review_count"), F.col("item_url"))
    picked = rows.groupBy("pid").agg(F.min_by(F.struct(*payload), order).alias("r"))
    out = ["platform", "item_url", "pid", "title", "series", "brand", "country", "creatDate", "tags",
           "average_star", "star1", "star2", "star3", "star4", "star5", "review_count", "pos_count",
           "neg_count", "review_url"]
    return picked.select("pid", "r.*").select(*out)


def catalog_series_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Scrubbed title and family of every stored product recomputed from ori_title."""
    cat = tables.read_catalog(spark, root)
    cols = PR.title_columns(F.col("ori_title"))
    out = cat.select("_id", "platform", "item_url", cols["title"].alias("new_title"),
                     cols["series"].alias("new_series"), F.col("title").alias("old_title"),
                     F.col("series").alias("old_series"))
    changed = ~F.col("new_title").eqNullSafe(F.col("old_title")) | \
        ~F.col("new_series").eqNullSafe(F.col("old_series"))
    return out.select("_id", "platform", "item_url", F.col("new_title").alias("title"),
                      F.col("new_series").alias("series"), "old_title", "old_series",
                      changed.alias("changed"))


def catalog_country_backfill(spark: SparkSession, root: str,
                             profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Country of every stored mall product recomputed from its URL."""
    cat = mall_rows(tables.read_catalog(spark, root))
    country = urls.country_of(F.col("item_url"), profile)
    return cat.select("_id", "item_url", country.alias("country"), F.col("country").alias("old_country"),
                      (~country.eqNullSafe(F.col("country"))).alias("changed"))


def catalog_tag_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Stored highlight tags without white-space characters and empty tags."""
    cat = tables.read_catalog(spark, root).where(F.col("tags").isNotNull())
    cleaned = N.clean_tags(F.col("tags"))
    return cat.select("_id", cleaned.alias("tags"),
                      (F.size("tags") - F.size(cleaned)).cast("int").alias("removed"))


def compact_catalog(catalog: DataFrame) -> DataFrame:
    """Exactly one stored row per (platform, item_url), whole and unchanged."""
    return one_row_per_key(catalog).select(*catalog.columns)


def catalog_key_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with one stored row per key."""
    return compact_catalog(tables.read_catalog(spark, root))


def _sorted_set(col: Column) -> Column:
    return F.array_sort(F.collect_set(col))


def cross_platform_products(spark: SparkSession, root: str) -> DataFrame:
    """Product ids stored under several pages or platforms, with their rating-count spread."""
    cat = tables.read_catalog(spark, root).where(F.col("pid").isNotNull())
    pages = cat.groupBy("pid", "platform", "item_url").agg(
        F.min("review_count").alias("lo"), F.max("review_count").alias("hi"))
    per_pid = pages.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_urls"), _sorted_set("platform").alias("platforms"),
        F.min("lo").alias("min_review_count"), F.max("hi").alias("max_review_count")).where(F.col("n_urls") >= 2)
    countries = cat.groupBy("pid").agg(_sorted_set("country").alias("countries"))
    return per_pid.join(countries, "pid").select(
        "pid", "n_urls", "platforms", "countries", "min_review_count", "max_review_count")


def series_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, ratings and rating-weighted mean star per product family and country."""
    rows = mall_products(tables.read_catalog(spark, root),
                         ["ori_title", "country", "review_count", "average_star"])
    rated = (F.col("review_count") > 0) & F.col("average_star").isNotNull()
    g = (rows.select(recomputed_series(F.col("ori_title")).alias("series"),
                     F.coalesce("country", F.lit("Others")).alias("country"),
                     rated.alias("rated"), "review_count", "average_star")
         .groupBy("series", "country")
         .agg(F.count(F.lit(1)).alias("products"),
              F.count(F.when(F.col("rated"), 1)).alias("rated"),
              F.sum(F.when(F.col("rated"), F.col("review_count"))).alias("ratings"),
              F.sum(F.when(F.col("rated"), F.col("average_star") * F.col("review_count"))).alias("w")))
    return g.select("series", "country", "products", "rated", "ratings",
                    (F.col("w") / F.col("ratings")).alias("weighted_star"))


def top_products_by_reviews(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten stored products with most ratings in each product family.

    The ranking window is filtered to rank <= k, which Spark plans as a
    per-partition top-k before the shuffle (WindowGroupLimit), so a family
    with millions of products sends only k rows per partition.
    """
    from pyspark.sql import Window

    rows = (mall_products(tables.read_catalog(spark, root), ["ori_title", "pid", "review_count", "average_star"])
            .where(F.col("review_count").isNotNull())
            .select(recomputed_series(F.col("ori_title")).alias("series"), "pid", "item_url",
                    "review_count", "average_star"))
    w = Window.partitionBy("series").orderBy(F.desc("review_count"), F.asc_nulls_last("pid"),
                                             F.asc("item_url"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("series", F.col("rank").cast("int"), "pid", "item_url", "review_count",
                         "average_star")


def cleaned_mall_tags(catalog: DataFrame) -> DataFrame:
    return mall_products(catalog, ["tags"]).select(N.clean_tags(F.col("tags")).alias("tags")) \
        .where(F.col("tags").isNotNull())


def tag_counts(catalog: DataFrame) -> DataFrame:
    """products (rows holding the tag) and occurrences per cleaned tag."""
    rows = cleaned_mall_tags(catalog)
    per_row = rows.select("tags", F.explode(F.array_distinct("tags")).alias("tag"))
    occ = F.size(F.filter(F.col("tags"), lambda t: t == F.col("tag")))
    return (per_row.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("products"), F.sum(occ).cast("bigint").alias("occurrences")))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each cleaned highlight tag appears across the mall's stored products."""
    return tag_counts(tables.read_catalog(spark, root))


def heavy_hitter_tags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty most frequent cleaned tags.

    Counts are exact: the per-tag aggregation combines map-side and its
    output is bounded by the number of distinct tags; the top-k is a
    TakeOrderedAndProject, not a global sort.
    """
    return (tag_counts(tables.read_catalog(spark, root))
            .orderBy(F.desc("occurrences"), F.asc("tag")).limit(k)
            .select("tag", "occurrences"))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stored catalog rows that break the product table's rules, with the first reason."""
    cat = tables.read_catalog(spark, root)
    dup_keys = (cat.groupBy(*KEY).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
                .withColumn("dup", F.lit(True)).drop("k"))
    stars = [F.col(f"star{i}") for i in range(1, 6)]
    bad_share_one = None
    for s in stars:
        c = s.isNotNull() & ((s < 0) | (s > 1))
        bad_share_one = c if bad_share_one is None else bad_share_one | c
    all_present = None
    for s in stars:
        all_present = s.isNotNull() if all_present is None else all_present & s.isNotNull()
    total = stars[0] + stars[1] + stars[2] + stars[3] + stars[4]
    bad_share = bad_share_one | (all_present & ((total < 0.95) | (total > 1.05)))
    bad_count = None
    for c in ("review_count", "pos_count", "neg_count"):
        cond = F.col(c).isNotNull() & (F.col(c) < 0)
        bad_count = cond if bad_count is None else bad_count | cond
    url_ok = F.col("item_url").startswith("http://") | F.col("item_url").startswith("https://")
    reason = (F.when((F.col("platform") == P.PLATFORM) & (F.col("pid").isNull() | (F.col("pid") == "")),
                     "no_pid")
              .when(F.col("item_url").isNotNull() & ~url_ok, "bad_url")
              .when(F.col("average_star").isNotNull() & ((F.col("average_star") < 0) | (F.col("average_star") > 5)),
                    "bad_average")
              .when(F.coalesce(bad_share, F.lit(False)), "bad_share")
              .when(F.coalesce(bad_count, F.lit(False)), "bad_count")
              .when(F.col("dup"), "duplicate_key"))
    c, k = cat.alias("c"), dup_keys.alias("k")
    cond = F.col("c.platform").eqNullSafe(F.col("k.platform")) & F.col("c.item_url").eqNullSafe(F.col("k.item_url"))
    joined = c.join(k, cond, "left").select("c.*", F.col("k.dup").alias("dup"))
    return (joined.select("_id", "platform", "item_url", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above on small tables.


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _scrub_sql(expr: str) -> str:
    for old, new in P.TITLE_RULES:
        expr = f"replace({expr}, {_sql_text(old)}, {_sql_text(new)})"
    return expr


def title_sql(ori_title: str) -> str:
    """SQL for the scrubbed title of an ori_title expression."""
    tokens = f"array_to_string(regexp_extract_all({_scrub_sql(ori_title)}, '[A-Za-z0-9]+'), ' ')"
    return f"CASE WHEN {ori_title} IS NULL THEN NULL ELSE {tokens} END"


def series_sql(title: str) -> str:
    """SQL for the product family of a scrubbed-title expression."""
    arms = " ".join(f"WHEN contains({title}, {_sql_text(k)}) THEN {_sql_text(v)}" for k, v in P.SERIES_RULES)
    return f"CASE {arms} ELSE '' END"


def country_sql(url: str, profile: SiteProfile = DEFAULT_PROFILE) -> str:
    arms = " ".join(f"WHEN contains({url}, {_sql_text(k)}) THEN {_sql_text(v)}" for k, v in profile.country_rules)
    return f"CASE {arms} ELSE 'Others' END"


def clean_tags_sql(tags: str) -> str:
    stripped = "replace(replace(replace(t, ' ', ''), chr(10), ''), chr(8), '')"
    return (f"list_filter(list_transform({tags}, lambda t: {stripped}), "
            f"lambda t: t IS NOT NULL AND t <> '')")


MALL_ONE_PER_KEY_SQL = (
    "SELECT * FROM catalog WHERE platform = 'Amazon' "
    "QUALIFY row_number() OVER (PARTITION BY platform, item_url ORDER BY _id DESC) = 1")

CATALOG_PRODUCTS_FOR_REVIEWS_SQL = """
SELECT platform, item_url, pid, title, series, brand, country, creatDate, tags, average_star,
       star1, star2, star3, star4, star5, review_count, pos_count, neg_count, review_url
FROM catalog
WHERE platform = 'Amazon' AND pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY review_count ASC NULLS LAST, item_url ASC) = 1
"""

CATALOG_SERIES_BACKFILL_SQL = f"""
WITH t AS (
  SELECT _id, platform, item_url, title AS old_title, series AS old_series,
         {title_sql('ori_title')} AS new_title
  FROM catalog),
s AS (SELECT *, {series_sql('new_title')} AS new_series FROM t)
SELECT _id, platform, item_url, new_title AS title, new_series AS series, old_title, old_series,
       (new_title IS DISTINCT FROM old_title) OR (new_series IS DISTINCT FROM old_series) AS changed
FROM s
"""

CATALOG_COUNTRY_BACKFILL_SQL = f"""
SELECT _id, item_url, {country_sql('item_url')} AS country, country AS old_country,
       ({country_sql('item_url')}) IS DISTINCT FROM country AS changed
FROM catalog WHERE platform = 'Amazon'
"""

CATALOG_TAG_CLEANUP_SQL = f"""
SELECT _id, {clean_tags_sql('tags')} AS tags,
       CAST(len(tags) - len({clean_tags_sql('tags')}) AS INTEGER) AS removed
FROM catalog WHERE tags IS NOT NULL
"""

CROSS_PLATFORM_PRODUCTS_SQL = """
SELECT pid, count(DISTINCT (platform, item_url)) AS n_urls,
       list_sort(list_distinct(list(platform))) AS platforms,
       list_sort(list_distinct(list(country))) AS countries,
       min(review_count) AS min_review_count, max(review_count) AS max_review_count
FROM catalog WHERE pid IS NOT NULL
GROUP BY pid HAVING count(DISTINCT (platform, item_url)) >= 2
"""

SERIES_RATING_SUMMARY_SQL = f"""
WITH r AS ({MALL_ONE_PER_KEY_SQL}),
s AS (SELECT {series_sql(title_sql('ori_title'))} AS series, coalesce(country, 'Others') AS country,
             review_count, average_star,
             coalesce(review_count > 0 AND average_star IS NOT NULL, false) AS rated
      FROM r)
SELECT series, country, count(*) AS products, count(*) FILTER (WHERE rated) AS rated,
       CAST(sum(review_count) FILTER (WHERE rated) AS BIGINT) AS ratings,
       sum(average_star * review_count) FILTER (WHERE rated)
         / sum(review_count) FILTER (WHERE rated) AS weighted_star
FROM s GROUP BY series, country
"""

TOP_PRODUCTS_BY_REVIEWS_SQL = f"""
WITH r AS ({MALL_ONE_PER_KEY_SQL}),
s AS (SELECT {series_sql(title_sql('ori_title'))} AS series, pid, item_url, review_count, average_star
      FROM r WHERE review_count IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY series
        ORDER BY review_count DESC, pid ASC NULLS LAST, item_url ASC) AS rank FROM s)
SELECT series, CAST(rank AS INTEGER) AS rank, pid, item_url, review_count, average_star
FROM k WHERE rank <= 10
"""

TAG_FREQUENCY_SQL = f"""
WITH r AS ({MALL_ONE_PER_KEY_SQL}),
t AS (SELECT row_number() OVER () AS rid, {clean_tags_sql('tags')} AS tags FROM r WHERE tags IS NOT NULL),
u AS (SELECT rid, unnest(tags) AS tag FROM t)
SELECT tag, count(DISTINCT rid) AS products, count(*) AS occurrences FROM u GROUP BY tag
"""

CATALOG_VALIDATION_SQL = """
WITH d AS (SELECT platform, item_url, true AS dup FROM catalog GROUP BY platform, item_url HAVING count(*) > 1),
c AS (
  SELECT c._id, c.platform, c.item_url,
    CASE
      WHEN c.platform = 'Amazon' AND (c.pid IS NULL OR c.pid = '') THEN 'no_pid'
      WHEN NOT (starts_with(c.item_url, 'http://') OR starts_with(c.item_url, 'https://')) THEN 'bad_url'
      WHEN c.average_star < 0 OR c.average_star > 5 THEN 'bad_average'
      WHEN c.star1 < 0 OR c.star1 > 1 OR c.star2 < 0 OR c.star2 > 1 OR c.star3 < 0 OR c.star3 > 1
        OR c.star4 < 0 OR c.star4 > 1 OR c.star5 < 0 OR c.star5 > 1
        OR (c.star1 + c.star2 + c.star3 + c.star4 + c.star5) NOT BETWEEN 0.95 AND 1.05 THEN 'bad_share'
      WHEN c.review_count < 0 OR c.pos_count < 0 OR c.neg_count < 0 THEN 'bad_count'
      WHEN d.dup THEN 'duplicate_key'
    END AS reason
  FROM catalog c LEFT JOIN d
    ON c.platform IS NOT DISTINCT FROM d.platform AND c.item_url IS NOT DISTINCT FROM d.item_url)
SELECT _id, platform, item_url, reason FROM c WHERE reason IS NOT NULL
"""

