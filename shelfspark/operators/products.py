"""Product-side operators: listed products, titles, typed product records, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile

GATES = (("has_byline", "no_byline"), ("has_average", "no_average"),
         ("has_histogram", "no_histogram"), ("has_count", "no_count"))


def dedup_first_listed(product_list: DataFrame) -> DataFrame:
    """One row per Product (exact text): the lowest line_no.

    An aggregation with ``min_by`` rather than ``dropDuplicates``, which would
    keep an arbitrary row; it combines map-side, so a product listed
    thousands of times does not gather in one task.  Lines without a
    Product are kept one by one (they equal no other line).
    """
    named = (product_list.where(F.col("Product").isNotNull())
             .groupBy("Product")
             .agg(F.min("line_no").alias("line_no"),
                  F.min_by("Item", "line_no").alias("Item")))
    unnamed = product_list.where(F.col("Product").isNull()).select("Product", "line_no", "Item")
    return named.unionByName(unnamed)


def titled_lines(product_list: DataFrame, hits: DataFrame) -> DataFrame:
    """The listed lines that have a title: their own, or that of the search result."""
    untitled = hits.where(F.col("has_slot") & F.col("title_text").isNull()).select(F.col("pid").alias("Product"))
    unnamed = product_list.where(F.col("Item").isNull()).join(untitled, "Product", "left_anti")
    return product_list.where(F.col("Item").isNotNull()).unionByName(unnamed.select(*product_list.columns))


def lowest_ok_capture(pages: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the captured page of the lowest attempt with status 200."""
    ok = pages.where(F.col("status") == 200)
    cols = [c for c in ok.columns if c not in key]
    return (ok.groupBy(*key)
            .agg(F.min_by(F.struct(*cols), F.col("attempt")).alias("c"))
            .select(*key, "c.*"))


def title_columns(ori_title_col: F.Column, rules=P.TITLE_RULES, series_rules=P.SERIES_RULES) -> dict:
    """Scrubbed title and series computed from an ori_title column."""
    title = N.clean_title(ori_title_col, rules)
    return {"title": F.when(ori_title_col.isNotNull(), title),
            "series": F.coalesce(N.classify_series(title, series_rules), F.lit(""))}


def search_hits(search: DataFrame, run_date) -> DataFrame:
    """Per pid, the search capture of one run with the lowest attempt having status 200."""
    pages = search.where(F.col("run_date") == F.lit(run_date))
    return lowest_ok_capture(pages.select("pid", "run_date", "attempt", "status", "has_slot", "title_text"),
                             ["pid", "run_date"])


def titles_from_hits(listed: DataFrame, hits: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean title, family and country of each listed product whose search result has a slot."""
    joined = (listed.join(hits, listed["Product"] == hits["pid"], "inner")
              .where(F.col("has_slot")))
    ori = N.resolve_title(F.col("title_text"), F.col("Item"))
    item_url = urls.product_url(F.col("Product"), profile)
    out = joined.select(F.col("Product").alias("pid"), item_url.alias("item_url"),
                        ori.alias("ori_title"))
    cols = title_columns(F.col("ori_title"))
    return out.select("pid", "item_url", "ori_title", cols["title"].alias("title"),
                      cols["series"].alias("series"),
                      urls.country_of(F.col("item_url"), profile).alias("country"))


def product_titles(listed: DataFrame, search: DataFrame, run_date,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean title and family of each listed product from one run's search pages.

    ``listed`` is the deduplicated product list, ``search`` the read search
    pages.  A product without an OK search capture, or whose result has no
    slot, gives no row.
    """
    return titles_from_hits(listed, search_hits(search, run_date), profile)


def product_records(products: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, compat: bool = False) -> DataFrame:
    """Typed and checked product values per (run_date, pid).

    The capture used is the lowest attempt with status 200.  ``kept`` needs all
    four gate elements and a readable mean rating and rating count;
    ``reject_reason`` names the first failure.  ``compat`` assigns star shares
    by position and rejects a product with an unreadable one.
    """
    cap = lowest_ok_capture(products.drop("fetched_at"), ["run_date", "pid"])
    average = N.parse_rating(F.col("average_text"))
    count = N.parse_count(F.col("count_text"))
    reason = None
    for flag, name in GATES:
        reason = F.when(~F.col(flag), name) if reason is None else reason.when(~F.col(flag), name)
    reason = reason.when(average.isNull(), "bad_average").when(count.isNull(), "bad_count")
    cells = F.coalesce(F.col("histogram_texts"), F.array().cast("array<string>"))
    if compat:
        reason = reason.when(F.exists(cells, lambda c: N.parse_share(c).isNull()), "bad_histogram")
    shares = N.star_shares(cells, compat)
    return cap.select(
        "run_date", "pid", "url",
        reason.isNull().alias("kept"),
        reason.alias("reject_reason"),
        F.coalesce(F.col("brand_text"), F.lit(P.MISSING_BRAND)).alias("brand"),
        urls.country_of(F.col("url"), profile).alias("country"),
        N.clean_tags(F.coalesce(F.col("tag_texts"), F.array().cast("array<string>"))).alias("tags"),
        average.alias("average_star"),
        *[shares[f"star{k}"].alias(f"star{k}") for k in range(1, 6)],
        count.alias("review_count"),
    )


def reject_uncounted(records: DataFrame, counts: DataFrame) -> DataFrame:
    """``records`` with products rejected whose count header holds no readable number."""
    unread = counts.where(F.col("pos_count").isNull() | F.col("neg_count").isNull()).select(
        "run_date", "pid", F.lit("bad_review_total").alias("unread"))
    reason = F.coalesce("reject_reason", "unread")
    return (records.join(unread, ["run_date", "pid"], "left")
            .withColumns({"kept": reason.isNull(), "reject_reason": reason}).drop("unread"))


def polarity_counts(products: DataFrame, totals_all: DataFrame) -> DataFrame:
    """Positive and critical review counts of each product page's (run_date, pid).

    ``products`` holds (run_date, pid) of captured product pages (no parse
    needed).  0 when the header page was not captured or shows no header;
    NULL when the header holds no readable number.  ``totals_all`` is
    ``list_totals``.
    """
    pages = products.select("run_date", "pid").distinct()
    pivot = (totals_all.groupBy("run_date", "pid")
             .agg(F.max(F.when(F.col("review_type") == "positive", F.struct("n"))).alias("p"),
                  F.max(F.when(F.col("review_type") == "negative", F.struct("n"))).alias("q")))
    joined = pages.join(pivot, ["run_date", "pid"], "left")
    return joined.select(
        "run_date", "pid",
        F.when(F.col("p").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("p.n")).alias("pos_count"),
        F.when(F.col("q").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("q.n")).alias("neg_count"))
