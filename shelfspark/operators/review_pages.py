"""Review-list work: count headers, page plan, first good attempt, kept pages.

The operators are keyed by capture ``(run_date, url, attempt)`` and by list
``(run_date, pid, review_type)``.  A best-selling product can own thousands
of list pages, so list-level facts (the first gap) are computed with
aggregations, which combine map-side, and joined back, instead of windows
that would put a whole list into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile

LIST_KEY = ["run_date", "pid", "review_type"]
CAPTURE_KEY = ["run_date", "url", "attempt"]


def list_totals(headers: DataFrame, compat: bool = False) -> DataFrame:
    """The displayed review count n of each list and run.

    Per (run_date, pid, review_type), the lowest attempt whose header text
    is present; n is NULL when the text holds no readable number.
    """
    present = headers.where(F.col("header_text").isNotNull())
    return (present.groupBy(*LIST_KEY)
            .agg(F.min_by("header_text", "attempt").alias("header_text"))
            .select(*LIST_KEY, N.parse_review_total(F.col("header_text"), compat=compat).alias("n")))


def plan_review_pages(totals: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                      page_size: int = P.REVIEWS_PER_PAGE, max_reviews: int = P.MAX_REVIEW_COUNT) -> DataFrame:
    """Expand each list's count n into pages 1..ceil(n/page_size); none for 0 or NULL.

    Nor are there any for more than ``max_reviews``, which no list can have,
    so that one spoilt page does not plan millions of others.

    The guard matters: ``sequence(1, 0)`` is ``[1, 0]`` in Spark.
    """
    last = ((F.col("n") + (page_size - 1)) / page_size).cast("int")
    pages = F.when(F.col("n").between(1, max_reviews), F.sequence(F.lit(1), last))
    return (totals.select(*LIST_KEY, "n", F.explode(pages).alias("page_no"))
            .withColumn("url", urls.list_url(F.col("pid"), F.col("review_type"), F.col("page_no"),
                                             profile)))


def first_good_attempts(pages: DataFrame, max_attempts: int = P.MAX_ATTEMPTS) -> DataFrame:
    """The first of at most ``max_attempts`` tries at each list page that shows the list.

    ``pages`` are read list pages (with ``reviews``) or page facts (with
    ``n_reviews``).  One row per (run_date, url) with the attempt and its
    number of review blocks.  Exact repeated captures collapse in the
    aggregation.
    """
    n_reviews = F.col("n_reviews") if "n_reviews" in pages.columns else F.size("reviews")
    good = pages.where(F.col("has_list") & (F.col("attempt") <= max_attempts))
    return (good.groupBy("run_date", "url", "pid", "review_type", "page_no")
            .agg(F.min_by(F.struct(F.col("attempt"), n_reviews.cast("int").alias("n_reviews")),
                          F.col("attempt")).alias("first"))
            .select("run_date", "url", "pid", "review_type", "page_no",
                    F.col("first.attempt").alias("attempt"), F.col("first.n_reviews").alias("n_reviews")))


def kept_pages(plan: DataFrame, good: DataFrame) -> DataFrame:
    """Pages of each planned list up to, not including, its first missing or empty page.

    Returns every planned page with ``attempt``, ``n_reviews``, ``ok`` and
    ``kept`` so that callers can both keep pages and reject the rest.
    """
    g = good.select("run_date", "url", "attempt", "n_reviews")
    # Spark takes the planned pages for as few as their lists, and would send them all to every task.
    marked = (plan.hint("merge").join(g, ["run_date", "url"], "left")
              .withColumn("ok", F.coalesce(F.col("n_reviews") >= 1, F.lit(False))))
    first_gap = (marked.where(~F.col("ok")).groupBy(*LIST_KEY)
                 .agg(F.min("page_no").alias("first_gap")))
    return (marked.join(first_gap, LIST_KEY, "left")
            .withColumn("kept", F.col("first_gap").isNull() | (F.col("page_no") < F.col("first_gap"))))


def review_rows(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """Raw review records of the kept captures, one row per review block.

    ``pages`` must hold one row per capture (see ``extract.review_pages``).
    """
    chosen = kept.where("kept").select("run_date", "url", "attempt")
    captured = pages.select("run_date", "url", "attempt", "pid", "review_type", "page_no", "reviews")
    return (captured.join(chosen, CAPTURE_KEY, "left_semi")
            .select("run_date", "url", "attempt", "pid", "review_type", "page_no",
                    F.inline("reviews")))


def side_by_side(reviews: Column) -> Column:
    """A page's review blocks as lists of names, stars, titles and so on, read side by side.

    There is one review per name.  Identifier and media stay with their block;
    a value that one block lacks moves the later ones up.
    """
    def values(field: str) -> Column:
        return F.filter(F.transform(reviews, lambda r: r[field]), lambda v: v.isNotNull())

    moving = ("star_text", "title_text", "date_text", "model_text", "comment_text")
    return F.transform(values("name_text"), lambda name, j: F.struct(
        (j + 1).alias("position"), F.get(reviews, j)["id"].alias("id"), name.alias("name_text"),
        *(F.get(values(f), j).alias(f) for f in moving),
        F.get(reviews, j)["images"].alias("images"), F.get(reviews, j)["videos"].alias("videos")))


def type_reviews(raw: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 compat: bool = False) -> DataFrame:
    """Typed review columns from raw review records, with ``bad_star``/``bad_date`` flags."""
    star = N.parse_rating(F.col("star_text"), prefixes=(P.REVIEW_STAR_PREFIX,))
    date = N.parse_review_date(F.col("date_text"), compat=compat)
    images = F.coalesce(F.col("images"), F.array().cast("array<string>"))
    return raw.select(
        "run_date", "pid", "review_type", "page_no", "position", "id",
        N.clean_comment(F.col("comment_text")).alias("comment"),
        F.col("name_text").alias("name"),
        star.alias("star"),
        F.coalesce(F.col("title_text"), F.lit(P.MISSING_REVIEW_TITLE)).alias("title"),
        date.alias("date"),
        N.clean_variant(F.col("model_text")).alias("model"),
        F.size(images).cast("int").alias("image_count"),
        N.upscale_images(images, compat=compat).alias("src"),
        F.coalesce(F.col("videos"), F.array().cast("array<string>")).alias("mp4"),
        urls.permalink(F.col("id"), profile).alias("reply_url"),
        F.lit(P.PLATFORM).alias("platform"),
        F.col("url"),
        F.col("star_text"), F.col("date_text"), F.col("title_text"),
    )
