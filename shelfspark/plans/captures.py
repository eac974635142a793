"""Queries over one folder of captured pages: extraction, page plans, typed rows.

Each query takes ``(spark, root)`` where ``root`` is the folder holding the
tables, plus keyword parameters, and returns a DataFrame.  Queries built on
the kept review pages write the parsed list pages and list totals once to the
shared checkpoint folder (see ``session.materialize``); the rest stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark.operators import extract as X
from shelfspark.operators import products as PR
from shelfspark.operators import review_pages as RP
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize
from shelfspark.sources import tables


def extract_search_hits(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Result slot and its title from every captured search page."""
    pages = X.search_pages(tables.read_snapshots(spark, root), profile, once=True)
    return pages.select("url", "run_date", "attempt", "pid", "has_slot", "title_text")


def extract_products(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Byline, tags, mean rating, histogram cells and rating count of every product page."""
    pages = X.product_pages(tables.read_snapshots(spark, root), profile, once=True)
    return pages.select(
        "url", "run_date", "attempt", "pid", "has_byline", "has_average", "has_histogram",
        "has_count", "brand_text", "tag_texts", "average_text", "histogram_texts", "count_text")


def extract_polarity_headers(spark: SparkSession, root: str,
                             profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Review-count header text of every captured count-header page."""
    pages = X.header_pages(tables.read_snapshots(spark, root), profile, once=True)
    return pages.select("url", "run_date", "attempt", "pid", "review_type", "header_text")


def extract_reviews(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One raw record per review block of every captured review-list page."""
    pages = X.review_pages(tables.read_snapshots(spark, root), profile, once=True)
    return pages.select("url", "run_date", "attempt", "pid", "review_type", "page_no",
                        F.inline("reviews")).select(
        "url", "run_date", "attempt", "pid", "review_type", "page_no", "position", "id",
        "name_text", "star_text", "title_text", "date_text", "model_text", "comment_text",
        "images", "videos")


def first_good_attempt(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """First of at most eight tries at each list page and run that returned the list."""
    pages = X.review_pages(tables.read_snapshots(spark, root), profile)
    return RP.first_good_attempts(pages).select("run_date", "url", "pid", "review_type", "page_no",
                                                "attempt")


def _totals(snapshots: DataFrame, profile: SiteProfile, run_date=None) -> DataFrame:
    return RP.list_totals(X.header_pages(snapshots, profile, run_date))


def review_page_plan(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """List pages each run must read: pages 1..ceil(n/10) of every counted list."""
    snaps = tables.read_snapshots(spark, root)
    return RP.plan_review_pages(_totals(snaps, profile), profile).select(
        "run_date", "pid", "review_type", "n", "page_no", "url")


def review_page_state(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, run_date=None,
                      pids: DataFrame | None = None):
    """(read list pages, planned pages marked kept or not) for all runs or one.

    ``pids`` optionally restricts the lists to a set of product ids.
    """
    totals = materialize(_totals(snapshots, profile, run_date), "list-totals")
    plan = RP.plan_review_pages(totals, profile)
    if pids is not None:
        plan = plan.join(pids.select("pid").distinct(), "pid", "left_semi")
    # Read by the kept-page logic and by the review rows: parse once.
    pages = materialize(X.review_pages(snapshots, profile, run_date, once=True), "list-pages")
    good = RP.first_good_attempts(pages)
    return pages, RP.kept_pages(plan, good)


def kept_review_pages(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each list's pages up to its first missing or empty page."""
    _pages, marked = review_page_state(tables.read_snapshots(spark, root), profile)
    return (marked.where("kept")
            .select("run_date", "pid", "review_type", "page_no", "attempt", "n_reviews"))


def typed_review_rows(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, run_date=None,
                      pids: DataFrame | None = None):
    """(typed review rows with flags, planned pages marked kept) of kept pages."""
    pages, marked = review_page_state(snapshots, profile, run_date, pids)
    typed = RP.type_reviews(RP.review_rows(pages, marked), profile)
    return typed, marked


TYPED_REVIEW_COLUMNS = ("run_date", "pid", "review_type", "page_no", "position", "id", "comment",
                        "name", "star", "title", "date", "model", "image_count", "src", "mp4",
                        "reply_url", "platform")


def typed_reviews(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Typed review rows of every kept list page; unreadable star or date left out."""
    typed, _ = typed_review_rows(tables.read_snapshots(spark, root), profile)
    return (typed.where(F.col("star").isNotNull() & F.col("date").isNotNull())
            .select(*TYPED_REVIEW_COLUMNS))


def polarity_counts(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Displayed positive and critical counts of each product and run."""
    snaps = tables.read_snapshots(spark, root)
    return PR.polarity_counts(X.capture_keys(snaps, "product", profile), _totals(snaps, profile))


def product_records(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Typed, checked product values per product page and run."""
    return PR.product_records(X.product_pages(tables.read_snapshots(spark, root), profile), profile)


def product_titles(spark: SparkSession, root: str, run_date=None,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean title and family of each distinct listed product from one run's search pages."""
    snaps = tables.read_snapshots(spark, root)
    d = tables.resolve_run_date(snaps, run_date)
    listed = PR.dedup_first_listed(tables.read_product_list(spark, root))
    return PR.product_titles(listed, X.search_pages(snaps, profile, d), d, profile)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above on small tables.


def _first_good_attempt_sql(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    from shelfspark.functions import urls
    from shelfspark.functions.checks import element_sql as _element_sql

    pos, neg = urls.list_regex("positive", profile), urls.list_regex("negative", profile)
    return f"""
WITH s AS (
  SELECT run_date, url, attempt, html,
         CASE WHEN regexp_full_match(url, '{pos}') THEN 'positive'
              WHEN regexp_full_match(url, '{neg}') THEN 'negative' END AS review_type,
         CASE WHEN regexp_full_match(url, '{pos}') THEN regexp_extract(url, '{pos}', 1)
              ELSE regexp_extract(url, '{neg}', 1) END AS pid,
         TRY_CAST(CASE WHEN regexp_full_match(url, '{pos}') THEN regexp_extract(url, '{pos}', 2)
                       ELSE regexp_extract(url, '{neg}', 2) END AS INTEGER) AS page_no
  FROM snapshots)
SELECT run_date, url, pid, review_type, page_no, min(attempt) AS attempt
FROM s
WHERE review_type IS NOT NULL AND page_no >= 1 AND html IS NOT NULL AND attempt <= {P.MAX_ATTEMPTS}
  AND {_element_sql(profile.selectors.review_list_id)}
GROUP BY run_date, url, pid, review_type, page_no
"""


FIRST_GOOD_ATTEMPT_SQL = _first_good_attempt_sql()


def _review_pages_cte(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    """CTEs plan (the page plan) and kept (kept pages) over the snapshots view."""
    from shelfspark.functions import urls
    from shelfspark.functions.checks import element_sql as _element_sql

    pos, neg = urls.list_regex("positive", profile), urls.list_regex("negative", profile)
    base = profile.url("")
    head_pos, rest_pos = profile.positive_list_path.split("{pid}")
    head_neg, rest_neg = profile.negative_list_path.split("{pid}")
    mid_pos, tail_pos = rest_pos.split("{n}")
    mid_neg, tail_neg = rest_neg.split("{n}")
    header = ("<div id=\"filter-info-section\"[^>]*><div[^>]*>.*?</div><div[^>]*><span>([^<]*)")
    block = '<div[^<>]*class="a-section review aok-relative"[^<>]*>'
    return f"""
s AS (
  SELECT run_date, url, attempt, html,
         CASE WHEN regexp_full_match(url, '{pos}') THEN 'positive'
              WHEN regexp_full_match(url, '{neg}') THEN 'negative' END AS review_type,
         CASE WHEN regexp_full_match(url, '{pos}') THEN regexp_extract(url, '{pos}', 1)
              ELSE regexp_extract(url, '{neg}', 1) END AS pid,
         CASE WHEN regexp_full_match(url, '{pos}') THEN regexp_extract(url, '{pos}', 2)
              ELSE regexp_extract(url, '{neg}', 2) END AS n_text
  FROM snapshots WHERE html IS NOT NULL),
h AS (SELECT run_date, pid, review_type, attempt,
             trim(regexp_replace(regexp_extract(html, '{header}', 1), '\\s+', ' ', 'g')) AS t
      FROM s WHERE review_type IS NOT NULL AND n_text = '' AND regexp_matches(html, '{header}')),
c AS (SELECT run_date, pid, review_type, arg_min(t, attempt) AS t FROM h GROUP BY run_date, pid, review_type),
totals AS (SELECT run_date, pid, review_type,
                  TRY_CAST(replace(regexp_extract(t, '([0-9][0-9,]*)\\s*{P.REVIEW_COUNT_LABEL}', 1), ',', '') AS BIGINT) AS n
           FROM c),
plan AS (
  SELECT run_date, pid, review_type, n, CAST(g.page_no AS INTEGER) AS page_no,
         '{base}' || CASE review_type WHEN 'positive' THEN '{head_pos}' || pid || '{mid_pos}'
                                      ELSE '{head_neg}' || pid || '{mid_neg}' END || CAST(g.page_no AS VARCHAR) AS url
  FROM totals, LATERAL (SELECT unnest(generate_series(1, CAST((n + 9) // 10 AS BIGINT))) AS page_no) g
  WHERE n > 0),
good AS (
  SELECT run_date, url, arg_min(len(regexp_extract_all(html, '{block}')), attempt) AS n_reviews,
         min(attempt) AS attempt
  FROM s
  WHERE review_type IS NOT NULL AND TRY_CAST(n_text AS INTEGER) >= 1 AND attempt <= {P.MAX_ATTEMPTS}
    AND {_element_sql(profile.selectors.review_list_id)}
  GROUP BY run_date, url),
marked AS (
  SELECT p.*, g.attempt, CAST(g.n_reviews AS INTEGER) AS n_reviews, coalesce(g.n_reviews >= 1, false) AS ok
  FROM plan p LEFT JOIN good g ON p.run_date = g.run_date AND p.url = g.url),
gaps AS (SELECT run_date, pid, review_type, min(page_no) AS first_gap FROM marked WHERE NOT ok
         GROUP BY run_date, pid, review_type),
kept AS (
  SELECT m.* FROM marked m LEFT JOIN gaps f
    ON m.run_date = f.run_date AND m.pid = f.pid AND m.review_type = f.review_type
  WHERE f.first_gap IS NULL OR m.page_no < f.first_gap)"""


REVIEW_PAGE_PLAN_SQL = f"""
WITH {_review_pages_cte()}
SELECT run_date, pid, review_type, n, page_no, url FROM plan
"""

KEPT_REVIEW_PAGES_SQL = f"""
WITH {_review_pages_cte()}
SELECT run_date, pid, review_type, page_no, attempt, n_reviews FROM kept
"""

POLARITY_COUNTS_SQL = f"""
WITH {_review_pages_cte()},
pages AS (SELECT DISTINCT run_date, substr(url, {len(DEFAULT_PROFILE.url(DEFAULT_PROFILE.product_path.replace("{pid}", ""))) + 1}) AS pid
          FROM snapshots
          WHERE html IS NOT NULL AND starts_with(url, '{DEFAULT_PROFILE.url(DEFAULT_PROFILE.product_path.replace("{pid}", ""))}'))
SELECT p.run_date, p.pid,
       CASE WHEN tp.pid IS NULL THEN 0 ELSE tp.n END AS pos_count,
       CASE WHEN tn.pid IS NULL THEN 0 ELSE tn.n END AS neg_count
FROM pages p
LEFT JOIN totals tp ON tp.run_date = p.run_date AND tp.pid = p.pid AND tp.review_type = 'positive'
LEFT JOIN totals tn ON tn.run_date = p.run_date AND tn.pid = p.pid AND tn.review_type = 'negative'
"""


_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _decoded_sql(expr: str) -> str:
    for entity, char in _ENTITIES:
        expr = f"replace({expr}, '{entity}', '{char.replace(chr(39), chr(39) * 2)}')"
    return expr


def _rendered_sql(expr: str) -> str:
    """Rendered text of an HTML fragment: tags dropped, entities decoded, white space collapsed."""
    plain = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    return f"trim(regexp_replace({_decoded_sql(plain)}, '\\s+', ' ', 'g'))"


def _product_titles_sql(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    from shelfspark.plans.catalog import country_sql, series_sql, title_sql

    search = profile.url(profile.search_path.replace("{pid}", ""))
    product = profile.url(profile.product_path.replace("{pid}", ""))
    title_span = '<span class="a-size-base-plus a-color-base a-text-normal">(.*?)</span>'
    return f"""
WITH d AS (SELECT max(run_date) AS d FROM snapshots),
listed AS (SELECT Product, arg_min(Item, line_no) AS Item FROM product_list
           WHERE Product IS NOT NULL GROUP BY Product),
hits AS (SELECT substr(url, {len(search) + 1}) AS pid, arg_min(html, attempt) AS html
         FROM snapshots, d
         WHERE run_date = d.d AND starts_with(url, '{search}') AND status = 200 AND html IS NOT NULL
         GROUP BY url),
slots AS (SELECT pid, CASE WHEN regexp_matches(html, '(?s){title_span}')
                           THEN {_rendered_sql(f"regexp_extract(html, '(?s){title_span}', 1)")} END AS title_text
          FROM hits WHERE contains(html, 'class="s-result-item"')),
t AS (SELECT l.Product AS pid, '{product}' || l.Product AS item_url,
             replace(upper(coalesce(s.title_text, l.Item)), 'Í', 'I') AS ori_title
      FROM listed l JOIN slots s ON l.Product = s.pid)
SELECT pid, item_url, ori_title, {title_sql('ori_title')} AS title,
       {series_sql(title_sql('ori_title'))} AS series, {country_sql('item_url', profile)} AS country
FROM t
"""


PRODUCT_TITLES_SQL = _product_titles_sql()


def _product_records_sql(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    from shelfspark.functions.checks import element_sql
    from shelfspark.plans.catalog import clean_tags_sql, country_sql

    product = profile.url(profile.product_path.replace("{pid}", ""))
    average = '(?s)<span data-hook="rating-out-of-text"><span[^>]*>(.*?)</span>'
    histogram_gate = '<div id="reviewsMedley"><div><div><span><div><div'
    cell = ('(?s)<td class="a-text-right a-nowrap"><span class="a-size-base">'
            '<a class="a-link-normal"[^>]*>(.*?)</a>')
    brand = '(?s)<a id="bylineInfo"[^>]*>(.*?)</a>'
    count = '(?s)<span id="acrCustomerReviewText"[^>]*>(.*?)</span>'
    tag = '(?s)<span class="cr-lighthouse-term">(.*?)</span>'
    prefixes = "".join(f"replace(" for _ in P.RATING_PREFIXES)
    strip_prefixes = prefixes + "average_text" + "".join(f", '{p}', '')" for p in P.RATING_PREFIXES)
    return f"""
WITH pages AS (
  SELECT run_date, substr(url, {len(product) + 1}) AS pid, url, arg_min(html, attempt) AS html
  FROM snapshots
  WHERE starts_with(url, '{product}') AND status = 200 AND html IS NOT NULL
  GROUP BY run_date, url),
raw AS (
  SELECT run_date, pid, url,
         {element_sql('bylineInfo')} AS has_byline,
         regexp_matches(html, '{average}') AS has_average,
         contains(html, '{histogram_gate}') AS has_histogram,
         {element_sql('acrCustomerReviewText')} AS has_count,
         CASE WHEN regexp_matches(html, '{brand}') THEN {_rendered_sql(f"regexp_extract(html, '{brand}', 1)")} END AS brand_text,
         CASE WHEN regexp_matches(html, '{average}') THEN {_rendered_sql(f"regexp_extract(html, '{average}', 1)")} END AS average_text,
         CASE WHEN regexp_matches(html, '{count}') THEN {_rendered_sql(f"regexp_extract(html, '{count}', 1)")} END AS count_text,
         list_transform(regexp_extract_all(html, '{tag}', 1), lambda t: {_rendered_sql('t')}) AS tag_texts,
         list_transform(regexp_extract_all(html, '{cell}', 1), lambda t: {_rendered_sql('t')}) AS cells
  FROM pages),
typed AS (
  SELECT *, TRY_CAST(trim({strip_prefixes}) AS DOUBLE) AS average_star,
         CASE WHEN regexp_full_match(trim(replace(replace(count_text, '{P.RATING_COUNT_SUFFIX}', ''), ',', '')), '[0-9]+')
              THEN CAST(trim(replace(replace(count_text, '{P.RATING_COUNT_SUFFIX}', ''), ',', '')) AS BIGINT) END
           AS review_count,
         list_transform(cells, lambda c: TRY_CAST(trim(replace(c, '%', '')) AS DOUBLE) / 100.0) AS shares
  FROM raw),
checked AS (
  SELECT *, CASE WHEN NOT has_byline THEN 'no_byline' WHEN NOT has_average THEN 'no_average'
                 WHEN NOT has_histogram THEN 'no_histogram' WHEN NOT has_count THEN 'no_count'
                 WHEN average_star IS NULL THEN 'bad_average' WHEN review_count IS NULL THEN 'bad_count' END
           AS reject_reason,
         len(shares) = 5 AND len(list_filter(shares, lambda x: x IS NOT NULL)) = 5 AS five
  FROM typed)
SELECT run_date, pid, url, reject_reason IS NULL AS kept, reject_reason,
       coalesce(brand_text, '{P.MISSING_BRAND}') AS brand, {country_sql('url', profile)} AS country,
       {clean_tags_sql('tag_texts')} AS tags, average_star,
       CASE WHEN five THEN shares[5] END AS star1, CASE WHEN five THEN shares[4] END AS star2,
       CASE WHEN five THEN shares[3] END AS star3, CASE WHEN five THEN shares[2] END AS star4,
       CASE WHEN five THEN shares[1] END AS star5, review_count
FROM checked
"""


PRODUCT_RECORDS_SQL = _product_records_sql()


def _raw_text_sql(expr: str) -> str:
    """Text of an HTML fragment with tags dropped and entities decoded; white space kept."""
    return _decoded_sql(f"regexp_replace({expr}, '<[^>]*>', '', 'g')")


def _typed_reviews_body(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    """CTEs ending in ``typed``: every review block of every kept page, typed."""
    block_class = 'class="a-section review aok-relative"'
    fields = {
        "name_text": '(?s)<span class="a-profile-name">(.*?)</span>',
        "star_text": '(?s)<i [^>]*review-rating[^>]*><span[^>]*>(.*?)</span>',
        "title_text": '(?s)<a [^>]*review-title-content[^>]*><span>(.*?)</span>',
        "date_text": '(?s)<span [^>]*review-date[^>]*>(.*?)</span>',
        "model_text": '(?s)<div class="[^"]*review-format-strip[^"]*">(.*?)</div>',
        "comment_text": '(?s)<span [^>]*review-text-content[^>]*><span>(.*?)</span></span>',
    }
    extracted = ",\n         ".join(
        f"CASE WHEN regexp_matches(chunk, '{pat}') THEN {_raw_text_sql(f'regexp_extract(chunk, {chr(39)}{pat}{chr(39)}, 1)')} END AS {name}"
        for name, pat in fields.items())
    tiles = '(?s)<div class="review-image-tile-section">(.*?)</div>'
    variant = "model_text"
    for old in P.VARIANT_REMOVALS:
        variant = f"replace({variant}, '{old}', '')"
    jp = "regexp_extract(date_text, '([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日', 0)"
    fallback = ", ".join(f"try_strptime(trim(date_text), '{f}')" for f in ("%Y-%m-%d", "%B %d, %Y", "%d %B %Y"))
    permalink = profile.url(profile.permalink_path.split("{id}")[0])
    return f"""{_review_pages_cte(profile)},
pages AS (
  SELECT k.run_date, k.pid, k.review_type, k.page_no, arg_min(s.html, s.attempt) AS html
  FROM kept k JOIN s ON s.run_date = k.run_date AND s.url = k.url AND s.attempt = k.attempt
  GROUP BY k.run_date, k.pid, k.review_type, k.page_no),
chunks AS (
  SELECT run_date, pid, review_type, page_no,
         unnest(list_transform(
           list_filter(string_split(html, '<div id="'), lambda c: regexp_matches(c, '^[^<>]*{block_class}[^<>]*>')),
           lambda c, i: {{'position': i, 'chunk': c}})) AS b
  FROM pages),
blocks AS (
  SELECT run_date, pid, review_type, page_no, CAST(b.position AS INTEGER) AS position,
         regexp_extract(b.chunk, '^([^"]*)"', 1) AS id, b.chunk AS chunk FROM chunks),
raw AS (
  SELECT run_date, pid, review_type, page_no, position, id,
         {extracted},
         regexp_extract_all(coalesce(regexp_extract(chunk, '{tiles}', 1), ''), '<img [^>]*src="([^"]*)"', 1) AS images,
         regexp_extract_all(chunk, '<input [^>]*class="video-url"[^>]*value="([^"]*)"', 1) AS videos
  FROM blocks),
typed AS (
  SELECT run_date, pid, review_type, page_no, position, id,
         replace(comment_text, '<br>', ' ') AS comment, name_text AS name,
         TRY_CAST(trim(replace(star_text, '{P.REVIEW_STAR_PREFIX}', '')) AS DOUBLE) AS star,
         coalesce(title_text, '{P.MISSING_REVIEW_TITLE}') AS title,
         CAST(CASE WHEN {jp} <> '' THEN try_strptime({jp}, '%Y年%m月%d日')
                   ELSE coalesce({fallback}) END AS DATE) AS date,
         {variant} AS model,
         CAST(len(images) AS INTEGER) AS image_count,
         list_transform(images, lambda u: regexp_replace(u, '\\._SY[0-9]+\\.jpg$', '{P.LARGE_IMAGE_SUFFIX}')) AS src,
         videos AS mp4,
         '{permalink}' || id AS reply_url,
         '{P.PLATFORM}' AS platform
  FROM raw)"""


TYPED_REVIEWS_SQL = f"""
WITH {_typed_reviews_body()}
SELECT * FROM typed WHERE star IS NOT NULL AND date IS NOT NULL
"""
