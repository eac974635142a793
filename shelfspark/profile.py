"""Site profile: every constant that ties the engine to one online mall.

The URL templates, page selectors and business rules live here so that a
site change or a rule change is a parameter change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

PLATFORM = "Amazon"
"""Platform label the mall's rows carry in the product and review stores."""

REVIEWS_PER_PAGE = 10
"""Review-list page size the page plan assumes."""

MAX_REVIEW_COUNT = 10_000_000
"""No pages are planned for a list that displays more reviews."""

MAX_ATTEMPTS = 8
"""Tries at one page after which the refresh gives up on it."""

# Title scrub rules, applied in this order to the upper-cased title; each
# literal is replaced everywhere by its replacement ('' deletes it).
TITLE_RULES: tuple[tuple[str, str], ...] = (
    ("Í", "I"), ("GARMIN", ""), ("GPS", ""), ("CITY", ""), ("USB", ""),
    ("SLATE", ""), ("5日", ""), ("13日", ""), ("Ē", "E"), ("010", ""),
    ("02247", ""), ("40", ""), ("02256", ""), ("08", ""), ("02258", ""),
    ("2B", ""), ("02260", ""), ("10", ""), ("BLUE", ""), ("BLACK", ""),
    ("MUSIC", ""), ("VO2MAX", ""), ("S/M", ""), ("01789", ""), ("70", ""),
    ("PIPELINE", ""), ("CLOUDBREAK", ""), ("CERAMIC", ""), ("01702", ""),
    ("22", ""), ("3個", ""), ("14個", ""), ("CT 3センサー", ""), ("1901", ""),
    ("TRUSWING", ""), ("TRAN", ""), ("フォアアスリート745", ""), ("745用", ""),
    ("(R)", ""), ("MINNIE", ""), ("MOUSE", ""), ("MARVEL", ""), ("DISNEY", ""),
    ("STAR", ""), ("WARS", ""),
)

# Product family rules: the first text found in the scrubbed title wins.
SERIES_RULES: tuple[tuple[str, str], ...] = (
    ("SWIM", "others"),
    ("FENIX", "fenix Series"),
    ("VIVO", "vivo Series"),
    ("LEGACY", "vivo Series"),
    ("VENU", "vivo Series"),
    ("INSTINCT", "instinct Series"),
    ("GPS", "Handy GPS products"),
    ("MAP", "Handy GPS products"),
    ("APPROACH", "Approach Series"),
    ("FOREATHLETE", "ForeAthlete Series"),
    ("MARQ", "MARQ Series"),
    ("ETREX", "Handy GPS products"),
    ("VARIA", "Cycling Products"),
)

# Text removed from displayed ratings before reading the number.
RATING_PREFIXES = ("5つ星のうち", "星5つ中の")
REVIEW_STAR_PREFIX = "5つ星のうち"
RATING_COUNT_SUFFIX = "個の評価"
REVIEW_COUNT_LABEL = "グローバルレビュー"
# Variant strip clean-up, removed in this order.
VARIANT_REMOVALS = ("色", ":", " ", "Amazonで購入")
# Characters removed from highlight tags: space, newline, backspace.
TAG_REMOVED_CHARS = " \n\b"
MISSING_BRAND = "NONE"
MISSING_REVIEW_TITLE = "NO TITLE"
# Fallback dateline patterns when no Japanese 'Y年M月D日' date is present.
DATE_FALLBACK_PATTERNS = ("yyyy-M-d", "MMMM d, yyyy", "d MMMM yyyy")
LARGE_IMAGE_SUFFIX = "._SY1600.jpg"

# Fields the other platforms keep in the shared product store; the review
# refresh drops them (missing names are ignored).
FOREIGN_CATALOG_COLUMNS = (
    "_id", "man_10", "man_20", "man_30", "man_40", "man_50", "point",
    "woman_10", "woman_20", "woman_30", "woman_40", "woman_50", "thread_url",
    "thread_count", "ori_title", "crtdate", "crawled_date", "category_avg_size",
    "category_avg_operability", "category_avg_functionality",
    "category_avg_design", "category_avg_battery", "category_average_rating",
    "avg_size", "avg_operability", "avg_functionality", "avg_design",
    "avg_battery", "average_review_rating", "thread_last_update",
    "interested_ppl",
)


@dataclass(frozen=True)
class Selectors:
    """Where each value sits on a captured page.

    Paths are XPath-like child steps from the element with the given id;
    selectors are CSS compound selectors joined by descendant combinators.
    """

    search_root_id: str = "search"
    search_slot_path: tuple = (("div", 1), ("div", None), ("div", 1), ("div", None),
                               ("span", 3), ("div", 2), ("div", 2), ("div", None))
    search_title: str = "span.a-size-base-plus.a-color-base.a-text-normal"
    byline_id: str = "bylineInfo"
    brand: str = "div#bylineInfo_feature_div div.a-section.a-spacing-none a#bylineInfo"
    tags: str = "span.cr-lighthouse-term"
    medley_id: str = "reviewsMedley"
    average_path: tuple = (("div", None), ("div", 1), ("div", 2), ("div", 1), ("div", None),
                           ("div", 2), ("div", None), ("span", None), ("span", None))
    histogram_path: tuple = (("div", None), ("div", 1), ("span", 1), ("div", 1), ("div", None))
    histogram_cells: str = "td.a-text-right.a-nowrap span.a-size-base a.a-link-normal"
    count_id: str = "acrCustomerReviewText"
    count: str = "span#acrCustomerReviewText"
    header_root_id: str = "filter-info-section"
    header_path: tuple = (("div", 2), ("span", None))
    review_list_id: str = "cm_cr-review_list"
    review_block: str = "div.a-section.review.aok-relative"
    review_variant: str = "div.a-row.a-spacing-mini.review-data.review-format-strip"
    review_name: str = "span.a-profile-name"
    review_star: str = "i.review-rating span"
    review_title: str = "a.review-title-content span"
    review_date: str = "span.review-date"
    review_body: str = "div.review-data span.review-text-content span"
    review_images: str = "div.review-image-tile-section img"
    review_videos: str = "input.video-url"
    product_title_id: str = "productTitle"


@dataclass(frozen=True)
class SiteProfile:
    """URL templates and country rules of one mall."""

    base_url: str = "https://www.mall.example.co.jp"
    # Country of a product URL: the first text found wins, else 'Others'.
    country_rules: tuple = (("co.uk", "UK"), ("mall.example.com", "USA"), ("co.jp", "JP"))
    search_path: str = "/s?k={pid}"
    product_path: str = "/dp/{pid}"
    review_root_path: str = "/product-reviews/{pid}/"
    positive_list_path: str = ("/product-reviews/{pid}/ref=cm_cr_arp_d_viewpnt_lft?ie=UTF8"
                               "&reviewerType=all_reviews&filterByStar=positive&pageNumber={n}")
    negative_list_path: str = ("/product-reviews/{pid}/ref=cm_cr_arp_d_viewpnt_rgt?ie=UTF8"
                               "&reviewerType=all_reviews&filterByStar=critical&pageNumber={n}")
    permalink_path: str = "/gp/customer-reviews/{id}"
    selectors: Selectors = field(default_factory=Selectors)

    def url(self, template: str) -> str:
        return self.base_url + template

    def list_path(self, review_type: str) -> str:
        return self.positive_list_path if review_type == "positive" else self.negative_list_path


DEFAULT_PROFILE = SiteProfile()
