"""Column expressions that build and classify the mall's page URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.profile import DEFAULT_PROFILE, SiteProfile


def _quote(text: str) -> str:
    """Java-regex literal for ``text``."""
    return "\\Q" + text + "\\E"


def _template_regex(profile: SiteProfile, path: str) -> str:
    """Anchored Java regex for a URL template; ``{pid}`` and ``{n}`` become groups."""
    url = profile.url(path)
    pieces = re.split(r"(\{pid\}|\{n\}|\{id\})", url)
    out = ["^"]
    for piece in pieces:
        if piece == "{pid}":
            out.append("([^/?#]+)")
        elif piece == "{n}":
            out.append("([0-9]*)")
        elif piece == "{id}":
            out.append("(.*)")
        elif piece:
            out.append(_quote(piece))
    out.append("$")
    return "".join(out)


def search_regex(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    return "^" + _quote(profile.url(profile.search_path.replace("{pid}", ""))) + "(.*)$"


def product_regex(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    return "^" + _quote(profile.url(profile.product_path.replace("{pid}", ""))) + "(.*)$"


def list_regex(review_type: str, profile: SiteProfile = DEFAULT_PROFILE) -> str:
    return _template_regex(profile, profile.list_path(review_type))


def search_url(pid: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    head, tail = profile.url(profile.search_path).split("{pid}")
    return F.concat(F.lit(head), pid, F.lit(tail))


def product_url(pid: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    head, tail = profile.url(profile.product_path).split("{pid}")
    return F.concat(F.lit(head), pid, F.lit(tail))


def review_root_url(pid: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    head, tail = profile.url(profile.review_root_path).split("{pid}")
    return F.concat(F.lit(head), pid, F.lit(tail))


def list_url(pid: Column, review_type: Column, page_no: Column | None,
             profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Review-list URL; a null ``page_no`` gives the count-header page."""
    def build(kind: str) -> Column:
        template = profile.url(profile.list_path(kind))
        head, rest = template.split("{pid}")
        middle, tail = rest.split("{n}")
        n = F.lit("") if page_no is None else F.coalesce(page_no.cast("string"), F.lit(""))
        return F.concat(F.lit(head), pid, F.lit(middle), n, F.lit(tail))
    return F.when(review_type == "positive", build("positive")).when(
        review_type == "negative", build("negative"))


def permalink(review_id: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    head, tail = profile.url(profile.permalink_path).split("{id}")
    return F.concat(F.lit(head), review_id, F.lit(tail))


def page_kind(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """'search', 'product', 'header', 'list' or 'other' from a page URL."""
    list_page = url.rlike(list_regex("positive", profile)) | url.rlike(list_regex("negative", profile))
    return (F.when(url.startswith(profile.url(profile.search_path.replace("{pid}", ""))), "search")
            .when(url.startswith(profile.url(profile.product_path.replace("{pid}", ""))), "product")
            .when(list_page & url.endswith("pageNumber="), "header")
            .when(list_page, "list")
            .otherwise("other"))


def parse_list_url(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, Column]:
    """pid, review_type and page number (null for the header page) of a review-list URL."""
    pos, neg = list_regex("positive", profile), list_regex("negative", profile)
    is_pos, is_neg = url.rlike(pos), url.rlike(neg)
    pid = F.when(is_pos, F.regexp_extract(url, pos, 1)).when(is_neg, F.regexp_extract(url, neg, 1))
    n_text = F.when(is_pos, F.regexp_extract(url, pos, 2)).when(is_neg, F.regexp_extract(url, neg, 2))
    review_type = F.when(is_pos, F.lit("positive")).when(is_neg, F.lit("negative"))
    page_no = F.when(n_text != "", n_text.try_cast("int"))
    return {"pid": pid, "review_type": review_type, "page_no": page_no, "is_list_url": is_pos | is_neg}


def country_of(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """First country rule whose text occurs in the URL, else 'Others'."""
    expr = None
    for text, country in profile.country_rules:
        expr = (F.when(url.contains(text), country) if expr is None
                else expr.when(url.contains(text), country))
    return F.coalesce(expr.otherwise("Others"), F.lit("Others"))
