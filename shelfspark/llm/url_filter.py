"""Allow and block pages by their URL: a few host rules, then a long list of addresses.

Rules name a host and the start of a path and hold for all subdomains; the
longest fitting rule decides.  Pages that no rule fits are looked up in a list
of blocked canonical addresses.  The list may be huge: a blocked Bloom filter
lets only possible hits through to an exact join, which removes false hits.

A null URL, or one without ``://``, has an empty host and path, fits no rule
and is on no list, so it is allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bloom import build_bloom
from shelfspark.session import materialize, ship_package
from shelfspark.sources.tables import read_table

#: (verdict, host and path start)
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and default port, path without closing slash, query without tracking; null if none."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(ref|utm_[a-z]+)=[^&]*", ""), "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest rule that fits and its verdict; null if none fits."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def judge_urls(pages: DataFrame, blocked: DataFrame, rules=RULES) -> DataFrame:
    """(page, host, path, rule, verdict) for each row of ``pages``; ``page`` is a struct of its columns.

    ``blocked`` has the canonical addresses to block in its column ``address``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    blocked = materialize(blocked.select("address").where(F.col("address").isNotNull()).distinct(), "blocked-urls")
    bloom = spark.sparkContext.broadcast(build_bloom(blocked.select(F.xxhash64("address").alias("h")), "h"))

    @F.pandas_udf("boolean")
    def may_be_blocked(h: pd.Series) -> pd.Series:
        return pd.Series(bloom.value.may_hold(h.to_numpy("int64").view("uint64")))

    url = F.col("page.url")
    judged = pages.select(F.struct("*").alias("page")).select(
        "page", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("address"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("possible", F.col("found").isNull() & F.col("address").isNotNull()
                               & may_be_blocked(F.xxhash64("address")))
    listed = blocked.withColumn("listed", F.lit(True))
    hits = judged.where("possible").join(listed, "address", "left")
    rest = judged.where(~F.col("possible")).withColumn("listed", F.lit(False))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return hits.unionByName(rest).select("page", "host", "path", F.col("found.rule").alias("rule"),
                                         F.coalesce("found.verdict", by_list).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page; addresses that several pages claim are blocked as ambiguous."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    claimed = pages.groupBy(canonical_url(F.col("url")).alias("address"))\
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    return judge_urls(pages, claimed).select("page.page_id", "host", "path", "rule", "verdict")
