"""Built-in column expressions that clean and type the values read off pages.

Every function maps Columns to a Column and stays inside Spark's JVM
expressions (whole-stage codegen); rule lists are parameters defaulting to
the site profile.  ``compat=True`` gives the readings of older stored
results, which lose data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark import profile as P


def _replace_all(col: Column, pairs) -> Column:
    for old, new in pairs:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def resolve_title(title_text: Column, fallback: Column) -> Column:
    """Page title or the fallback name, upper-cased, with 'Í' folded to 'I'."""
    return F.replace(F.upper(F.coalesce(title_text, fallback)), F.lit("Í"), F.lit("I"))


def scrub_title(ori_title: Column, rules=P.TITLE_RULES) -> Column:
    """Apply the literal title rules in order, each replacing every occurrence."""
    return _replace_all(ori_title, rules)


def tokenize_title(text: Column) -> Column:
    """Runs of ASCII letters and digits joined by single spaces."""
    return F.array_join(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0), " ")


def clean_title(ori_title: Column, rules=P.TITLE_RULES) -> Column:
    return tokenize_title(scrub_title(ori_title, rules))


def classify_series(title: Column, rules=P.SERIES_RULES) -> Column:
    """Label of the first series rule whose text occurs in the title, else ''."""
    expr = None
    for text, label in rules:
        cond = title.contains(text)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("")


def clean_tags(tags: Column, removed_chars: str = P.TAG_REMOVED_CHARS) -> Column:
    """Remove space, newline and backspace from each tag; drop null and empty tags."""
    stripped = F.transform(tags, lambda t: F.translate(t, removed_chars, ""))
    return F.filter(stripped, lambda t: t.isNotNull() & (t != ""))


def parse_rating(text: Column, prefixes=P.RATING_PREFIXES) -> Column:
    """'5つ星のうち4.3' or '星5つ中の4.3' as 4.3; unreadable text gives NULL."""
    return F.trim(_replace_all(text, [(p, "") for p in prefixes])).try_cast("double")


def parse_share(cell: Column) -> Column:
    """'57%' as 0.57; NULL when unreadable."""
    return (F.trim(F.replace(cell, F.lit("%"), F.lit(""))).try_cast("double") / F.lit(100.0))


def star_shares(cells: Column, compat: bool = False) -> dict[str, Column]:
    """star5..star1 from the histogram cells in page order.

    Shares are assigned only when there are exactly five readable cells,
    otherwise all five are NULL (a missing cell must not shift the others).
    ``compat`` assigns however many there are.
    """
    shares = F.transform(cells, parse_share)
    if compat:
        return {f"star{5 - i}": F.get(shares, F.lit(i)) for i in range(5)}
    ok = (F.size(cells) == 5) & F.forall(shares, lambda s: s.isNotNull())
    return {f"star{5 - i}": F.when(ok, F.get(shares, i)) for i in range(5)}


def parse_count(text: Column, suffix: str = P.RATING_COUNT_SUFFIX) -> Column:
    """'1,234個の評価' as 1234; NULL when unreadable."""
    return F.trim(_replace_all(text, [(suffix, ""), (",", "")])).try_cast("bigint")


def parse_review_total(header: Column, label: str = P.REVIEW_COUNT_LABEL,
                       compat: bool = False) -> Column:
    """Number of written reviews in a count header.

    '2,000 グローバル評価 | 1,234 グローバルレビュー' gives 1234.  With
    ``compat`` a fixed-width slice is used, which reads it as 234.
    """
    if compat:
        sliced = F.substring(header, -13, 12)
        cleaned = _replace_all(sliced, [(label[:-1], ""), (" ", ""), ("|", "")])
        return cleaned.try_cast("bigint")
    number = F.regexp_extract(header, "([0-9][0-9,]*)\\s*" + label, 1)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("bigint")


def clean_variant(text: Column, removals=P.VARIANT_REMOVALS) -> Column:
    """Variant strip text without '色', ':', spaces and the purchase badge."""
    return _replace_all(text, [(r, "") for r in removals])


def parse_review_date(text: Column, compat: bool = False) -> Column:
    """Review date from a dateline.

    A Japanese 'Y年M月D日' date is read whatever the reviewing country;
    otherwise the fallback patterns are tried.  Impossible dates give NULL.
    With ``compat`` only datelines from Japan, the USA and Canada are cleaned,
    as older results were.
    """
    fallbacks = [F.try_to_date(F.trim(text), p) for p in P.DATE_FALLBACK_PATTERNS]
    if compat:
        chain = [(" ", ""), ("年", "/"), ("月", "/"), ("日", ""), ("アメリカ合衆国", ""),
                 ("\n", ""), ("に", ""), ("日", ""), ("本", ""), ("カナダ", ""),
                 ("でレビュー", ""), ("済み", "")]
        cleaned = _replace_all(text, chain)
        return F.coalesce(F.try_to_date(cleaned, "yyyy/M/d"), *fallbacks)
    jp = F.regexp_extract(text, "([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日", 0)
    jp_date = F.when(jp != "", F.try_to_date(jp, "yyyy年M月d日"))
    return F.when(jp != "", jp_date).otherwise(F.coalesce(*fallbacks))


def clean_comment(text: Column) -> Column:
    """Replace each literal '<br>' with one space; no trimming (key column)."""
    return F.replace(text, F.lit("<br>"), F.lit(" "))


def upscale_images(urls: Column, compat: bool = False) -> Column:
    """Point image URLs at the large size.

    A trailing '._SY<digits>.jpg' becomes '._SY1600.jpg' and other URLs are
    left alone.  ``compat`` replaces the last six characters whatever they
    are, as in older results.
    """
    if compat:
        return F.transform(urls, lambda u: F.concat(
            F.left(u, F.greatest(F.length(u) - 6, F.lit(0))), F.lit("1600.jpg")))
    return F.transform(urls, lambda u: F.regexp_replace(u, "\\._SY[0-9]+\\.jpg$", P.LARGE_IMAGE_SUFFIX))


def nfkc(text: Column) -> Column:
    """Unicode NFKC form, computed in the JVM by the ICU library Spark ships."""
    return F.when(text.isNotNull(), F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)))


def normalized_title(text: Column) -> Column:
    """NFKC, upper-cased, white-space runs collapsed, trimmed; empty as NULL.

    Used to link listings of the same product across platforms.
    """
    norm = F.trim(F.regexp_replace(F.upper(nfkc(text)), "\\s+", " "))
    return F.when(norm != "", norm)
