"""Quality rules for documents, judged per document and per host.

A document fails on its own when it is very short or repeats itself.  Failures
are then counted per host (the documents' ``source``), and each host's failure
rate is shrunk towards the rate of all hosts by a beta prior fitted to the
hosts themselves, so that a host with a handful of documents is not condemned
by one of them.  A host whose shrunk rate is above the limit loses all its
documents.  Everything is built-in Spark expressions.

Null texts have no words and fail.  Documents without a source have no host
and are judged by their text alone.  Documents are never grouped by id, so
repeated rows are judged alike and each stays a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import SPACED_WORD
from shelfspark.session import materialize
from shelfspark.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.6

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _covered_words(windows: Column) -> Column:
    """Words under at least one of the windows that start at these sorted positions."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        windows, start,
        lambda a, p: F.struct((p + WINDOW).alias("end"),
                              (a["n"] + p + WINDOW - F.greatest(a["end"], p)).alias("n")),
        lambda a: a["n"])


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often it is used.

    The optimizer copies plain columns into the expressions and filters that
    use them; it leaves the output of ``explode`` alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _repeated(ranked: Column) -> Column:
    """Places of the windows equal to a neighbour in (window, place) order, sorted."""
    def equals(e: Column, k: Column) -> Column:
        return F.coalesce(F.get(ranked, k)["w"] == e["w"], F.lit(False))

    found = F.filter(ranked, lambda e, k: equals(e, k - 1) | equals(e, k + 1))
    return F.sort_array(F.transform(found, lambda e: e["i"]))


def measure(docs: DataFrame) -> DataFrame:
    """One struct column ``doc`` with the given columns, the measures, and ``base_failed``."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    # Every run of five words, found by looking ahead from each word's start.
    window = rf"(?=([^ ]++(?: [^ ]++){{{WINDOW - 1}}}))[^ ]++ ?"
    out = _once(docs.select(F.struct("*").alias("doc")), "spaced", F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))
    gaps = F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit("")))
    out = _once(out, "n_words", F.when(F.col("spaced") == "", 0).otherwise(gaps + 1).cast("long"))
    out = _once(out, "lines", F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(SPACED_WORD))))
    out = _once(out, "windows", F.regexp_extract_all("spaced", F.lit(window), F.lit(1)))
    # Only texts with a repeated window pay for the sort that finds its places.
    out = _once(out, "ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    out = _once(out, "n_repeat_words", F.coalesce(_covered_words(_repeated(F.col("ranked"))), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return out.select(
        "doc", "n_words", (F.length("spaced") - F.greatest(F.col("n_words") - 1, F.lit(0))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"))


def host_verdicts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(host, host_docs, host_rate, host_rejected) for every non-null source.

    The prior's mean and strength follow from the mean and variance of the
    hosts' own rates (method of moments), less the variance that chance alone
    gives rates of so few documents.
    """
    hosts = materialize(
        measured.where(F.col("doc.source").isNotNull()).groupBy(F.col("doc.source").alias("host"))
        .agg(F.count(F.lit(1)).alias("host_docs"), F.count_if("base_failed").alias("failures")), "host-failures")
    rate = F.col("failures") / F.col("host_docs")
    total = hosts.agg(F.sum("failures").alias("f"), F.sum("host_docs").alias("n"), F.var_pop(rate).alias("v"),
                      F.avg(1 / F.col("host_docs")).alias("few")).first()
    mean = (total["f"] or 0) / max(total["n"] or 0, 1)
    chance = mean * (1 - mean)
    spread = max((total["v"] or 0.0) - chance * (total["few"] or 0.0), 1e-6)
    strength = max(chance / spread - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.select("host", "host_docs", shrunk.alias("host_rate"), (shrunk > max_failures).alias("host_rejected"))


def judge(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """``measured`` with each host's rate and the final verdict ``kept``."""
    joined = measured.join(hosts, F.col("doc.source") == F.col("host"), "left")
    return joined.select("doc", *_MEASURES, "base_failed", "host_rate",
                         (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    measured = measure(docs)
    measured = materialize(measured.withColumn("doc", F.struct("doc.doc_id", "doc.source")), "quality-measures")
    return judge(measured, host_verdicts(measured)).select("doc.doc_id", *_MEASURES, "base_failed", "kept", "host_rate")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    measured = materialize(measure(docs), "measured-documents")
    return judge(measured, host_verdicts(measured)).where("kept").select("doc.*")
