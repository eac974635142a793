"""Mix the sources of a corpus to target weights that change during training.

Every source has a weight schedule, linear between a few points of training
progress.  Its integral is the source's share of all words; a source too small
for its share is repeated, ``max_repeats`` times at most, and what it cannot
give is shared among the others by weight.  The integral up to a point,
scaled to the source's target, is its cumulative demand there; inverting it
gives each document the progress at which it is due.  Documents are then
range-sorted by that position.

Within a source, documents come in a repeatable shuffled order.  Running sums
over a source of n documents are taken in two steps, within about sqrt(n)
slices and over the slices' totals, so that a source of any size spreads over
many tasks.

Documents are identified by ``doc_id``; repeated rows keep their own places.
Null texts and texts without words have size 0 and are never taken.  A null
source is a source of its own, the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import SPACED_WORD, count_words
from shelfspark.session import materialize
from shelfspark.sources.tables import read_table

MAX_REPEATS = 3
#: Weight of the first, second, third source and so on, repeating: points of (progress, weight).
SCHEDULES = (
    ((0.0, 1.5), (1.0, 0.5)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 2.5), (0.5, 2.75), (1.0, 4.0)),
)


def integral(schedule) -> float:
    """Area under a schedule over the whole training."""
    return sum((b - a) * (v + w) / 2 for (a, v), (b, w) in zip(schedule, schedule[1:]))


def due_progress(schedule) -> Callable[[Column], Column]:
    """Turns a share (0 to 1) of a source's whole demand into the progress at which it is met."""
    return lambda share: _inverted(share, schedule)


def _inverted(share: Column, schedule) -> Column:
    total, before, out = integral(schedule), 0.0, F.lit(schedule[-1][0])
    pieces = []
    for (a, v), (b, w) in zip(schedule, schedule[1:]):
        area, slope = (b - a) * (v + w) / 2, (w - v) / (b - a)
        need = F.greatest(share * total - before, F.lit(0.0))
        # Area v*x + slope*x^2/2 up to a + x, solved for x in the form that is stable for small slopes.
        x = 2 * need / (v + F.sqrt(F.greatest(v * v + 2 * slope * need, F.lit(0.0))))
        before += area
        pieces.append((before / total, F.least(a + x, F.lit(b))))
    for upto, progress in reversed(pieces):
        out = F.when(share <= upto, progress).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, docs, schedule, target) for each source of (source, size) rows.

    Sources are numbered in code-point order by a distributed sort.  The
    shares are settled in rounds of one small aggregate each: sources above
    their limit are held to it, and the rest is shared anew.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    ranked = totals.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda r: (*r[0], r[1]))
    schema = "source string, source_size long, docs long, number long"
    totals = materialize(sizes.sparkSession.createDataFrame(ranked, schema), "source-sizes")
    totals = totals.withColumn("schedule", (F.col("number") % len(schedules)).cast("int"))
    weight = F.element_at(F.array(*(F.lit(float(integral(s))) for s in schedules)), F.col("schedule") + 1)
    limit = F.col("source_size") * float(max_repeats)
    rate, held = 0.0, -1
    while True:
        above = weight * rate > limit
        row = totals.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("held"),
                         F.sum(F.when(above, limit).otherwise(0.0)).alias("given"),
                         F.sum(F.when(above, 0.0).otherwise(weight)).alias("weight")).first()
        if row["held"] == held or not row["weight"]:
            break
        held, rate = row["held"], (row["all"] - row["given"]) / row["weight"]
    return totals.select("source", "source_size", "docs", "schedule", F.least(weight * rate, limit).alias("target"))


def mix_sources(docs: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of each document the mix takes and when.

    Gives doc_id, size, source_size, target, taken (words, repeats counted),
    source and positions: the progress (0 to 1) of each time the document is
    due.  A source's taken words add up to its target, rounded: one document
    of each source may be taken in part the last time.
    """
    sizes = materialize(docs.select("doc_id", F.col("source").cast("string"), count_words(F.col("text")).alias("size"))
                        .withColumn("key", F.xxhash64("doc_id", F.lit("mix"))), "document-sizes")
    targets = source_targets(sizes, schedules, max_repeats)
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    sized = sizes.alias("d").join(targets.alias("t"), same).select(
        "d.*", "source_size", "target", "schedule",
        # The unsigned key as a number from 0 to 1, times the number of slices.
        F.floor(F.shiftrightunsigned("key", 11) / 2.0 ** 53 * F.ceil(F.sqrt("docs"))).alias("slice"))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    slices = slices.select("source", "slice", earlier.alias("before"))
    within = Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 11), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d").join(
        slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
    start = F.col("ahead") + F.col("before")
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    last = F.greatest(F.least(words - passes * F.col("source_size") - start, F.col("size")), F.lit(0))
    placed = placed.select("doc_id", "d.source", "size", "source_size", "target", "schedule", start.alias("start"),
                           passes.alias("passes"), last.cast("long").alias("last"))
    times = F.when(F.col("size") > 0, F.col("passes") + F.when(F.col("last") > 0, 1).otherwise(0)).otherwise(0)
    share = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)),
                        lambda i: F.try_divide(i * F.col("source_size") + F.col("start"), F.col("target")))
    placed = placed.withColumn("shares", F.slice(share, F.lit(1), times.cast("int")))
    due = F.lit(None).cast("array<double>")
    for i, schedule in enumerate(schedules):
        due = F.when(F.col("schedule") == i, F.transform("shares", due_progress(schedule))).otherwise(due)
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("passes") * F.col("size") + F.col("last")).alias("taken"), "source", due.alias("positions"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents, in the order in which they are first due; those never due come last."""
    return mix_sources(read_table(spark, root, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def training_sequence(docs: DataFrame) -> DataFrame:
    """One row for each time a document is due, range-sorted by position.

    Gives the documents' columns, ``epoch`` (0 for the first time) and
    ``position`` (0 to 1), which replace columns of these names.  Rows that
    share a ``doc_id``, or have none, stand together at the first position of
    any of them; texts without a word are never due.
    """
    due = mix_sources(docs).select(F.col("doc_id").alias("id"), F.posexplode("positions").alias("epoch", "position")) \
        .groupBy("id", "epoch").agg(F.min("position").alias("position"))
    given = docs.where(F.col("text").rlike(SPACED_WORD)).select(F.struct("*").alias("doc"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("epoch", "position")]
    return given.join(due, F.col("doc.doc_id").eqNullSafe(F.col("id"))).select(*kept, "epoch", "position").orderBy("position", "doc_id")
