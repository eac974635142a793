"""Show how text filters interact, from a sparse document-term matrix.

Which documents a filter removes depends on the filters before it.  For every
order of the five filters and every step, the audit counts what is kept, what
is removed, what an earlier filter had removed already, and what only this
filter finds.

Word counts come from a document-term matrix of compressed sparse rows: the
lists of an Arrow batch, one after another, hold each document's distinct words
and how often they occur.  It is built in shards of bounded size.
A shard first numbers its own words; the shards' vocabularies are then cut into
buckets by hash, equal words get one number there, and each shard's columns are
renamed.  No task needs the whole dictionary.  A row's sum is the document's number of words, its
non-zero entries are the distinct ones.

A null text counts as an empty one and a null ``lang`` as an empty name.
Repeated rows count once each, and none of them is a copy of the other: a copy
has a smaller ``doc_id`` with the same text.  Documents without an id are
copies of any that have one.  Several labels of one document count as the
highest of them.  An empty table gives an empty report.
"""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, permutations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import as_bytes
from shelfspark.session import materialize, ship_package
from shelfspark.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = string.ascii_uppercase.encode()
#: A shard is closed when it has this many non-zero entries.
SHARD_ENTRIES = 2_000_000
#: A shard's vocabulary is kept in rows of so many words.
PIECE_WORDS = 100
#: Words of all shards that one task numbers, about.
BUCKET_WORDS = 100_000

_LATER_BYTES = bytes(range(0x80, 0xC0))


def _without(text: bytes, some: bytes) -> int:
    return len(text.translate(None, some))


#: What the filters ask of a text besides its words, taken while the text is at hand: name, type and function.
NOTES = (("chars", "int", pa.int32(), lambda t: _without(t, _LATER_BYTES)),
         ("capitals", "int", pa.int32(), lambda t: len(t) - _without(t, CAPITALS)),
         ("symbols", "int", pa.int32(), lambda t: len(t) - _without(t, SYMBOLS)),
         ("digest", "binary", pa.binary(), lambda t: hashlib.sha256(t).digest()))


def _sparse_rows(texts: list[bytes], numbers: defaultdict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entries of each row, columns, counts); words are numbered by ``numbers`` as they come."""
    words = [text.split() for text in texts]  # bytes are cut at ASCII white space only
    size = [len(w) for w in words]
    columns = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sum(size))
    row = np.repeat(np.arange(len(texts)), size)
    cells, counts = np.unique((row << 32) | columns, return_counts=True)
    return np.bincount(cells >> 32, minlength=len(texts)), cells & 0xFFFFFFFF, counts


def local_shards(docs: DataFrame) -> DataFrame:
    """(shard, doc, columns, counts, place, words): the rows of each shard's matrix, and of its vocabulary.

    A matrix row has a ``doc``, with all columns but ``text`` and the ``NOTES``
    on the text; its ``columns`` are places in the shard's vocabulary.  A
    vocabulary row has ``words``, of which ``place`` is the first one's place.
    """
    ship_package(docs.sparkSession)
    given = [c for c in docs.columns if c != "text"]
    names = given + [name for name, _, _, _ in NOTES]
    fields = [f"`{c}`: {docs.schema[c].dataType.simpleString()}" for c in given] + [f"{name}: {kind}" for name, kind, _, _ in NOTES]
    columns = ["shard", "doc", "columns", "counts", "place", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, numbers, kind = TaskContext.get().partitionId() << 32, 0, defaultdict(count().__next__), None

        def vocabulary() -> pa.RecordBatch:
            starts = np.arange(0, len(numbers), PIECE_WORDS)
            words = pa.ListArray.from_arrays(pa.array(np.append(starts, len(numbers)), pa.int32()), pa.array(list(numbers), pa.binary()))
            none = lambda kind: pa.nulls(len(starts), kind)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), shard)), none(kind), none(pa.list_(pa.int32())),
                                               none(pa.list_(pa.int32())), pa.array(starts, pa.int32()), words], names=columns)

        for batch in batches:
            for i in range(0, len(batch), 200):
                some = batch.slice(i, 200)
                texts = as_bytes(some.column(len(given)))
                entries, cells, counts = _sparse_rows(texts, numbers)
                notes = [pa.array([f(t) for t in texts], kind) for _, _, kind, f in NOTES]
                doc = pa.StructArray.from_arrays([*some.columns[:-1], *notes], names=names)
                kind, held = doc.type, held + len(cells)
                ends = pa.array(np.concatenate(([0], np.cumsum(entries))), pa.int32())
                rows = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (cells, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), shard)), doc, *rows, pa.nulls(len(doc), pa.int32()),
                                                  pa.nulls(len(doc), pa.list_(pa.binary()))], names=columns)
                if held >= SHARD_ENTRIES:
                    yield vocabulary()
                    shard, held, numbers = shard + 1, 0, defaultdict(count().__next__)
        if numbers:
            yield vocabulary()

    return docs.select(*(f"`{c}`" for c in given), "text").mapInArrow(
        run, f"shard long, doc struct<{', '.join(fields)}>, columns array<int>, counts array<int>, place int, words array<binary>")


def number_words(vocabularies: DataFrame) -> DataFrame:
    """(shard, places, numbers, start): a word's number is ``start`` more than that in ``numbers``, equal in all shards."""
    words = vocabularies.agg(F.sum(F.size("words"))).first()[0] or 0
    buckets = words // BUCKET_WORDS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, first, lists = batch.columns
            words, size = lists.flatten(), np.diff(lists.offsets)
            place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size - first.to_numpy(), size)
            shard = np.repeat(shard.to_numpy(), size)
            bucket = np.fromiter((crc32(w) % buckets for w in words.to_pylist()), np.int64, len(words))
            order = np.lexsort((bucket, shard))
            shard, bucket = shard[order], bucket[order]
            starts = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (pa.array(place[order], pa.int32()), words.take(pa.array(order)))]
            yield pa.RecordBatch.from_arrays([pa.array(shard[starts]), pa.array(bucket[starts]), *lists],
                                             names=["shard", "bucket", "places", "words"])

    def number(bucket: pa.Table) -> pa.Table:
        words = bucket["words"].combine_chunks()
        found = words.flatten().dictionary_encode()
        size = pa.array([len(found.dictionary)] * len(bucket), pa.int64())
        return bucket.drop_columns("words").append_column("numbers", pa.ListArray.from_arrays(words.offsets, found.indices)) \
            .append_column("size", size)

    # Written once, as the numbers depend on the order in which a bucket's rows arrive.
    numbers = materialize(vocabularies.select("shard", "place", "words").mapInArrow(
        deal, "shard long, bucket long, places array<int>, words array<binary>").groupBy("bucket").applyInArrow(
        number, "shard long, bucket long, places array<int>, numbers array<int>, size long"), "word-numbers")
    # One row for each bucket, few enough to be added up in one task.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbers.groupBy("bucket").agg(F.max("size").alias("size")) \
        .select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return numbers.join(starts, "bucket").select("shard", "places", "numbers", "start")


def document_term_matrix(docs: DataFrame) -> DataFrame:
    """(doc, columns, counts) for each document: its words' numbers in the whole corpus, and how often each occurs."""
    shards = materialize(local_shards(docs), "matrix-shards")

    def rename(rows: pa.Table, numbers: pa.Table) -> pa.Table:
        places, found = (numbers[c].combine_chunks() for c in ("places", "numbers"))
        names = np.zeros(len(places.flatten()), dtype=np.int64)
        names[places.flatten().to_numpy()] = found.flatten().to_numpy() + np.repeat(numbers["start"].to_numpy(), np.diff(places.offsets))
        columns = rows["columns"].combine_chunks()
        columns = pa.ListArray.from_arrays(columns.offsets, pa.array(names[columns.values.to_numpy()]))
        return pa.table({"doc": rows["doc"], "columns": columns, "counts": rows["counts"]})

    matrix = shards.where("words IS NULL").select("shard", "doc", "columns", "counts")
    return matrix.groupBy("shard").cogroup(number_words(shards.where("words IS NOT NULL")).groupBy("shard")).applyInArrow(
        rename, f"doc {shards.schema['doc'].dataType.simpleString()}, columns array<long>, counts array<int>")


def word_measures(matrix: DataFrame) -> DataFrame:
    """The matrix's ``doc`` with ``n_words`` and ``n_distinct``: row sums and non-zero entries."""
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    return matrix.select("doc", total.alias("n_words"), F.size("columns").cast("long").alias("n_distinct"))


def filter_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for each document: bit i of ``failed`` is set if it fails filter i."""
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    measured = materialize(word_measures(document_term_matrix(rows)).select(
        "doc.doc_id", "doc.part", "doc.digest", (F.col("n_words") < MIN_WORDS).alias("a"),
        (100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")).alias("b"),
        (100 * F.col("doc.capitals") > MAX_CAPITALS_PERCENT * F.col("doc.chars")).alias("c"),
        (F.col("doc.symbols") > 0).alias("d")), "filter-measures")
    # Each text's first document, joined by its own id: a much-copied text never meets in one task.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "same")
    found = measured.join(first, measured["doc_id"].eqNullSafe(first["first"]) & (measured["digest"] == first["same"]), "left")
    flags = ["a", "b", "c", "d", F.col("same").isNull()]
    failed = sum((F.col(f) if isinstance(f, str) else f).cast("int") * (1 << i) for i, f in enumerate(flags))
    return found.select("doc_id", "part", failed.alias("failed"))


def interactions(rows: pd.DataFrame) -> pd.DataFrame:
    """The report on one part, from its numbers of documents for each set of failed filters."""
    failed, n = rows["failed"].to_numpy(), rows["n"].to_numpy()
    filters = np.array([failed >> i & 1 for i in range(len(FILTERS))], dtype=bool)
    lone = filters.sum(axis=0) == 1
    out, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        left = np.ones(len(failed), dtype=bool)
        for step, name in enumerate(order, 1):
            fails = filters[FILTERS.index(name)]
            removed, redundant = fails & left, fails & ~left
            left = left & ~fails
            shapley[name] += int(n[removed].sum())
            out.append(("".join(order), step, n[left].sum(), n[removed].sum(), n[redundant].sum(), n[fails & lone].sum(),
                        rows["good"].to_numpy()[removed].sum(), rows["toxic"].to_numpy()[removed].sum()))
    report = pd.DataFrame(out, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    report["shapley"] = [shapley[order[step - 1]] for order, step in zip(report["filter_order"], report["step"])]
    report.insert(0, "part", rows["part"].iloc[0])
    return report


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step."""
    labels = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = filter_failures(docs)
    counts = (failures.join(labels, failures["doc_id"] == labels["labelled"], "left").groupBy("part", "failed")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                   F.count_if(F.col("toxic") == 1).alias("toxic")))
    return counts.groupBy("part").applyInPandas(
        interactions, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                      "good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five text filters interact in each language of the documents."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
