"""Find passages of benchmark items in documents by winnowed fingerprints.

Of every six consecutive five-word hashes the smallest is kept, in documents
and items alike, so every shared run of ten words has a fingerprint in
common.  Fingerprints are joined by equality and each hit is extended word by
word; runs of ten words or more are contaminated.  An item of fewer than ten
words is compared as a whole, with hashes of its own length.

A Bloom filter of bounded size holds the items' fingerprints, so that
documents only give out the few that may occur there; the join removes false
ones.  Document texts never reach a shuffle.

Null and empty texts have no words: such documents are clean, such items hit
nothing.  Rows that share a ``doc_id`` (or have none) share their hits; items
that share an ``item_id`` count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bloom import build_bloom
from shelfspark.llm.words import PLAIN, WordRun, as_bytes, chunks
from shelfspark.session import materialize, ship_package
from shelfspark.sources.tables import read_table

#: Every shared run of this many words is found.
SPAN = 10
GRAM = 5

_SEED = pa.struct([("hash", pa.int64()), ("place", pa.int64()), ("before", pa.string()), ("words", pa.string()),
                   ("after", pa.string())])
_SEED_DDL = "array<struct<hash: long, place: long, before: string, words: string, after: string>>"


def winnow(h: np.ndarray, whole: np.ndarray, window: int) -> np.ndarray:
    """Marks the smallest hash of each ``window`` consecutive hashes, ties included.

    ``whole`` is false for hashes that run over the end of a text; windows
    with such a hash do not count.
    """
    n = len(h) - window + 1
    if n <= 0:
        return np.zeros(len(h), dtype=bool)
    least, valid = h[:n].copy(), whole[:n].copy()
    for i in range(1, window):
        np.minimum(least, h[i:i + n], out=least)
        valid &= whole[i:i + n]
    chosen = np.zeros(len(h), dtype=bool)
    for i in range(window):
        chosen[i:i + n] |= valid & (h[i:i + n] == least)
    return chosen


def seeds(run: WordRun, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints that find runs of ``length`` words."""
    gram = GRAM if length == SPAN else length
    h, whole = run.grams(gram)
    chosen = winnow(h, whole, SPAN - GRAM + 1) if length == SPAN else whole
    places = np.flatnonzero(chosen)
    return places, h[places] ^ np.uint64(length << 56)


def _with_context(run: WordRun, first: np.ndarray, i: int, h: int, length: int) -> dict:
    """One fingerprint with the words around it that a run of ``length`` words through it can reach."""
    gram, more = (GRAM, SPAN - GRAM) if length == SPAN else (length, 0)
    start, end = first[run.owner[i]], first[run.owner[i] + 1]
    cut = lambda a, b: b" ".join(run.buffer[run.start[a]:run.end[b - 1]].split()).decode("utf-8", "replace") if a < b else ""
    return {"hash": int(h), "place": int(i - start), "before": cut(max(start, i - more), i),
            "words": cut(i, i + gram), "after": cut(i + gram, min(end, i + gram + more))}


def text_seeds(texts: list[bytes], lengths: list[int] | None, may_match) -> Iterator[tuple[int, list[dict]]]:
    """(number of words, fingerprints that may match) of each text.

    Without ``lengths``, each text is an item: it is found by runs of ten
    words, or as a whole if it has fewer.
    """
    for a, b in chunks(texts):
        run = WordRun(texts[a:b], PLAIN)
        first = np.searchsorted(run.owner, np.arange(b - a + 1))
        count = np.diff(first)
        found: list[list[dict]] = [[] for _ in range(b - a)]
        for length in lengths if lengths is not None else range(1, SPAN + 1):
            places, h = seeds(run, length)
            if lengths is None:
                hit = np.minimum(count[run.owner[places]], SPAN) == length
            else:
                hit = may_match(h)
            for i, value in zip(places[hit], h[hit].view(np.int64)):
                found[run.owner[i]].append(_with_context(run, first, i, value, length))
        yield from zip(count.tolist(), found)


def _seed_table(rows: DataFrame, key: str, lengths=None, may_match=None) -> DataFrame:
    """(key, n_words, seeds) for each (key, text) row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(text_seeds(as_bytes(batch.column(1)), lengths, may_match))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.list_(_SEED))], names=[key, "n_words", "seeds"])

    rows = rows.select(key, "text")
    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, n_words long, seeds {_SEED_DDL}")


def _extend(hits: DataFrame) -> DataFrame:
    """(doc_id, item_id, first, end) of the runs of words around joined fingerprints that are long enough."""
    def equal(a, b) -> int:
        return sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(a, b)))

    def cut(text: str) -> list[str]:
        return text.split(" ") if text else []  # other spaces, such as U+00A0, are parts of words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, d, i in zip(*(c.to_pylist() for c in batch.columns)):
                if d["words"] != i["words"]:
                    continue
                left = equal(cut(d["before"])[::-1], cut(i["before"])[::-1])
                right = equal(cut(d["after"]), cut(i["after"]))
                gram = len(cut(d["words"]))
                if left + gram + right >= SPAN or i["whole"]:
                    rows.append((doc, item, d["place"] - left, d["place"] + gram + right))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [batch.schema.field(0).type, pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "item_id", "first", "end"])

    kind = hits.schema["doc_id"].dataType.simpleString()
    return hits.mapInArrow(run, f"doc_id {kind}, item_id string, first long, end long")


def _union_length(runs: Column) -> Column:
    """Words under at least one of the (first, end) runs, given in order."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(runs, start, lambda a, r: F.struct(
        F.greatest(a["end"], r["end"]).alias("end"),
        (a["n"] + F.greatest(r["end"] - F.greatest(a["end"], r["first"]), F.lit(0))).alias("n")), lambda a: a["n"])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for each document: words inside shared passages, and the item_ids they are of."""
    spark = docs.sparkSession
    ship_package(spark)
    marks = _seed_table(items.select(F.col("item_id").cast("string"), "text"), "item_id")
    marks = materialize(marks.select("item_id", F.least("n_words", F.lit(SPAN)).alias("length"), F.explode("seeds").alias("i"))
                        .select("item_id", "length", F.col("i.hash").alias("hash"),
                                F.struct("i.before", "i.words", "i.after", (F.col("length") < SPAN).alias("whole")).alias("i")),
                        "item-fingerprints")
    lengths = sorted(r[0] for r in marks.select("length").distinct().collect())  # 1 to 10
    bloom = spark.sparkContext.broadcast(build_bloom(marks, "hash"))
    found = materialize(_seed_table(docs, "doc_id", lengths, lambda h: bloom.value.may_hold(h)), "document-fingerprints")
    hits = found.select("doc_id", F.explode("seeds").alias("d")).join(marks, F.col("d.hash") == F.col("hash"))
    runs = _extend(hits.select("doc_id", "item_id", "d", "i")).groupBy(F.col("doc_id").alias("id")).agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("runs"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    return found.join(runs, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "n_words", F.coalesce(_union_length(F.col("runs")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in which benchmark items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def keep_clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no passage with any item."""
    dirty = materialize(find_contamination(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("dirty")).distinct(),
                        "contaminated-documents")
    return docs.join(dirty, docs["doc_id"].eqNullSafe(dirty["dirty"]), "left_anti")
