"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has a bit set where over half of the text's word shingles have
it set in their hash.  Documents whose fingerprints differ in a few bits are
linked, and linked documents form groups.

Links are found without comparing all pairs.  With up to three differing bits,
one half of the 64 bits differs in one bit at most.  Each half is therefore
indexed as it is, and once for every bit left out; two fingerprints that link
share one of these signatures, and equality finds them.  Signatures that
several fingerprints share are searched in blocks of bounded size, each of
which gives back only as many verified links as hold its members together, so
thousands of near copies never become millions of pairs.

Exact copies are one fingerprint from the start.  Null and empty texts have
fingerprint zero and are linked like any other.  A null ``doc_id`` never names
a group of which another member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import SPACED, as_bytes
from shelfspark.operators.graph import connected_components
from shelfspark.session import materialize, ship_package
from shelfspark.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 2_048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = text.translate(SPACED).split()
    if not words:
        return 0
    spaced = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[shingle_words - 1:] or ends[-1:])
    digests = b"".join([xxhash.xxh64_digest(spaced[a:b - 1], SEED) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def signatures(fps: DataFrame) -> DataFrame:
    """(fp, signature, side): both halves as they are, and without each of their bits.

    ``side`` is the bit left out: a pair that agrees in it also agrees in the
    whole half, so only signatures with both sides need a search.
    """
    half, left_out = F.floor(F.col("v") / 33), F.col("v") % 33
    value = F.when(half == 0, F.col("fp").bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned("fp", 32))
    kept = F.expr("value & ~shiftleft(1L, cast(v % 33 as int))")
    return (fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("v"))
            .select("fp", "v", value.alias("value"))
            .select("fp", (F.when(left_out == 32, F.col("value")).otherwise(kept)
                           + F.shiftleft(F.col("v").cast("long"), 32)).alias("signature"),
                    F.when(left_out == 32, F.col("fp"))
                    .otherwise(F.expr("shiftright(value, cast(v % 33 as int)) & 1")).alias("side")))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of up to ``max_bits`` bits that connect all the values which such links connect."""
    links, left = [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            links += [(int(at), int(other)) for other in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links between distinct fingerprints that keep every group connected."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find up to three differing bits")
    signed = signatures(fps)
    shared = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("a"),
                                             F.max("side").alias("b")).where("a != b")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # Spark takes the signatures for as few as the fingerprints they come from, and would send them all to every task.
    members = (signed.hint("merge").join(shared, "signature").select("signature", "fp", blocks.alias("blocks"))
               .select("signature", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    cells = members.groupBy("signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")) \
        .agg(F.collect_list("fp").alias("fps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for fps in batch.column(0)
                     for link in spanning_links(fps.values.to_numpy(zero_copy_only=False), max_bits)]
            src, dst = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return cells.select("fps").mapInArrow(run, "src long, dst long").distinct()


def _groups_with_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id, component_fp): the last two are the smallest (doc_id, fp) of the group, nulls last."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(materialize(fingerprint_links(distinct.select("fp"), max_bits), "fingerprint-links"))
    groups = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    names = groups.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "fp")).alias("least")) \
        .select("component", F.col("least.first").alias("component_id"), F.col("least.fp").alias("component_fp"))
    named = materialize(groups.join(names, "component").select("fp", "component_id", "component_fp"), "fingerprint-groups")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id", "component_fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every document; the component is the smallest doc_id of its group."""
    return _groups_with_first(docs, shingle_words, max_bits).drop("component_fp")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: one row of each group stays.

    It is the one with the smallest doc_id, fingerprint and text, nulls last.
    Where every row has a doc_id of its own, the ids alone tell the others
    apart, and no text is moved to find them.
    """
    groups = materialize(_groups_with_first(docs), "document-groups")
    if not groups.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").limit(1).count():
        others = materialize(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"") for t in texts], dtype="int64")

    first = groups.select(F.col("component_fp").alias("fp"), "component_id").distinct()
    rows = docs.select(F.struct("*").alias("doc")).withColumn("fp", prints(F.col("doc.text").cast("binary")))
    return (rows.join(first, "fp").where(F.col("doc.doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("fp").agg(F.min_by("doc", F.struct(F.col("doc.text").isNull(), "doc.text")).alias("doc"))
            .select("doc.*"))
