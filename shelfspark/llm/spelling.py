"""Group the spelling variants of a corpus's words by a trie of letter-group counts.

A word is arranged by how many of its letters fall in each of ``GROUPS``
groups, one group for each level of the trie.  One inserted, deleted or
replaced letter adds at most one to one count and takes at most one from
another.  A depth-first search therefore follows a word's own counts with a
budget of one surplus and one deficit, and the words at the leaves it reaches
are compared letter by letter.

The trie is spread over Spark tasks.  Its upper levels, a table of bounded
size, tell which parts a search enters; each part holds the words below one of
their nodes.  Of two near words only the one that spends its surplus first
searches for the other, so every pair is found once.  A part that is still too
large at the last level is cut into blocks, which every search enters.

Null words are ignored, and so are words of fewer than ``MIN_LETTERS`` letters
or ``MIN_COUNT`` occurrences.  An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.words import mix
from shelfspark.session import materialize, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word is the proper form of one that it outnumbers by this factor.
RATIO = 10
GROUPS = 12
#: Larger counts of one group are kept as this one, which never parts two near words.
MOST = 15
PART_WORDS = 20_000
FACTOR = 0x9E3779B97F4A7C15
MAX_PARTS = 1_000_000


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, run) for each longest run of Latin letters, A-Z lower-cased, that has ``min_letters`` or more."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")) \
        .withColumn("run", F.translate("run", string.ascii_uppercase, string.ascii_lowercase))


class CountTrie:
    """The distinct rows of a table of counts, one level for each column."""

    def __init__(self, counts: np.ndarray):
        self.levels: list[np.ndarray] = []
        node = np.zeros(len(counts), dtype=np.int64)
        for column in counts.T:
            found, child = np.unique(node * (MOST + 1) + column, return_inverse=True)
            table = np.full((int(node.max(initial=0)) + 1, MOST + 3), -1, dtype=np.int32)
            table[found // (MOST + 1), found % (MOST + 1) + 1] = np.arange(len(found))
            self.levels.append(table)
            node = child
        #: The leaf of each row.
        self.leaf = node

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(rows of ``counts``, leaves, whether nothing was spent) for all leaves in reach, each once.

        All rows descend together; those without a child for the next count drop out.
        """
        def visit(level: int, rows: np.ndarray, nodes: np.ndarray, surplus: int, deficit: int):
            if not len(rows):
                return
            if level == len(self.levels):
                yield rows, nodes, surplus == 1
                return
            for change in (0, 1, -1):
                more, fewer = surplus - (change > 0), deficit - (change < 0)
                if more < 0 or fewer < 0 or (change < 0 and surplus):
                    continue
                child = self.levels[level][nodes, counts[rows, level] + (change + 1)]
                there = np.flatnonzero(child >= 0)
                yield from visit(level + 1, rows[there], child[there], more, fewer)

        yield from visit(0, np.arange(len(counts)), np.zeros(len(counts), dtype=np.int64), 1, 1)


class Words:
    """Latin words side by side in one buffer, one byte for each letter."""

    def __init__(self, words: list[str]):
        self.bytes = [w.encode("latin-1") for w in words]
        self.size = np.array([len(w) for w in self.bytes], dtype=np.int64)
        self.end = np.cumsum(self.size)
        raw = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        group = np.repeat(np.arange(len(words)), self.size) * GROUPS + raw % GROUPS
        self.counts = np.minimum(np.bincount(group, minlength=len(words) * GROUPS), MOST).reshape(-1, GROUPS)
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw + np.uint64(1)) * powers(FACTOR, len(raw)), out=self.sums[1:])
        self.shift = powers(pow(FACTOR, -1, 2**64), len(raw) + 1)

    def halves(self, rows: np.ndarray, leaves: np.ndarray, cut: int) -> np.ndarray:
        """(2, rows) hashes of a leaf with the first and with the last half of a word of ``cut`` fewer letters."""
        size = self.size[rows] - cut
        half = size // 2
        piece = lambda start, n: (self.sums[start + n] - self.sums[start]) * self.shift[start]
        key = mix(leaves.astype(np.uint64) * np.uint64(FACTOR) + size.astype(np.uint64))
        return np.array([mix(piece(self.end[rows] - self.size[rows], half) ^ key),
                         mix(piece(self.end[rows] - (size - half), size - half) + key)])


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def near_rows(words: Words, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, member) of near words, each found from the side that spends its surplus first.

    Near words agree in their first or in their last half, so of a leaf's words only those are compared.
    """
    if not len(members):
        return members, members
    trie = CountTrie(words.counts[members])
    # A member may be as long as the searching word or longer by one letter.
    keys = np.concatenate([words.halves(members, trie.leaf, cut).ravel() for cut in (0, 1)])
    order = np.argsort(keys)
    keys, holders = keys[order], np.tile(members, 4)[order]
    # Where a count is at its limit, the member may also be shorter.
    full = words.counts.max(axis=1, initial=0) == MOST
    pairs = [np.zeros(0, dtype=np.int64)]
    for rows, leaves, same in trie.search(words.counts):
        for cut in (0, 1):
            some = np.flatnonzero(full[rows]) if cut else slice(None)
            wanted = words.halves(rows[some], leaves[some], cut).ravel()
            first = np.searchsorted(keys, wanted)
            hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == wanted)
            first, n = first[hit], np.searchsorted(keys, wanted[hit], side="right") - first[hit]
            x = np.repeat(np.tile(rows[some], 2)[hit], n)
            y = holders[np.arange(len(x)) + np.repeat(first - np.cumsum(n) + n, n)]
            pairs.append(((x * len(words.size) + y) * 2 + same)[x != y])
    found = np.unique(np.concatenate(pairs))
    same = found % 2
    x, y = np.divmod(found // 2, len(words.size))
    near = [one_edit(p := words.bytes[i], q := words.bytes[j]) and (not s or p < q)
            for i, j, s in zip(x.tolist(), y.tolist(), same.tolist())]
    return x[near], y[near]


def _part_depth(vectors: DataFrame) -> tuple[int, list]:
    """How many levels tell the parts apart, and the (node, number of words) of each part."""
    nodes = materialize(vectors.groupBy("vector").count()
                        .select(F.explode(F.sequence(F.lit(1), F.lit(GROUPS))).alias("depth"), "vector", "count")
                        .groupBy("depth", F.substring("vector", F.lit(1), F.col("depth")).alias("node"))
                        .agg(F.sum("count").alias("size")), "trie-nodes")
    depth = 1
    for level, parts, largest in nodes.groupBy("depth").agg(F.count(F.lit(1)), F.max("size")).orderBy("depth").collect():
        if parts > MAX_PARTS:
            break
        depth = level
        if largest <= PART_WORDS:
            break
    return depth, nodes.where(F.col("depth") == depth).select("node", "size").orderBy("node").collect()


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): each pair of near words of a (word, n) table, once."""
    spark = words.sparkSession
    ship_package(spark)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Words(batch.column(0).to_pylist()).counts.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["vector"])

    depth, nodes = _part_depth(words.select("word").mapInArrow(vectors, "vector binary"))
    paths = np.frombuffer(b"".join(bytes(n) for n, _ in nodes), dtype=np.uint8).reshape(-1, depth)
    shared = spark.sparkContext.broadcast((paths, np.array([-(-size // PART_WORDS) for _, size in nodes], dtype=np.int64)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to the parts that its search enters."""
        paths, blocks = shared.value
        trie = CountTrie(paths.astype(np.int64))
        part_of = np.argsort(trie.leaf)
        for batch in batches:
            names = batch.column(0).to_pylist()
            found = list(trie.search(Words(names).counts[:, :depth]))
            if not found:
                continue
            rows = np.concatenate([r for r, _, _ in found])
            parts = part_of[np.concatenate([leaf for _, leaf, _ in found])]
            own = np.concatenate([np.full(len(r), home) for r, _, home in found])
            copies = blocks[parts]
            block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            rows, parts, own = (np.repeat(x, copies) for x in (rows, parts, own))
            # A word is a member of one block of its own part, and only searches the others.
            own &= block == rows % blocks[parts]
            order = np.lexsort((block, parts))
            rows, parts, own, block = rows[order], parts[order], own[order], block[order]
            starts = np.flatnonzero(np.diff(parts, prepend=-1) | np.diff(block, prepend=-1))
            offsets = pa.array(np.append(starts, len(rows)), pa.int32())
            taken = pa.array(rows)
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (batch.column(0).take(taken), batch.column(1).take(taken), pa.array(own))]
            yield pa.RecordBatch.from_arrays([pa.array(parts[starts]), pa.array(block[starts]), *lists],
                                             names=["part", "block", "words", "ns", "own"])

    def compare(table: pa.Table) -> pa.Table:
        """Near pairs of the searching words and the members of one part."""
        names, ns, own = (table[c].combine_chunks().flatten() for c in ("words", "ns", "own"))
        words, members = Words(names.to_pylist()), np.flatnonzero(own.to_numpy(zero_copy_only=False))
        a, b = near_rows(words, members)
        a, b = pa.array(a), pa.array(b)
        return pa.table({"a": names.take(a), "a_n": ns.take(a), "b": names.take(b), "b_n": ns.take(b)})

    sent = words.select("word", "n").mapInArrow(
        send, "part long, block long, words array<string>, ns array<long>, own array<boolean>")
    return sent.groupBy("part", "block").applyInArrow(compare, "a string, a_n long, b string, b_n long")


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words in column ``word``, one row for each occurrence.

    ``form`` is the most frequent near word (of several, the first in
    code-point order) if it has ``ratio`` times the word's count; ``root`` is
    the last form reached from the word, or the word itself.
    """
    counted = materialize(words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col("n") >= MIN_COUNT), "word-counts")
    both = near_words(counted).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = lambda value: F.when(-F.col("best.less") >= ratio * F.col("n"), value)
    found = materialize(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form(F.col("best.near")).alias("form"), form(-F.col("best.less")).alias("form_n")), "word-forms")
    return found.join(_roots(found.where("form IS NOT NULL").select("word", "form")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms; counts grow along a chain, so there are few steps and no circles."""
    ahead = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while roots.where("moved").limit(1).count():
        roots = materialize(roots.join(ahead, F.col("root") == F.col("at"), "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return roots.select("word", "root")
