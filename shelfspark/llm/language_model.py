"""Score texts with an n-gram model kept in a compact, memory-mapped trie.

The first level of the trie holds all words of the training texts, each
further level the words seen after a node of the level before.  A level is
Elias-Fano coded: the successors' word numbers are counted on from one node to
the next, so that one search finds a node and its successor together.
Probabilities are quantised to 16 bits.

Smoothing is interpolated absolute discounting: a successor's count less a
discount, plus the mass so freed times the probability in the shorter
context.  Words never seen in training share the mass freed on the first
level.  Successors seen fewer than ``MIN_COUNT`` times are not stored; their
mass goes to the shorter context too.

The trie is built level by level with one pass over the training texts each.
Each level is split into as many parts as the corpus needs: the first by the
words' hashes, the others at contexts such that the parts hold about equally
many tokens.  Spark tasks count, sort and write one part each to the shared
checkpoint folder, and scoring tasks map the parts and read only the words they
touch.  Nothing of a
size that grows with the corpus passes through the driver.

Null and empty texts consist of the end token alone.  Documents are scored one
by one, so repeated rows agree; those without a ``doc_id`` count as training.
"""

from __future__ import annotations

import json
import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.elias_fano import EliasFano, encode
from shelfspark.llm.words import SPACED, WordRun, as_bytes, chunks
from shelfspark.session import materialize, scratch_path, ship_package
from shelfspark.sources.tables import read_table

ORDER = 3
MIN_COUNT = 1
TOKENS_PER_PART = 1_500_000
#: About how many successors are merged or weighed at once.
PIECE_KEYS = 250_000
#: Hash of the token that ends every text.
END = 0x5851F42D4C957F2D
#: Quantised logarithms run from 0 down to this power of ten.
LEAST_LOG = -13.0


def _quantise(logs: np.ndarray) -> np.ndarray:
    return np.round(np.clip(logs / LEAST_LOG, 0, 1) * 65_535).astype(np.uint16)


def _restore(codes: np.ndarray) -> np.ndarray:
    return codes * (LEAST_LOG / 65_535)


def _file(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays into one file that can be mapped; a repeated task replaces it whole."""
    head, at = {}, 0
    for name, array in arrays.items():
        head[name] = (array.dtype.str, at, len(array))
        at += array.nbytes + -array.nbytes % 8
    text = json.dumps(head).encode()
    fs, path = _file(uri)
    draft = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(draft) as out:
        out.write(len(text).to_bytes(8, "little") + text + b" " * (-len(text) % 8))
        for array in arrays.values():
            out.write(np.ascontiguousarray(array).view(np.uint8))
            out.write(b"\0" * (-array.nbytes % 8))
    fs.move(draft, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped; a file that is not on a mounted disk is first copied to an unnamed one."""
    fs, path = _file(uri)
    if isinstance(fs, pa.fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy:
            with fs.open_input_stream(path) as source:
                while block := source.read(1 << 24):
                    copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int.from_bytes(data[:8].tobytes(), "little")
    start = 8 + size + -size % 8
    return {name: np.ndarray(n, dtype, data, start + at)
            for name, (dtype, at, n) in json.loads(data[8:8 + size].tobytes()).items()}


class Part:
    """One part of one level."""

    def __init__(self, uri: str):
        self.values = map_arrays(uri)

    def coded(self, name: str) -> EliasFano:
        if name not in self.__dict__:
            self.__dict__[name] = EliasFano({k: self.values[f"{name}.{k}"] for k in ("bits", "lower", "upper", "ones", "zeros")})
        return self.__dict__[name]


@lru_cache(maxsize=None)
def _open(uri: str) -> Part:
    return Part(uri)


def _coded(name: str, values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    return {f"{name}.{k}": v for k, v in encode(values.astype(np.uint64, copy=False), universe).items()}


@dataclass
class Trie:
    """Where the levels lie, and the few numbers that describe them."""

    path: str
    parts: int
    part_tokens: int
    tokens: int = 0
    words: int = 0
    discount: float = 0.5
    #: For each level, the number of the first node of each part, and the number of nodes.
    starts: list[np.ndarray] = field(default_factory=list)
    #: For each further level, the first parent of each part, and the number of parents.
    bounds: list[np.ndarray] = field(default_factory=list)

    def file(self, level: int, part: int) -> str:
        return f"{self.path}/{level}-{part:06d}"

    def by_part(self, level: int, parents: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The parts of a level that hold the successors of these parents: (part, places, keys of parent and word)."""
        bounds = self.bounds[level - 2]
        part = np.searchsorted(bounds, parents, side="right") - 1
        # Numpy sorts short integers much faster.
        order = np.argsort(part.astype(np.uint16) if len(bounds) < 65_536 else part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(len(bounds)))
        for p in np.flatnonzero(np.diff(cuts)):
            here = order[cuts[p]:cuts[p + 1]]
            yield int(p), here, ((parents[here] - bounds[p]).astype(np.uint64) * np.uint64(self.words)
                                 + words[here].astype(np.uint64))

    def add_level(self, written: DataFrame, parts: int) -> None:
        """Note the nodes of each written part, and where the parts of the next level begin."""
        nodes, cuts = np.zeros(parts + 1, dtype=np.int64), [[]] * parts
        for part, n, cut in written.collect():
            nodes[part + 1], cuts[part] = n, cut
        self.starts.append(np.cumsum(nodes))
        at = [start + cut for start, some in zip(self.starts[-1], cuts) for cut in some]
        self.bounds.append(np.unique([0, *at, self.starts[-1][-1]]))

    def cuts(self, counts: np.ndarray) -> list[int]:
        """The nodes before which a part of the next level ends, for nodes of one part with these counts."""
        held = np.cumsum(counts)
        wanted = np.arange(self.part_tokens, held[-1] if len(held) else 0, self.part_tokens)
        return np.unique(np.searchsorted(held, wanted) + 1).tolist()

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word number or -1, training count) of each word hash."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), -1), np.zeros(len(distinct), dtype=np.int64)
        cuts = np.searchsorted(part_of(distinct, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            if self.starts[0][part] == self.starts[0][part + 1]:
                continue
            here = slice(cuts[part], cuts[part + 1])
            level = _open(self.file(1, part))
            place = level.coded("words").find(distinct[here] - np.uint64(first_hash(part, self.parts)))
            known = place >= 0
            number[here] = np.where(known, place + self.starts[0][part], -1)
            count[here] = np.where(known, level.values["counts"][place], 0)
        return number[back], count[back]

    def find_successors(self, level: int, parents: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """(node or -1, its log probability, log mass left to the shorter context) for each parent and word."""
        node, log, left = np.full(len(parents), -1), np.zeros(len(parents)), np.zeros(len(parents))
        seen = words >= 0
        for part, here, keys in self.by_part(level, parents, np.where(seen, words, 0)):
            mapped = _open(self.file(level, part))
            left[here] = _restore(mapped.values["left"][parents[here] - self.bounds[level - 2][part]])
            # Keys count on from one node's successors to the next, so a hit is a successor of the node itself.
            distinct, back = np.unique(keys, return_inverse=True)
            place = np.where(seen[here], mapped.coded("successors").find(distinct)[back], -1)
            known = place >= 0
            here, place = here[known], place[known]
            node[here] = place + self.starts[level - 1][part]
            log[here] = _restore(mapped.values["logs"][place])
        return node, log, left

    def score(self, hashes: np.ndarray, fresh: np.ndarray, levels: int) -> tuple[np.ndarray, ...]:
        """For each token: its word number, count, log probability and the deepest node that ends with it.

        ``fresh`` marks the first token of each text; ``levels`` is how many levels to use.
        """
        words, counts = self.find_words(hashes)
        unseen = self.discount * self.words / self.tokens if self.tokens else 1.0
        logs = np.log10(np.where(words >= 0, (counts - self.discount) / max(self.tokens, 1), unseen))
        nodes = words
        for level in range(2, levels + 1):
            before = np.where(fresh[1:], -1, nodes[:-1])
            at = np.flatnonzero(before >= 0) + 1
            nodes = np.full(len(words), -1)
            nodes[at], found, left = self.find_successors(level, before[at - 1], words[at])
            logs[at] = np.where(nodes[at] >= 0, found, logs[at] + left)
        return words, counts, logs, nodes


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of a word: equal ranges of the hashes' upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def first_hash(part: int, parts: int) -> int:
    """The least hash of a part."""
    return -(-(part << 32) // parts) << 32


def token_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, first place of each text) of the tokens of texts, some megabytes at a time.

    Each run is searched in all parts of the trie, so long runs cost less.
    Hashing takes much more memory for each byte, and goes by shorter pieces.
    """
    for a, b in chunks(texts, 6_000_000):
        hashes, firsts, size = [], [np.zeros(1, dtype=np.int64)], 0
        for c, d in chunks(texts[a:b], 1_000_000):
            run = WordRun(texts[a + c:a + d], SPACED)
            ends = np.searchsorted(run.owner, np.arange(1, d - c + 1))
            hashes.append(np.insert(run.hash, ends, np.uint64(END)))
            firsts.append(size + ends + np.arange(1, d - c + 1))
            size += len(hashes[-1])
        yield np.concatenate(hashes), np.concatenate(firsts)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the upper ones of small numbers are runs of zeros, which compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def count_words(texts: DataFrame) -> DataFrame:
    """(h, n) for every distinct token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _ in token_runs(as_bytes(batch.column(0))):
                h, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], names=["h", "n"])

    return texts.select("text").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))


def _write_words(words: DataFrame, trie: Trie) -> DataFrame:
    """Write the first level; gives (part, nodes, cuts)."""
    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        h, n = table["h"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(h)
        first, end = first_hash(part, trie.parts), first_hash(part + 1, trie.parts)
        write_arrays(trie.file(1, part), {"counts": n[order]} | _coded("words", h[order] - np.uint64(first), end - first))
        return pa.table({"part": [part], "nodes": [len(h)], "cuts": pa.array([trie.cuts(n[order])], pa.list_(pa.int64()))})

    part = F.shiftrightunsigned(F.shiftrightunsigned("h", 32) * trie.parts, 32).cast("long")
    return words.withColumn("part", part).groupBy("part").applyInArrow(run, "part long, nodes long, cuts array<long>")


def _count_successors(texts: DataFrame, trie: Trie, level: int) -> DataFrame:
    """(part, keys, counts, lower): packed counts of the words after each node of the level before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, firsts in token_runs(as_bytes(batch.column(0))):
                fresh = np.zeros(len(hashes) + 1, dtype=bool)
                fresh[firsts] = True
                words, _, logs, nodes = trie.score(hashes, fresh[:-1], level - 1)
                before = np.where(fresh[1:-1], -1, nodes[:-1])
                at = np.flatnonzero((before >= 0) & (words[1:] >= 0))
                rows = []
                for part, here, keys in trie.by_part(level, before[at], words[at + 1]):
                    order = np.argsort(keys)
                    keys = keys[order]
                    new = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)))
                    counts = np.diff(new, append=len(keys)).astype(np.uint32)
                    steps = np.diff(keys[new], prepend=np.uint64(0))
                    lower = _quantise(logs[at[here[order[new]]] + 1])
                    rows.append((part, _planes(steps), _planes(counts), _planes(lower)))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, [pa.int64(), *[pa.binary()] * 3])],
                    names=["part", "keys", "counts", "lower"])

    return texts.select("text").mapInArrow(run, "part long, keys binary, counts binary, lower binary")


def _merge_counts(runs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(keys, counts, lower) of several runs in one, each key once and in order."""
    keys, counts, lower = (np.concatenate(c) for c in zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[new], np.add.reduceat(counts[order], new, dtype=np.int64), lower[order[new]]


def _merge_into(pieces: list[tuple[np.ndarray, ...]], runs: list[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, ...]]:
    """The pieces, each with the keys above those of the one before, with the counts of further runs.

    Only one range of keys is merged at a time, so that the counts are never held twice.
    """
    bounds = np.array([keys[0] for keys, _, _ in pieces[1:]], dtype=np.uint64)
    cuts = [[0, *np.searchsorted(keys, bounds), len(keys)] for keys, _, _ in runs]
    merged = []
    for i in range(len(bounds) + 1):
        here = [tuple(x[cut[i]:cut[i + 1]] for x in run) for run, cut in zip(runs, cuts)]
        if pieces:
            here.insert(0, pieces[i])
            pieces[i] = ()
        whole = _merge_counts(here)
        merged += zip(*(np.array_split(x, len(x) // PIECE_KEYS or 1) for x in whole))
    return merged


def merged_counts(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> tuple[np.ndarray, ...]:
    """(keys, counts, lower) of all packed counts of a part.

    Counts are merged as they come, so memory goes by the distinct keys: a
    frequent word has many more occurrences than successors.
    """
    pieces, runs, size = [], [], 0
    for batch in batches:
        for packed in zip(batch.column("keys"), batch.column("counts"), batch.column("lower")):
            steps, counts, lower = (_from_planes(x.as_buffer(), kind)
                                    for x, kind in zip(packed, (np.uint64, np.uint32, np.uint16)))
            runs.append((np.cumsum(steps, dtype=np.uint64), counts, lower))
            size += len(steps)
            if size >= most:
                pieces = _merge_into(pieces, runs)
                runs, size = [], 0
                most = max(most, sum(len(keys) for keys, _, _ in pieces) // 2)
    if runs:
        pieces = _merge_into(pieces, runs)
    columns, pieces, runs = list(zip(*pieces)), [], []
    return tuple(np.concatenate(columns.pop(0)) for _ in range(3))


def _by_parents(keys: np.ndarray, words: int) -> Iterator[tuple[np.ndarray, slice]]:
    """The parent of each key, for some keys at a time, and where these stand."""
    for i in range(0, len(keys), PIECE_KEYS):
        here = slice(i, i + PIECE_KEYS)
        yield (keys[here] // np.uint64(words)).astype(np.int64), here


def _write_successors(counted: DataFrame, trie: Trie, level: int, min_count: int) -> DataFrame:
    """Write a further level; gives (part, nodes, cuts)."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = key[0].as_py()
        keys, counts, lower = merged_counts(batches)
        nodes = int(np.diff(trie.bounds[level - 2][part:part + 2])[0])
        total, given = np.zeros(nodes), np.zeros(nodes)
        for parents, here in _by_parents(keys, trie.words):
            np.add.at(total, parents, counts[here])
        discount = _discount(int((counts == 1).sum()), int((counts == 2).sum()))
        if min_count > 1:
            kept = counts >= min_count
            keys, counts, lower = keys[kept], counts[kept], lower[kept]
        for parents, here in _by_parents(keys, trie.words):
            np.add.at(given, parents, (counts[here] - discount) / total[parents])
        left, logs = 1 - given, np.empty(len(keys), dtype=np.uint16)
        for parents, here in _by_parents(keys, trie.words):
            own = (counts[here] - discount) / total[parents]
            logs[here] = _quantise(np.log10(own + left[parents] * 10 ** _restore(lower[here])))
        cuts = trie.cuts(counts)
        del counts, lower
        write_arrays(trie.file(level, part), {
            "logs": logs, "left": _quantise(np.log10(np.maximum(left, 1e-12))),
            **_coded("successors", keys, nodes * trie.words)})
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "nodes": [len(keys)], "cuts": pa.array([cuts], pa.list_(pa.int64()))})

    return counted.groupBy("part").applyInArrow(run, "part long, nodes long, cuts array<long>")


def _discount(once: int, twice: int) -> float:
    """The usual estimate of how much a seen count overstates, from how many counts are 1 and 2."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def fit_trie(texts: DataFrame, order: int = ORDER, min_count: int = MIN_COUNT,
             tokens_per_part: int = TOKENS_PER_PART) -> Trie:
    """Learn an n-gram model from the column ``text``."""
    spark = texts.sparkSession
    ship_package(spark)
    words = materialize(count_words(texts), "word-counts")
    total = words.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens = total[0] or 0
    trie = Trie(scratch_path(spark, "trie"), max(1, math.ceil(tokens / tokens_per_part)), tokens_per_part, tokens, total[1],
                _discount(total[2], total[3]))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(trie.path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    trie.add_level(_write_words(words, trie), trie.parts)
    for level in range(2, order + 1):
        counted = _count_successors(texts, trie, level)
        trie.add_level(_write_successors(counted, trie, level, min_count), len(trie.bounds[-1]) - 1)
    return trie


def score_texts(docs: DataFrame, trie: Trie) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each text.

    ``base_score`` is the log10 probability under single words with one added
    to each count, ``score`` that of the model.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hashes, firsts in token_runs(as_bytes(batch.column(1))):
                fresh = np.zeros(len(hashes) + 1, dtype=bool)
                fresh[firsts] = True
                _, counts, logs, _ = trie.score(hashes, fresh[:-1], len(trie.starts))
                base = np.log10((counts + 1) / (trie.tokens + trie.words + 1))
                sums = lambda values, at=firsts[:-1]: np.add.reduceat(values, at)
                out.append((np.diff(firsts), sums((counts > 0).astype(np.int64)), sums(base), sums(logs)))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model score of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trie = fit_trie(docs.where(~held_out()))
    return score_texts(docs, trie).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                                          F.lit(trie.tokens).cast("long").alias("train_tokens"), "base_score", "score")
