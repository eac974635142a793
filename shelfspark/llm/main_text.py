"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into text blocks.  Each is described by the elements it lies in
(names and class words, hashed), by its words (hashed), and by its length,
links and last character.  A bidirectional LSTM reads the blocks of the whole
page in order and tells for each whether it belongs to the main text; what
stands before and after decides as much as the block itself.

The network is trained with numpy on the driver, on ``TRAINING_PAGES`` pages
that are put together from sentences of at most ``SAMPLE_PAGES`` given pages.
Pages are labelled one by one and whole, in batches of similar length.

A null or empty page has no text.  Repeated rows agree; an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.html_blocks import Block, text_blocks
from shelfspark.llm.made_pages import MARK, made_page
from shelfspark.llm.words import SPACED, WordRun
from shelfspark.session import ship_package
from shelfspark.sources.tables import read_table

SAMPLE_PAGES = 200
SAMPLE_CHARS = 20_000
TRAINING_PAGES = 3_000
PATH_BUCKETS, PATH_SIZE = 2_048, 16
WORD_BUCKETS, WORD_SIZE = 4_096, 8
HIDDEN = 16


def _bags(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and where each bag begins."""
    return np.concatenate(items), np.cumsum([0, *map(len, items[:-1])])


class Blocks:
    """The blocks of some pages as the numbers that the network reads."""

    _path_numbers: dict[tuple, np.ndarray] = {}

    def __init__(self, pages: list[list[Block]]):
        blocks = [b for page in pages for b in page]
        self.size = np.array([len(page) for page in pages])
        paths = {p: i for i, p in enumerate(dict.fromkeys(b.path for b in blocks))}
        #: Distinct paths, and the one of each block.
        self.tokens, self.path_start = _bags([self._numbers(p) for p in paths])
        self.path = np.array([paths[b.path] for b in blocks])
        run = WordRun([b.text.encode() for b in blocks], SPACED)
        self.words = (run.hash % np.uint64(WORD_BUCKETS)).astype(np.int64)
        self.word_start = np.searchsorted(run.owner, np.arange(len(blocks)))
        self.shape = np.array([(np.log1p(len(b.text)) / 8, b.linked, b.text[-1] in ".!?:;\"')") for b in blocks], dtype=np.float32)

    @staticmethod
    def _numbers(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
        """Buckets of the names along a path; the innermost element counts by itself too."""
        names = {"page", *(n for element in path for n in element), *(f"in {n}" for n in (path[-1] if path else ()))}
        return np.array([crc32(n.encode()) % PATH_BUCKETS for n in sorted(names)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def lstm(x: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(states, cells, gates) at each step of (steps, pages, values)."""
    inputs = x @ weights[:-HIDDEN] + bias
    states, cells = (np.zeros((len(x) + 1, x.shape[1], HIDDEN), np.float32) for _ in range(2))
    for t, gates in enumerate(inputs):
        gates += states[t] @ weights[-HIDDEN:]
        gates[:, :3 * HIDDEN] = _sigmoid(gates[:, :3 * HIDDEN])
        gates[:, 3 * HIDDEN:] = np.tanh(gates[:, 3 * HIDDEN:])
        enter, keep, out, value = np.split(gates, 4, axis=1)
        cells[t + 1] = keep * cells[t] + enter * value
        states[t + 1] = out * np.tanh(cells[t + 1])
    return states, cells, inputs


def lstm_gradients(x, weights, run, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, weights and bias, given those of the states."""
    states, cells, gates = run
    back = np.zeros_like(gates)
    state_error = cell_error = np.zeros_like(states[0])
    for t in range(len(x) - 1, -1, -1):
        enter, keep, out, value = np.split(gates[t], 4, axis=1)
        squashed = np.tanh(cells[t + 1])
        total = error[t] + state_error
        cell_error = cell_error + total * out * (1 - squashed ** 2)
        back[t] = np.concatenate([cell_error * value * enter * (1 - enter), cell_error * cells[t] * keep * (1 - keep),
                                  total * squashed * out * (1 - out), cell_error * enter * (1 - value ** 2)], axis=1)
        cell_error = cell_error * keep
        state_error = back[t] @ weights[-HIDDEN:].T
    flat = back.reshape(-1, back.shape[2])
    read = np.concatenate([x, states[:-1]], axis=2).reshape(len(flat), -1)
    return back @ weights[:-HIDDEN].T, read.T @ flat, flat.sum(axis=0)


class BlockLabeller:
    """Embedding tables, an LSTM for each direction, and the output layer."""

    def __init__(self, rng: np.random.Generator):
        width = PATH_SIZE + WORD_SIZE + 3
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.parameters = [normal(0.3, PATH_BUCKETS, PATH_SIZE), normal(0.1, WORD_BUCKETS, WORD_SIZE)]
        for _ in range(2):
            self.parameters += [normal(0.2, width + HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)]
        self.parameters += [normal(0.2, 2 * HIDDEN), np.zeros(1, np.float32)]

    def read(self, blocks: Blocks) -> np.ndarray:
        """The input vector of each block."""
        bag = lambda table, items, start: np.add.reduceat(table[items], start) \
            / np.sqrt(np.diff(start, append=len(items)))[:, None].astype(np.float32)
        return np.concatenate([bag(self.parameters[0], blocks.tokens, blocks.path_start)[blocks.path],
                               bag(self.parameters[1], blocks.words, blocks.word_start), blocks.shape], axis=1)

    @staticmethod
    def places(size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(step, page, step from the end) of each block of pages with these sizes."""
        page = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(page)) - (np.cumsum(size) - size)[page]
        return step, page, size[page] - 1 - step

    def logits(self, vectors: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, list]:
        """Of each block, and what the gradients need."""
        step, page, back = self.places(size)
        runs, read = [], []
        for k, at in enumerate((step, back)):
            x = np.zeros((size.max(), len(size), vectors.shape[1]), np.float32)
            x[at, page] = vectors
            run = lstm(x, *self.parameters[2 + 2 * k:4 + 2 * k])
            runs.append((x, run, at))
            read.append(run[0][at + 1, page])
        hidden = np.concatenate(read, axis=1)
        return hidden @ self.parameters[6] + self.parameters[7], [runs, hidden, page]

    def probabilities(self, blocks: Blocks) -> np.ndarray:
        """Of each block to be main text.  Pages of similar length are read together."""
        vectors, ends = self.read(blocks), np.cumsum(blocks.size)
        order = np.argsort(blocks.size, kind="stable")
        order = order[blocks.size[order] > 0]
        out = np.zeros(len(vectors))
        while len(order):
            n = max(1, min(len(order), int(np.searchsorted(blocks.size[order], 1.5 * blocks.size[order[0]] + 8)), 256))
            some, order = order[:n], order[n:]
            rows = np.concatenate([np.arange(ends[i] - blocks.size[i], ends[i]) for i in some])
            out[rows] = _sigmoid(self.logits(vectors[rows], blocks.size[some])[0])
        return out

    def gradients(self, blocks: Blocks, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        vectors = self.read(blocks)
        logits, (runs, hidden, page) = self.logits(vectors, blocks.size)
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        read = error[:, None] * self.parameters[6]
        found, inputs = [], np.zeros_like(vectors)
        for k, (x, run, at) in enumerate(runs):
            states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
            states[at, page] = read[:, k * HIDDEN:(k + 1) * HIDDEN]
            back, weights, bias = lstm_gradients(x, self.parameters[2 + 2 * k], run, states)
            inputs += back[at, page]
            found += [weights, bias]
        tables = [np.zeros_like(p) for p in self.parameters[:2]]
        path = np.zeros((len(blocks.path_start), PATH_SIZE), np.float32)
        np.add.at(path, blocks.path, inputs[:, :PATH_SIZE])
        for table, items, start, grad in ((tables[0], blocks.tokens, blocks.path_start, path),
                                          (tables[1], blocks.words, blocks.word_start, inputs[:, PATH_SIZE:PATH_SIZE + WORD_SIZE])):
            n = np.diff(start, append=len(items))
            np.add.at(table, items, np.repeat(grad / np.sqrt(n)[:, None].astype(np.float32), n, axis=0))
        return [*tables, *found, hidden.T @ error, error.sum(keepdims=True)]


def train(sentences: list[str], pages: int = TRAINING_PAGES, batch: int = 10, rate: float = 0.01) -> BlockLabeller:
    """Fit a labeller by Adam on pages made of these sentences, each page seen once."""
    rng = np.random.default_rng(11)
    labeller = BlockLabeller(rng)
    mean, square = ([np.zeros_like(p) for p in labeller.parameters] for _ in range(2))
    steps = pages // batch
    for step in range(1, steps + 1):
        found = [text_blocks(made_page(rng, sentences)) for _ in range(batch)]
        labels = np.array([b.text.startswith(MARK) for page in found for b in page])
        found = [[b._replace(text=b.text.removeprefix(MARK)) for b in page] for page in found]
        pace = rate * (1 - 0.95 * step / steps)
        for p, m, s, g in zip(labeller.parameters, mean, square, labeller.gradients(Blocks(found), labels)):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return labeller


def sample_sentences(pages: DataFrame) -> list[str]:
    """Sentences of a bounded sample of pages."""
    order = F.xxhash64("url", F.lit("sentences"))
    pages = pages.where("html IS NOT NULL")
    # Only numbers are sorted; then the pages up to the last of them are read.
    first = [r[0] for r in pages.select(order.alias("order")).orderBy("order").limit(SAMPLE_PAGES).collect()]
    rows = pages.where(order <= (first[-1] if first else 0)).select(F.substring("html", 1, SAMPLE_CHARS).alias("html")) \
        .limit(SAMPLE_PAGES).collect()
    found = [s for r in rows for b in text_blocks(r["html"]) for s in re.split(r"(?<=[.!?])\s", b.text) if s]
    return found or ["Text."]


def main_texts(htmls: list[str], labeller: BlockLabeller, max_chars: int = 4_000_000) -> Iterator[str]:
    """The main text of each page, its blocks joined by line breaks."""
    first = size = 0
    for i, page in enumerate(htmls):
        size += len(page)
        if size < max_chars and i + 1 < len(htmls):
            continue
        found = [text_blocks(h) for h in htmls[first:i + 1]]
        first, size = i + 1, 0
        kept = iter(labeller.probabilities(Blocks(found)) > 0.5 if any(found) else ())
        for blocks in found:
            yield "\n".join([b.text for b, main in zip(blocks, kept) if main])


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The given columns as a struct ``page``, with its main ``text``."""
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(labeller)  # some hundred kilobytes

    @F.pandas_udf("string")
    def run(htmls: pd.Series) -> pd.Series:
        return pd.Series(list(main_texts([h or "" for h in htmls], shared.value)), dtype=object)

    return pages.select(F.struct("*").alias("page")).withColumn("text", run("page.html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train(sample_sentences(pages)))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
