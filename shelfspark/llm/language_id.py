"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows,
each filter keeps its largest response (max pooling), and a softmax layer
turns the responses into language probabilities.  The input is one-hot, so a
filter is a table of 256 values for each of its places and a convolution is a
sum of table look-ups.

The network is trained with numpy on the driver, on a bounded sample of
labelled texts: at most ``DOCS_PER_LANGUAGE`` texts for each of the
``MAX_LANGUAGES`` most frequent labels, and ``WINDOWS_PER_DOC`` windows
spread over the whole of each text.  Prediction runs over every window of
every text, in batches, and averages the windows' probabilities by their
length.

Texts that are null or have no letter get the language ``und`` and score 0,
as does everything when no labelled text is given.  Rows are judged alone, so
repeated rows agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import as_bytes, chunks
from shelfspark.session import materialize, ship_package
from shelfspark.sources.tables import read_table

DOCS_PER_LANGUAGE = 500
MAX_LANGUAGES = 200
WINDOWS_PER_DOC = 8
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)  # prediction looks bytes up in pairs, two at most
FILTERS = 12
UNKNOWN = "und"
#: Below this probability of the best language, the filter takes a text for no language at all.
MIN_SCORE = 0.4


class ByteNetwork:
    """Tables (width, 256, filters) for each filter width, their biases, and the softmax layer."""

    def __init__(self, languages: list[str], rng: np.random.Generator):
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables, *self.bias, self.out, self.out_bias]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, the filters' responses at every place: (windows, places, filters)."""
        found = []
        for table, bias in zip(self.tables, self.bias):
            places = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :places]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i:i + places]]
            found.append(total + bias)
        return found

    @cached_property
    def pair_tables(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """The filters as tables over pairs of bytes, which halves the look-ups of prediction."""
        joined = lambda a, b: (a[:, None] + b[None]).reshape(65_536, -1)
        out = []
        for table, bias in zip(self.tables, self.bias):
            rest = None if len(table) == 2 else table[2] if len(table) == 3 else joined(table[2], table[3])
            out.append((joined(table[0], table[1]) + bias, rest))
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language, for each window."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        pooled = []
        for width, (first, rest) in zip(WIDTHS, self.pair_tables):
            total = first.take(pairs[:, :windows.shape[1] - width + 1], axis=0)
            if rest is not None:
                total += rest.take(windows[:, 2:] if width == 3 else pairs[:, 2:], axis=0)
            pooled.append(_largest(total))
        return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.out + self.out_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        rows = np.arange(len(windows))
        responses = self.responses(windows)
        places = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.out + self.out_bias)
        error[rows, labels] -= 1
        error /= len(windows)
        back = (error @ self.out.T) * (pooled > 0)
        tables, biases = [], []
        for k, (table, place) in enumerate(zip(self.tables, places)):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            grad = np.zeros_like(table)
            for i in range(len(table)):
                np.add.at(grad[i], (windows[rows[:, None], place + i], np.arange(FILTERS)), part)
            tables.append(grad)
            biases.append(part.sum(axis=0))
        return [*tables, *biases, active.T @ error, error.sum(axis=0)]


def _largest(x: np.ndarray) -> np.ndarray:
    """Maximum over axis 1 by halving it, which is faster than ``max`` for few filters; overwrites ``x``."""
    n = x.shape[1]
    while n > 1:
        half = n // 2
        np.maximum(x[:, :half], x[:, n - half:n], out=x[:, :half])
        n -= half
    return x[:, 0]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(text: bytes) -> np.ndarray:
    """All windows of a text, the last one filled up with zero bytes: (windows, WINDOW_BYTES)."""
    full = -(-max(len(text), 1) // WINDOW_BYTES) * WINDOW_BYTES
    return np.frombuffer(text.ljust(full, b"\0"), dtype=np.uint8).reshape(-1, WINDOW_BYTES)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 1_500, batch: int = 64,
          rate: float = 0.01) -> ByteNetwork:
    """Fit a network by Adam on batches drawn evenly from all languages."""
    rng = np.random.default_rng(7)
    network = ByteNetwork(languages, rng)
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    mean = [np.zeros_like(p) for p in network.parameters()]
    square = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1):
        wanted = rng.integers(0, len(languages), batch)
        chosen = np.array([rng.choice(by_language[i]) for i in wanted])
        pace = rate * (1 - 0.9 * step / steps)
        for p, m, s, g in zip(network.parameters(), mean, square, network.gradients(windows[chosen], labels[chosen])):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit_languages(labelled: DataFrame) -> ByteNetwork | None:
    """A network for the languages of (doc_id, text, lang) rows; None without labelled text."""
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    frequent = [r[0] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                .limit(MAX_LANGUAGES).collect()]
    # The sample is drawn from ids alone, so texts are never sorted.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("language sample")), "doc_id")
    sample = materialize(labelled.select("doc_id", "lang").where(F.col("lang").isin(frequent))
                         .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= DOCS_PER_LANGUAGE)
                         .select("doc_id", "lang").distinct(), "language-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, parts = [], []
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                windows = cut_windows(text)
                for i in np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_DOC).astype(int)):
                    langs.append(lang)
                    parts.append(windows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())],
                                             names=["lang", "window"])

    # Rows that share an id count once, so that the sample stays bounded.
    texts = labelled.join(sample, ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    rows = texts.select("lang", "text").mapInArrow(
        run, "lang string, window binary").toPandas().sort_values(["lang", "window"])
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    windows = np.frombuffer(b"".join(rows["window"]), dtype=np.uint8).reshape(-1, WINDOW_BYTES)
    return train(windows, np.searchsorted(languages, rows["lang"]), languages)


def predict(network: ByteNetwork | None, texts: list[bytes]) -> Iterator[tuple[str, float]]:
    """Language and probability of each text, from all its windows."""
    for a, b in chunks(texts, 500_000):
        readable = [i for i in range(a, b) if network and any(map(str.isalpha, texts[i].decode("utf-8", "replace")))]
        found = dict.fromkeys(range(a, b), (UNKNOWN, 0.0))
        if readable:
            cut = [cut_windows(texts[i]) for i in readable]
            counts = np.array([len(c) for c in cut])
            windows = np.concatenate(cut)
            each = np.concatenate([network.probabilities(windows[i:i + 64]) for i in range(0, len(windows), 64)])
            last = np.cumsum(counts)
            weight = np.full(len(windows), WINDOW_BYTES, dtype=np.float64)
            weight[last - 1] = [len(texts[i]) - WINDOW_BYTES * (n - 1) for i, n in zip(readable, counts)]
            total = np.add.reduceat(each * weight[:, None], last - counts, axis=0)
            total /= total.sum(axis=1, keepdims=True)
            for i, row in zip(readable, total):
                found[i] = network.languages[row.argmax()], float(row.max())
        yield from found.values()


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The given columns as a struct ``doc``, with ``lang_pred`` and ``score``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)  # some tens of kilobytes

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = predict(shared.value, [(t or "").encode() for t in texts])
        return pd.DataFrame(list(found), columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("doc")).withColumn("found", run("doc.text"))
    return found.select("doc", "found.lang_pred", "found.score")


def in_training_part(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from; a quarter is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a network trained on three quarters of them."""
    docs = read_table(spark, root, "documents")
    network = fit_languages(docs.where(in_training_part()))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc.doc_id", (~in_training_part("doc.doc_id")).alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that are clearly in one of the languages of their own labels.

    The network cannot judge a document whose label it never learned, nor any
    document if nothing could be learned; those stay if they have letters.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    network = fit_languages(docs.where(in_training_part()))
    if network is None:
        return docs.where(lettered)
    unlearned = F.coalesce(~F.col("lang").isin(network.languages), F.lit(False))
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
    found = identify_languages(docs.withColumn("_unjudged", unlearned & lettered), network)
    return found.where(clear | F.col("doc._unjudged")).select(*(F.col("doc")[c].alias(c) for c in docs.columns))
