"""Find licence notices and SPDX licence expressions in documents.

One Aho-Corasick automaton runs over each whole text, reduced to its words,
and finds all notice phrases and identifier tags in one pass.  What follows a
tag is a licence expression, such as ``(MIT OR GPL-3.0-only WITH
Classpath-exception-2.0) AND BSD-3-Clause``; a shunting-yard parser evaluates
it.  Null and empty texts have no notices; rows are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.words import PLAIN, PLAIN_WORD, as_bytes
from shelfspark.session import ship_package
from shelfspark.sources.tables import read_table

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}
#: Further notices that only add a label.
MORE_PHRASES = {"gnu lesser general public license": "lgpl", "mozilla public license": "mpl", "bsd license": "bsd",
                "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0": "cc0",
                "public domain": "public-domain", "all rights reserved": "all-rights-reserved"}
TAG = "spdx license identifier"
#: How freely text under a licence can be reused, 0 to 1, by the start of its label; others count as UNKNOWN.
FREEDOM = {"gpl": 0.4, "agpl": 0.3, "lgpl": 0.6, "mpl": 0.7, "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0,
           "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5,
           "cc-by": 0.9, "all-rights-reserved": 0.0}
UNKNOWN = 0.1
WITH_EXCEPTION = 0.2
_BINDS = {"or": 1, "and": 2, "with": 3}

COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double")


def freedom(label: str) -> float:
    starts = [s for s in FREEDOM if re.match(rf"{re.escape(s)}(-|$)", label)]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN


def _apply(operator: str, values: list) -> None:
    """Replace the last two values by their combination: 'or' leaves the freer choice, 'and' binds to both."""
    (right, b), (left, a) = values.pop(), values.pop()
    if operator == "with":
        values.append((left, min(1.0, a + WITH_EXCEPTION)))
    else:
        values.append((left | right, max(a, b) if operator == "or" else min(a, b)))


def evaluate(expression: str) -> tuple[frozenset, float] | None:
    """Labels and freedom of the licence expression at the start of a line; None if there is none.

    Reading stops at the first token that cannot continue the expression.
    """
    values: list = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[a-z0-9][a-z0-9.+-]*|\S", expression.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token not in _BINDS and token[0].isalnum():
            values.append((frozenset([token]), freedom(token)))
            operand_next = False
        elif not operand_next and token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                _apply(waiting.pop(), values)
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                _apply(waiting.pop(), values)
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()
    while waiting:
        operator = waiting.pop()
        if operator != "(":
            _apply(operator, values)
    return values[0] if values else None


def build_automaton() -> ahocorasick.Automaton:
    """Finds each phrase between spaces; its value is (label, words, is it a base phrase)."""
    automaton = ahocorasick.Automaton()
    for phrases, base in ((BASE_PHRASES, True), (MORE_PHRASES, False), ({TAG: None}, False)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, base))
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """The values of COLUMNS for one text."""
    words = text.translate(PLAIN).split()
    spaced = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    places, base, found, tags = [], set(), {}, []
    seen = at = 0  # spaces counted so far, and up to where
    for end, (label, n, is_base) in automaton.iter(spaced):
        seen += spaced.count(" ", at, end)
        at = end
        if label is None:
            tags.append(seen - 1)
            continue
        found[label] = freedom(label)
        if is_base:
            places.append(seen - n)
            base.add(label)
    if tags:
        starts = [m.end() for m in re.finditer(PLAIN_WORD, text.translate(PLAIN).decode("utf-8", "replace"))]
        original = text.decode("utf-8", "replace")
        for tag in tags:
            rest = original[starts[tag]:].partition("\n")[0].lstrip(": \t")
            if (value := evaluate(rest)) is not None:
                labels, free = value
                found.update(dict.fromkeys(labels, free))
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(found)), min(found.values(), default=0.0))


def scan_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Notices and licences of each text: the key column and COLUMNS.

    ``score`` is the freedom left by all licences found together, 0 if none is found.
    """
    ship_package(docs.sparkSession)
    out = docs.select(key, "text")
    types = [f.dataType for f in out.select(key).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            rows = [scan(text, automaton) for text in as_bytes(batch.column(1))]
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[key, *(c.split()[0] for c in COLUMNS.split(", "))])

    return out.mapInArrow(run, f"`{key}` {types[0].simpleString()}, {COLUMNS}")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
