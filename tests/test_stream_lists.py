"""Pages of a review list pass on in order, whatever the order in which they arrive."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from shelfspark.streaming import lists


class Value:
    def __init__(self):
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Map(dict):
    containsKey = dict.__contains__
    getValue = dict.__getitem__
    updateValue = dict.__setitem__
    removeKey = dict.__delitem__


class Handle:
    """Keeps the state of one list in memory."""

    def getValueState(self, name, schema):
        return Value()

    def getMapState(self, name, key, value):
        return Map()


@pytest.mark.parametrize("in_memory", [1, 3, 500])
def test_pages_pass_on_in_order(monkeypatch, in_memory):
    monkeypatch.setattr(lists, "PAGES_IN_MEMORY", in_memory)
    rng = random.Random(in_memory)
    for _ in range(200):
        last, gap, empty = rng.randint(0, 9), rng.randint(1, 12), rng.randint(1, 12)
        captures = [Row(page_no=None, attempt=1, last_page=last, reviews=None)]
        captures += [Row(page_no=p, attempt=a, last_page=None, reviews=[] if p == empty else [f"{p}/{a}"])
                     for p in range(1, 11) if p != gap for a in (1, 2)]
        rng.shuffle(captures)
        state = lists.CompletePages()
        state.init(Handle())
        out, seen = [], []
        while captures:
            n = rng.randint(1, 8)
            batch, captures = captures[:n], captures[n:]
            seen += batch
            for page in state.handleInputRows(("day", "P1", "positive"), iter(batch), None):
                # The lowest attempt seen by then decides a page.
                first = min((r for r in seen if r.page_no == page.page_no), key=lambda r: r.attempt)
                assert page.reviews == first.reviews and page.attempt == first.attempt
                out.append(page.page_no)
        assert out == list(range(1, min(last + 1, gap, empty)))
        assert all(page_no > len(out) for (page_no,) in state.waiting)
