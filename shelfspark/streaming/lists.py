"""State of review lists whose captures arrive bit by bit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shelfspark import profile as P
from shelfspark import schemas
from shelfspark.functions import normalize as N
from shelfspark.functions import urls
from shelfspark.operators import extract as X
from shelfspark.operators.review_pages import LIST_KEY
from shelfspark.profile import SiteProfile

READ_PAGES = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("pid", T.StringType()),
    T.StructField("review_type", T.StringType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("reviews", T.ArrayType(schemas.RAW_REVIEW))])

ReadPage = Row(*READ_PAGES.names)
WAITING_PAGE = T.StructType([READ_PAGES["attempt"], READ_PAGES["reviews"]])

PAGES_IN_MEMORY = 500
"""A list that brings more pages at once leaves them in the state store while the others are read."""


class CompletePages(StatefulProcessor):
    """Passes on each page of a list once its header and all pages before it have arrived.

    The state of a list holds how far it has been read and the pages that
    still wait for an earlier one; pages passed on leave it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "header_attempt int, last_page int, next_page int")
        self.waiting = handle.getMapState("waiting", "page_no int", WAITING_PAGE)

    def _keep(self, pages: dict) -> None:
        """Let pages wait; of several attempts at one page the first counts."""
        for page_no, page in pages.items():
            known = self._waiting_page(page_no)
            if known is None or page[0] < known[0]:
                self.waiting.updateValue((page_no,), page)
        pages.clear()

    def _waiting_page(self, page_no: int):
        return self.waiting.getValue((page_no,)) if self.waiting.containsKey((page_no,)) else None

    def handleInputRows(self, key, rows, timerValues):
        progress = self.progress.get()
        header, last_page, next_page = progress or (None, 0, 1)
        some_wait, arrived = progress is not None, {}
        for row in rows:
            if row.page_no is None:
                if header is None or row.attempt < header:
                    header, last_page = row.attempt, row.last_page
            elif row.page_no >= next_page:
                if row.page_no not in arrived or row.attempt < arrived[row.page_no][0]:
                    arrived[row.page_no] = (row.attempt, row.reviews)
                if len(arrived) == PAGES_IN_MEMORY:
                    self._keep(arrived)
                    some_wait = True
        while next_page <= last_page:
            waiting = self._waiting_page(next_page) if some_wait else None
            found = [page for page in (arrived.get(next_page), waiting) if page is not None]
            attempt, reviews = min(found, key=lambda page: page[0]) if found else (None, None)
            if not reviews:  # the list ends at its first missing or empty page
                break
            yield ReadPage(*key, next_page, attempt, reviews)
            arrived.pop(next_page, None)
            if waiting is not None:
                self.waiting.removeKey((next_page,))
            next_page += 1
        self._keep(arrived)
        self.progress.update((header, last_page, next_page))

    def close(self) -> None:
        pass


def complete_pages(captures: DataFrame, profile: SiteProfile) -> DataFrame:
    """The list pages of a stream of captures, each once, when its list is complete up to it."""
    n = N.parse_review_total(F.col("header_text"))
    last_page = F.when(n.between(1, P.MAX_REVIEW_COUNT), F.ceil(n / P.REVIEWS_PER_PAGE)).otherwise(0).cast("int")
    headers = X.header_pages(captures, profile).where("header_text IS NOT NULL").select(*LIST_KEY, "attempt", last_page.alias("last_page"))
    planned = urls.list_url(F.col("pid"), F.col("review_type"), F.col("page_no"), profile)
    pages = X.review_pages(captures, profile).where(
        F.col("has_list") & (F.col("attempt") <= P.MAX_ATTEMPTS) & (F.col("url") == planned)).select(*LIST_KEY, "page_no", "attempt", "reviews")
    return headers.unionByName(pages, allowMissingColumns=True).groupBy(*LIST_KEY).transformWithState(
        statefulProcessor=CompletePages(), outputStructType=READ_PAGES, outputMode="Append", timeMode="None")
