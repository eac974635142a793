"""Late captures folded into the stores against replays of all captures, and pages parsed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_helpers import data_dir
from shelfspark import schemas as S
from shelfspark.operators import extract as X
from shelfspark.sources import tables


def test_known_pages_are_not_parsed_again(spark, tmp_path, monkeypatch):
    snaps = tables.read_snapshots(spark, data_dir("odd"))
    plain = {kind: read(snaps) for kind, read in (("list", X.review_pages), ("product", X.product_pages))}
    monkeypatch.setattr(X, "PARSE_STORE", "spark.shelfspark.test.store")
    spark.conf.set(X.PARSE_STORE, str(tmp_path))

    def broken(batches):
        raise AssertionError("parsed again")

    for kind, read, reader in (("list", X.review_pages, "_review_batches"), ("product", X.product_pages, "_product_batches")):
        as_json = lambda df: df.select(F.to_json(F.struct("*")).alias("j"))
        first = read(snaps)
        assert as_json(first).exceptAll(as_json(plain[kind])).count() == as_json(plain[kind]).exceptAll(as_json(first)).count() == 0
        with monkeypatch.context() as m:
            m.setattr(X, reader, broken)
            assert read(snaps).count() == first.count()
    spark.conf.unset(X.PARSE_STORE)
