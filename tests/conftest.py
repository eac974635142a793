"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from shelfspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shelfspark-test-ckpt-")})
    yield session
    session.stop()
