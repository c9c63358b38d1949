"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def as_if_large(as_if_large, configure) -> None:
    """Extend the shared fixture so that groups sent to Python span multiple Arrow batches."""
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "200"})
