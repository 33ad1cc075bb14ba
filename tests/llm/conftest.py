"""Fixtures for the text operator tests."""

import pytest

from dealtrail.llm.support.batches import BATCH_SETTING


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to a few rows to exercise data that spans batch boundaries."""
    spark.conf.set(BATCH_SETTING, 200)
    yield
    spark.conf.unset(BATCH_SETTING)
