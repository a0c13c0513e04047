"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so shuffle partitions stay separate, as they would at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
