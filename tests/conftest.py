"""Shared Spark session and shop dataset fixtures."""

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    """Write a dataset of edge cases and return its path."""
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    """Write a dataset that is empty except for the supplied models and return its path."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"), shops.make_model_tables())


@pytest.fixture(params=["sample_shop", "odd_shop"])
def any_shop(request) -> str:
    """Parametrize a test over both datasets that contain sales."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    """Return an unused path for job output."""
    return str(tmp_path / "out")
