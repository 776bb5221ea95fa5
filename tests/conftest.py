from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playcurve.session import build_session
from tests.samples import FIVE_APPS, generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so compilation and plan descriptions dominate.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the generated tables at three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def five_apps(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("five_apps"), **FIVE_APPS)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
