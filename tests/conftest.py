"""Shared fixtures for Spark sessions, test data directories and warehouses."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from layerflow.operators.classify import INLINE_TOKENS_SETTING
from layerflow.operators.mentions import INLINE_NAMES_SETTING
from layerflow.operators.skew import HOT_KEY_ROWS_SETTING
from layerflow.plans.tables import DIM_TEXT, TEXT_STORE
from layerflow.queries.inputs import read_input
from layerflow.session import build_session
from layerflow.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data

pytest.register_assert_rewrite("tests.compare")

# Each Hypothesis example runs a Spark job, so examples are few and slow. Disable the timing
# checks and generate the same examples on every run.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# Force small inputs through the code paths for large, skewed data. The time zone has a
# daylight-saving gap within the data's date range, which must not affect results.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_KEY_ROWS_SETTING: "1",
    INLINE_TOKENS_SETTING: "0",
    INLINE_NAMES_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler, which doesn't pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge(spark) -> SparkSession:
    """Return a session that disables auto-broadcast and inlining, and splits every hot key."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "huge"])
def either(request) -> SparkSession:
    """Parametrize a test over the default and large-scale sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def opened(spark, awkward_dir, tmp_path) -> Warehouse:
    """Return a warehouse seeded with the edge-case keyed table and dimension table."""
    initial_tables = {
        table: read_input(spark, awkward_dir, table.name)
        for table in (TEXT_STORE, DIM_TEXT)
    }
    return Warehouse(spark, str(tmp_path / "warehouse"), initial_tables)
