"""Shared fixtures: a single Spark application and the test datasets."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from flightlake.plans.lake import Lake
from flightlake.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")

# Every Hypothesis example runs Spark jobs, so limit the example count and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC session to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Create a session with large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both sessions, for code whose query plan depends on table size."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables (about 17,000 state records)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables consisting mostly of edge cases and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return an empty data lake."""
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def broadcasts(monkeypatch: pytest.MonkeyPatch) -> list[list[str]]:
    """Record the column types of each DataFrame passed to ``F.broadcast`` during the test."""
    column_types, original_broadcast = [], broadcast

    def broadcast_spy(df):
        column_types.append([dtype for _, dtype in df.dtypes])
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return column_types


@pytest.fixture
def broadcast_bytes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size of each DataFrame passed to ``F.broadcast``, assuming 16 bytes per field."""
    sizes, original_broadcast = [], broadcast

    def broadcast_spy(df):
        sizes.append(16 * len(df.columns) * df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return sizes
