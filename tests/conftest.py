import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crossdock.operators import sequential
from crossdock.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.midsize import generate_midsize_tables
from tests.support import LARGE_INPUT_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        # Neither UTC nor the business time zone, with different DST dates, to expose session time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Tests run many short queries, for which the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("crossdock tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test on both the small-input and the large-input code path of the operators."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def folded_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records how many rows each pass of a recurrence folds for its skewed groups."""
    row_counts = []
    original_with_starts = sequential._with_starts

    def with_starts_spy(chunks_df, starts):
        result_df = original_with_starts(chunks_df, starts)
        row_counts.append(result_df.selectExpr("sum(size(_rows))").first()[0])
        return result_df

    monkeypatch.setattr(sequential, "_with_starts", with_starts_spy)
    return row_counts


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def midsize_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("midsize"), **generate_midsize_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
