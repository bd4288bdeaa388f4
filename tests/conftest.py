import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from courtside.operators.relational import BROADCAST_SETTING
from courtside.operators.skew import HOT_KEY_SETTING, TASK_ROWS_SETTING
from courtside.session import build_session, unless_set
from tests import odd_data
from tests.building import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_landing_tables(
        tmp_path_factory.mktemp("odd"), **odd_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-input code paths by lowering the hot-key threshold and disabling broadcasts."""
    settings = {
        HOT_KEY_SETTING: "6",
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written as Parquet during the test, including intermediate ones."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Target about ten rows per task."""
    with unless_set(spark, {TASK_ROWS_SETTING: 10}):
        yield
