import os
from pathlib import Path

import pytest

from fundtally.session import CHECKPOINT_SETTING, build_session
from tests.dirt import write_dirty_tables
from tests.example_fund import JSON_FILES, CSV_FILES, write_files
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.shuffle.partitions": "8",
            # Pin parallelism so that partitioning does not depend on the machine's core count.
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def fund(tmp_path_factory) -> Path:
    """Write the example fund's CSV and JSON files to a temporary folder."""
    return write_files(tmp_path_factory.mktemp("fund"), CSV_FILES | JSON_FILES)


@pytest.fixture(scope="session")
def dirty(tmp_path_factory, medium) -> Path:
    """Write a copy of the medium sample with extra nulls, duplicate rows and tied timestamps."""
    return write_dirty_tables(medium, tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return plans
