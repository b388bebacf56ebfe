import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import settings
from tests.support.inputs import write_inputs
from tests.support.messy_shop import messy_shop
from tests.support.small_shop import SMALL_SHOP
from tillwork import build_session
from tillwork.plans.blocks import BLOCK_SIZE_KEY
from tillwork.plans.skew import MIN_HEAVY_ROWS_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Path to a realistic retail dataset with about 50,000 order lines."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small retail dataset with many nulls, ties, duplicates, invalid keys and hot keys."""
    return write_inputs(tmp_path_factory.mktemp("messy"), messy_shop(seed=1))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("small"), SMALL_SHOP)


@pytest.fixture
def inputs(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes an input directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **rows_by_table: write_inputs(
        tmp_path_factory.mktemp("inputs"), rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def split_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the skew thresholds so that small inputs exercise the hot-key code paths."""
    with settings(spark, {MIN_HEAVY_ROWS_KEY: 3, BLOCK_SIZE_KEY: 5}):
        yield
