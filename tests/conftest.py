import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pestlake.jobs.lake import LakePaths
from pestlake.operators.ordered import SLICE_ROWS_SETTING
from pestlake.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with DST, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Reduce planning and codegen overhead, which dominates run time on tiny tables.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.leafNodeDefaultParallelism": "1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sf0.001, sf0.01 and sf0.1 data folders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that `SlicedWindow` splits even small groups."""
    spark.conf.set(SLICE_ROWS_SETTING, 7)
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def lake(tmp_path: Path) -> LakePaths:
    return LakePaths.under(str(tmp_path))
