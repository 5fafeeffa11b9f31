from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelflens import build_session
from tests.rows import write_tables
from tests.tangled import generate_messy_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many short queries that finish before C2 JIT compilation would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Path to a realistic dataset, large enough to measure estimation and model error."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the smallest realistic dataset with generated messy rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        generate_messy_rows(),
        on_top_of=samples / "sf0.001",
    )
