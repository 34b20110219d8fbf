"""Shared test fixtures, including the Spark session and common data directories."""

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex}")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame subsequently written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(
            writer._df.select("*")._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
