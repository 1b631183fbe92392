"""Shared fixtures: the Spark session and the vendor and edge-case market datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from factorloom import MarketData, PanelConfig, PanelFlow
from factorloom.cli import QueryFunction
from factorloom.research.flow import ResearchFlow
from factorloom.session import build_session, settings_applied
from tests import made_up
from tests.compare import SqlReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # DST used to skip midnight in this zone; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class MarketFixture:
    """A directory of typed tables and the expected results from the reference SQL."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.folder = spark, data_dir
        self.data = MarketData.from_tables(spark, data_dir)
        self.expected = SqlReference(data_dir)
        self._flows = cache(lambda config: ResearchFlow(self.data, config))

    def flow(self, config: PanelConfig = PanelConfig()) -> ResearchFlow:
        return self._flows(config)

    def run(self, query: QueryFunction) -> pa.Table:
        """Run a query against a cached flow, so steps shared by queries are built only once."""
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                PanelFlow, "open", lambda spark, folder, *config: self.flow(*config)
            )
            return query(self.spark, self.folder).toArrow()

    def frame(self, definition: str) -> pd.DataFrame:
        return self.expected[definition].to_pandas()


@pytest.fixture(scope="session")
def vendor(spark: SparkSession) -> MarketFixture:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return MarketFixture(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> MarketFixture:
    data_dir = tmp_path_factory.mktemp("odd-market")
    made_up.write_tables(data_dir, made_up.make_edge_case_market())
    return MarketFixture(spark, str(data_dir))


@pytest.fixture(scope="session", params=["vendor", "odd"])
def market(request: pytest.FixtureRequest) -> MarketFixture:
    return request.getfixturevalue(request.param)


@pytest.fixture
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing, so groups are split into blocks even on small inputs."""
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
