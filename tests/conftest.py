"""Fixtures for the shared Spark session and synthetic input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gustline.sources.readers import INPUT_SCHEMAS
from tests import made_up
from tests.support import LOW_THRESHOLD_CONF, override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Runs on small tables are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a small batch size so that every series spans multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    with override_spark_conf(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["compact", "spread out"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with each series in a single task, and with series partitioned across tasks."""
    if request.param == "spread out":
        request.getfixturevalue("spread_out")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, made_up.Rows]:
    return made_up.tables()


@pytest.fixture(scope="session")
def odd_folder(
    tmp_path_factory: pytest.TempPathFactory, odd_tables: dict[str, made_up.Rows]
) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.items():
        made_up.deliver(folder, name, rows[::2])
        made_up.deliver(folder, name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        made_up.deliver(folder, name, [])
    return str(folder)
