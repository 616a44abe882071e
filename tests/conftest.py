from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hexmeter import limits
from hexmeter.schemas import SOURCE_TYPES, to_ddl
from hexmeter.session import build_session, create_small_dataframe, make_unique_name
from hexmeter.sources.stored import Namespace

# Thresholds low enough for a few hundred rows to exercise every large-data code path.
TIGHT_LIMITS = {
    limits.SMALL_INPUT_BYTES.setting: 0,
    limits.ROWS_PER_TASK.setting: 150,
    limits.BROADCAST_ROWS.setting: 3,
    limits.JOIN_MATCHES_PER_ROW.setting: 3,
    limits.SPLIT_BYTES.setting: 20_000,
    limits.PART_BYTES.setting: 60,
    limits.TRAINING_ROWS_PER_TASK.setting: 300,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--full-searches",
        action="store_true",
        help="compare and tune models with all their trees",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so run the tests in a non-UTC zone.
        "spark.sql.session.timeZone": "Pacific/Galapagos",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def source() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_source() -> str:
    return _data_folder("sf0.001")


@pytest.fixture
def reports(caplog: pytest.LogCaptureFixture) -> Callable[[str], Any]:
    """Return a function that gets the arguments of the single log record containing a phrase."""
    caplog.set_level(logging.INFO, "hexmeter")

    def get_log_args(phrase: str) -> Any:
        (record,) = [record for record in caplog.records if phrase in record.msg]
        return record.args

    return get_log_args


@pytest.fixture(scope="session")
def empty_source(small_source: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SOURCE_TYPES:
        pq.write_table(
            pq.read_schema(f"{small_source}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight(configure: Callable[[dict], None]) -> None:
    configure(TIGHT_LIMITS)


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Parametrize a test over the small-data and large-data code paths."""
    configure(TIGHT_LIMITS if request.param == "tight_limits" else {})


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def source_rows(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a source table DataFrame from dictionaries, filling missing columns with null."""

    def create_df(table_name: str, *rows: dict) -> DataFrame:
        types = SOURCE_TYPES[table_name]
        return create_small_dataframe(
            spark,
            [[row.get(column) for column in types] for row in rows],
            to_ddl(types),
        )

    return create_df


@pytest.fixture
def namespace(spark: SparkSession) -> Callable[[], Namespace]:
    return lambda: Namespace(spark, make_unique_name("test"))


@pytest.fixture
def shuffled(spark: SparkSession) -> Callable[[Callable[[], Any]], int]:
    """Return a function that runs an action and measures the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_shuffle_bytes(action: Callable[[], Any]) -> int:
        sc.setLocalProperty(
            "spark.jobGroup.id", group_id := make_unique_name("measured")
        )
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = filter(tracker.getStageInfo, stages)
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteBytes()
            for stage in tracked_stages
        )

    return measure_shuffle_bytes
