import os

import pytest

from fulmen.operators.lookup import ShiftLookup
from fulmen.session import build_session
from fulmen.sources.tables import read_table
from tests.samples import SMALL_LUT, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset, since results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sample_lookup(spark, sample_dir):
    return ShiftLookup.prepare(
        read_table(spark, sample_dir, "lut_native")
    ).materialized()


@pytest.fixture(scope="session")
def small_lookup(spark):
    return ShiftLookup.prepare(table(spark, "lut_native", SMALL_LUT)).materialized()


@pytest.fixture
def set_for_test(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(set_for_test):
    """Disable AQE partition coalescing and automatic broadcast joins, so queries are planned as for large data."""
    set_for_test("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_for_test("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level("INFO", logger="fulmen")
    return caplog


@pytest.fixture
def plans_run(spark):
    """Return a function that lists the physical plans, as text, executed since its last call or the test's start."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    latest_id = -1

    def get_new_plans() -> list[str]:
        nonlocal latest_id
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        plans, executions, last_seen_id = (
            [],
            status_store.executionsList().reverseIterator(),
            latest_id,
        )
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > last_seen_id
        ):
            latest_id = max(latest_id, execution.executionId())
            plans.append(execution.physicalPlanDescription())
            if last_seen_id < 0:
                break
        return plans

    spark.range(1).count()
    get_new_plans()
    return get_new_plans
