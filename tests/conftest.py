import os

import pytest

from cairnway.session import TASK_ROWS_CONF, build_session
from cairnway.sources.keyed import PART_ROWS_CONF
from cairnway.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once to mimic a cluster.
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Test tables are tiny, so query planning and code generation dominate the runtime.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out put")


@pytest.fixture
def limit_task_rows(spark):
    """Yield a setter for the per-task row limit, so keys with few rows are treated as hot keys."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_CONF, str(max_rows))
    spark.conf.unset(TASK_ROWS_CONF)


@pytest.fixture
def limit_part_rows(spark):
    """Yield a setter for the per-part row limit, so small tables are split into multiple parts."""
    yield lambda max_rows: spark.conf.set(PART_ROWS_CONF, str(max_rows))
    spark.conf.unset(PART_ROWS_CONF)
