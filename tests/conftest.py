import os

import pytest

from panelrisk.jobs.training import train_model
from panelrisk.operators import ordering
from panelrisk.session import build_session
from panelrisk.sources.tables import table_path
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "300",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("panelrisk-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sets sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so a few hundred rows exercise the code path for tables too large for one window."""
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 20)


@pytest.fixture(scope="session")
def model_dir(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    train_model(spark, table_path(data_dir, "weekly_history"), output_dir)
    return output_dir
