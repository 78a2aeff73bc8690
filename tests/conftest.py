"""Fixtures shared by all tests."""

import pytest

from ringrank import build_session
from ringrank.operators.sizing import HOT_KEY_ROWS_SETTING
from tests.messy import generate_messy_tables
from tests.support import write_tables
from tests.worked_example import WORKED_EXAMPLE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Small buffers and a larger cache for generated code speed up the many tiny queries.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # Low enough that high-volume contacts in the test tables trigger hot key splitting.
        HOT_KEY_ROWS_SETTING: "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy(spark, messy_rows, tmp_path_factory):
    """Return a folder of small tables with many edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    """Return a folder of tables for the seven-call worked example."""
    return write_tables(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)
