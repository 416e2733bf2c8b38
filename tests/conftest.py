import os

import pytest

from tallymill.session import start_session
from tallymill.sources.records import from_records
from tallymill.sources.tables import SCHEMAS
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = start_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def generated_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: from_records(spark, rows, schema)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with an input table's schema from tuples or dicts."""
    return lambda name, rows: spark.createDataFrame(
        awkward_tables.build_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
