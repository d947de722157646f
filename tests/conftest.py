import os
import uuid
from pathlib import Path

import pytest

from ladderlake.runtime import build_session
from ladderlake.sources.lakehouse import LAYERS, Lakehouse
from tests import awkward_data
from tests.support import LARGE_TABLE_CONF, session_settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task to mimic cluster behavior.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Create an empty lakehouse with multiple shards, under a path that requires quoting."""
    prefix = f"test_{uuid.uuid4().hex}"
    namespaces = {layer: f"{prefix}_{layer}" for layer in LAYERS}
    lakehouse = Lakehouse(
        spark, str(tmp_path / "the team's lake"), **namespaces, shards=3
    )
    lakehouse.set_up()
    return lakehouse


@pytest.fixture
def large_table_plans(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small tables", "large tables"])
def either_plans(request, spark):
    """Run a test with both the small-table and the large-table query plans."""
    with session_settings(
        spark, LARGE_TABLE_CONF if request.param == "large tables" else {}
    ):
        yield
