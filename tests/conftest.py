import os
from pathlib import Path

import pytest

from earshot.session import build_session
from tests import awkward_data
from tests.helpers import STRESS_CONFIG, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    """Yield the session with low thresholds that force the large-table code paths on small data."""
    with configured(spark, STRESS_CONFIG):
        yield spark


@pytest.fixture(params=["relaxed", "strained"])
def either_way(request, spark):
    """Run a test twice, covering both the small-table and the large-table code paths."""
    with configured(spark, STRESS_CONFIG if request.param == "strained" else {}):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, awkward_data.make_tables())
    return str(data_dir)
