import os
from pathlib import Path

import pytest

from polewright.runtime.session import start_session
from polewright.sources.tables import TimingTables
from tests import sample


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the generated tables, in one folder per size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the generated tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_dir(spark, tmp_path_factory):
    """Return a data directory containing the small edge-case tables from ``tests.sample``."""
    return sample.write_tables(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def tables(spark, sample_dir):
    return TimingTables.read(spark, sample_dir)


@pytest.fixture(scope="session")
def first_series(tables):
    """Return the sample tables filtered to series 1, whose expected results can be computed by hand."""
    return TimingTables(*(df.where("series_id = 1") for df in vars(tables).values()))
