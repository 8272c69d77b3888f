import os

import pytest

from barworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="barworks-tests", shuffle_partitions=4,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 warehouse folders."""
    return os.environ["TEST_DATA_DIR"]
