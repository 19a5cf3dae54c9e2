import os
import tempfile

import pytest

from cellstats.session import local_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cellstats-warehouse-")}
    session = local_session(cores=4, shuffle_partitions=8, app="cellstats-tests", extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cellstats-tests-"))
    yield session
