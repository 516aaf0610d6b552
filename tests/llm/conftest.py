import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def spark():
    from rookery.session import build_session
    session = build_session("local[*]", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The folder of the small sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows, **more):
        schema = "doc_id long, text string" + "".join(f", {k} string" for k in more)
        return spark.createDataFrame([(*r, *more.values()) for r in rows], schema)
    return build


@pytest.fixture
def scratch_path():
    """A path that does not exist yet."""
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
