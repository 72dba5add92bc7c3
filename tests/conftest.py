import os
import tempfile

import pytest

from spokewise.session import build_session

# Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("spokewise-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
