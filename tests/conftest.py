import os
import tempfile

import pytest

from assay_matrix.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        app="assay_matrix_tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="assay-matrix-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="assay-matrix-run-")
