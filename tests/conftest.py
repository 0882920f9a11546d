import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.dirname(os.path.abspath(__file__))):
    if path not in sys.path:
        sys.path.insert(0, path)


@pytest.fixture(scope="session")
def spark():
    from basinrisk.session import build_session, ensure_checkpoint_dir
    s = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="basinrisk-test-ckpt-"))
    return s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
