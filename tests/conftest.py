import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from starmart.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # Tests supply their own shared folder only when the environment names none.
    if not os.environ.get("SPARK_CONF_DIR") and not _defaults_name_checkpoint_dir():
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="starmart-test-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="starmart-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _defaults_name_checkpoint_dir() -> bool:
    import pyspark
    conf = Path(pyspark.__file__).parent / "conf" / "spark-defaults.conf"
    return conf.exists() and "spark.checkpoint.dir" in conf.read_text()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
