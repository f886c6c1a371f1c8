import os
from pathlib import Path

import pytest

from martkit.runtime.session import create_local_session
from tests import messy_exports
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables on a cluster."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy_exports.write(
        tmp_path_factory.mktemp("messy"), messy_exports.generate_exports(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return messy_exports.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
