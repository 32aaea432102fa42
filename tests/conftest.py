import os
from pathlib import Path

import pytest

from salesmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", "salesmart-tests", shuffle_partitions=8,
                      extra={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    yield s
    s.stop()


def _scale(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sf01():
    return _scale("sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return _scale("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return _scale("odd")
