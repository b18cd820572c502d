import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the odd-rows copy), from
    TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from citypulse.session import build_session

    session = build_session("local[4]", "citypulse-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")
