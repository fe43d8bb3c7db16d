from pathlib import Path

import pytest

from tests.support.tables import read_table


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return read_table(sample_dir, "documents")


@pytest.fixture(scope="session")
def smallest_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))
