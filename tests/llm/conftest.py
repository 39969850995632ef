from pathlib import Path

import pytest
from hypothesis import settings

settings.register_profile(
    "reproducible", deadline=None, derandomize=True, database=None
)
settings.load_profile("reproducible")


@pytest.fixture(scope="session")
def smallest_dir(data_root) -> Path:
    return data_root / "sf0.001"
