"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from tests.rough_data import write_dirty_copy


@pytest.fixture
def small_ranges(monkeypatch):
    """Shrink range partitions so a few hundred cases span several, as they would at scale."""
    monkeypatch.setattr("riskmart.sources.workspace.CASES_PER_RANGE", 50)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the 400-case dataset."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the 4,000-case dataset."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def full_dir() -> str:
    """Return the path to the 40,000-case dataset."""
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the tiny dataset, adding nulls, NaNs, duplicates, key skew and multi-file tables."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tiny_dir, folder)
    return str(folder)


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
