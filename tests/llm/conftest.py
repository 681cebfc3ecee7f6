"""Shared corpus fixture for the LLM tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir):
    """Return the meter data directory, which also holds 1,000 documents with labels and pages."""
    return fleet_dir
