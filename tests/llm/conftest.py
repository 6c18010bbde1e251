"""Shared fixtures for the corpus tests."""

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng() -> random.Random:
    """Return a seeded random number generator."""
    return random.Random(11)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> list[str]:
    """Return the sample document texts as a list indexed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()
