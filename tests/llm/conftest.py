"""Shared document fixtures for the training-data operator tests."""

import pytest

from qavault.llm.tables import read_table


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_table(spark, sample_dir, "labels")


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return {row.doc_id: row.text for row in sample_docs.collect()}
