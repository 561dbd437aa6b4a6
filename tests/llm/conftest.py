"""Fixtures for the data directories that every corpus query is tested against."""

import os

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 0),
        (3, 1),
        (5, 0),
        (10, 0),
        (12, 1),
        (99, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
