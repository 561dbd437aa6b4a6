"""Fixture for running a named query on small input tables."""

import pytest

from storetide.catalog import QUERIES
from tests.builders import write_data_folder
from tests.support import collect_sorted_rows


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query and collects its sorted rows. Omitted input tables are empty."""
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_data_folder(tmp_path, **tables))
    )
