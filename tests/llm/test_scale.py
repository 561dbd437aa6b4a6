"""Scalability tests for operator query plans and data skew handling."""

import re
from functools import partial

import pytest

from storetide.llm import working_tables
from storetide.llm.corpus import read_documents
from storetide.llm.simhash import find_near_copies
from storetide.sources.tables import write_table
from tests.llm.corpora import prose, write_corpus
from tests.llm.test_pipeline import REPORTS
from tests.support import max_shuffle_records_read

HOT_KEY_ROWS = 6000

# Keep normal shards of distinct fingerprints smaller than the hot key's row count so that skew is detectable.
OPERATORS = REPORTS | {"simhash": partial(find_near_copies, shard_size=256)}


@pytest.fixture(scope="module")
def hot_corpus(tmp_path_factory):
    """Write a skewed corpus in which a third of the documents share the same text and source."""
    rows = [(n, prose(n, 5), "en", f"source{n % 50}") for n in range(2 * HOT_KEY_ROWS)]
    rows += [
        (-n, f"{prose(0, 70)} MIT License", "en", "hot")
        for n in range(1, HOT_KEY_ROWS + 1)
    ]
    return write_corpus(tmp_path_factory.mktemp("hot-corpus"), rows)


@pytest.mark.parametrize(
    "name", ["mixing", "rules", "exact", "licenses", "simhash", "passages", "repeats"]
)
def test_operator_avoids_shuffle_skew_and_cartesian_joins(
    wide, metrics_of, hot_corpus, monkeypatch, capsys, name
):
    def explain_and_write(df, path):
        df.explain()
        return write_table(df, path)

    def run_operator():
        working_tables.materialize_result_table(
            OPERATORS[name](read_documents(wide, hot_corpus)), name
        )

    monkeypatch.setattr(working_tables, "write_table", explain_and_write)
    assert max_shuffle_records_read(metrics_of(run_operator)) < HOT_KEY_ROWS / 2
    plans = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (
        name not in ("mixing", "licenses")
    )
