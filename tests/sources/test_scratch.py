"""Test that scratch data stays in the shared directory and each run cleans up only its own files."""

import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from storetide.sources.scratch import (
    IterationStore,
    own_scratch,
    get_scratch_root,
    materialize,
    temporary_folder,
)
from tests.support import collect_sorted_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(2), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,)]
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


@pytest.mark.parametrize("is_configured", [False, True])
def test_local_scratch_root_is_removed_at_exit_only_if_auto_created(
    monkeypatch, tmp_path, is_configured
):
    exit_handlers = []
    checkpoint_dirs = [str(tmp_path) if is_configured else None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    root = Path(get_scratch_root(SimpleNamespace(conf={}, sparkContext=context)))
    (root / "table").touch()
    for handler in exit_handlers:
        handler()
    assert root.exists() == is_configured


def test_temporary_folder_is_removed_on_exception(spark):
    paths_before = set(Path(get_scratch_root(spark)).iterdir())
    with pytest.raises(KeyError), temporary_folder(spark, "failing") as folder:
        Path(folder, "file").touch()
        raise KeyError
    assert set(Path(get_scratch_root(spark)).iterdir()) == paths_before


def test_own_scratch_removes_only_tables_created_in_its_scope(spark):
    existing_df = materialize(spark.range(1), "earlier")
    paths_before = set(Path(get_scratch_root(spark)).iterdir())
    with own_scratch(spark):
        assert collect_sorted_rows(materialize(existing_df, "passing")) == [(0,)]
    assert set(Path(get_scratch_root(spark)).iterdir()) == paths_before
    assert collect_sorted_rows(materialize(existing_df, "later")) == [(0,)]


def test_iteration_store_retains_only_latest_iteration(spark):
    store = IterationStore("counting")
    df = spark.range(1)
    for _ in range(3):
        df = store.advance(df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(df) == [(3,)]
    assert len(list(Path(get_scratch_root(spark)).glob("counting-*"))) == 1
