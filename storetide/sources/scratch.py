"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storetide.sources.folders import resolve_hadoop_path, make_folder
from storetide.sources.tables import write_table

# Session config key that ``own_scratch`` sets to override the scratch location.
_SCOPE_CONFIG_KEY = "spark.storetide.scratch"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="storetide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{spark.conf.get(_SCOPE_CONFIG_KEY, None) or get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary scratch folder and delete it when the context exits."""
    path = new_scratch_path(spark, label)
    make_folder(spark, path)
    try:
        yield path
    finally:
        _delete_folder(spark, path)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Give the session an isolated scratch folder and delete it when the context exits.

    Results may read from that folder, so write them out inside the context. Without this context manager,
    intermediate tables remain in the shared folder, as checkpoints do.
    """
    previous_scope = spark.conf.get(_SCOPE_CONFIG_KEY, "")
    with temporary_folder(spark, "run") as folder:
        spark.conf.set(_SCOPE_CONFIG_KEY, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_CONFIG_KEY, previous_scope)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This computes ``df`` once, truncates its lineage, and gives later plans accurate size statistics and column pruning.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


class IterationStore:
    """Like ``materialize``, for iterative jobs: writing an iteration deletes the previous iteration's folder."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._path: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may depend on the previous iteration, and return a DataFrame that reads it back."""
        previous_path, self._path = self._path, new_scratch_path(
            df.sparkSession, self._label
        )
        materialized_df = write_table(df, self._path)
        if previous_path:
            _delete_folder(df.sparkSession, previous_path)
        return materialized_df


class FolderTracker:
    """Tracks the folders that one writer creates in this run and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def fresh(self, prefix: str) -> str:
        """Generate and track a unique path that starts with ``prefix``."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def remove(self, paths: Iterable[str]) -> None:
        """Delete ``paths``, skipping any that were not generated by ``fresh``."""
        for path in self._made.intersection(paths):
            _delete_folder(self._spark, path)
            self._made.remove(path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
