"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storetide.session import default_settings
from storetide.sources.scratch import new_scratch_path, temporary_folder
from storetide.sources.tables import write_table

Store = Callable[[DataFrame, str], DataFrame]

# Shuffle files can be as large as the corpus and are not needed once the table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_result_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to a scratch table that remains readable after the caller returns."""
    return _write(df, new_scratch_path(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize_result_table`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df, name: _write(df, f"{temp_dir}/{name}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, path)
