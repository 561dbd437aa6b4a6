"""Parquet readers and writers for input tables and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from storetide.sources.folders import has_success_marker, create_marker_writer
from storetide.sources.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``. The table may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_table_at(spark, get_table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of the input table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table_stream_at(
    spark: SparkSession, path: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Like ``read_table_at``, but stream files as they arrive under ``path``; see ``create_file_stream_reader``."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that reads up to ``batch_bytes`` per micro-batch, oldest files first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    create_marker_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_without_marker(rows: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` without writing a success marker, so that it is treated as incomplete."""
    create_marker_writer(rows, finished=False).mode("overwrite").parquet(path)


def write_table_once(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but reuse the table without computing ``rows`` if it already has a success marker."""
    spark = rows.sparkSession
    return (
        spark.read.schema(rows.schema).parquet(path)
        if has_success_marker(spark, path)
        else write_table(rows, path)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
