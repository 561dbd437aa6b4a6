"""Read and write visit tables, flow tables and reports as JSON Lines, the dashboard interchange format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, from_json, inline, trim, when
from pyspark.sql.types import StructField, StructType

from storetide.sources import schemas
from storetide.sources.folders import exists, contains_parquet, create_marker_writer
from storetide.sources.scratch import materialize

FORMATS = ("auto", "json", "parquet")


def read_visits(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    quarantine_path: str,
    file_format: str = "auto",
) -> DataFrame:
    """Read ``columns`` from a visit table. The first column is required; see ``read_checked``."""
    visit_schema = StructType.fromDDL(schemas.VISIT_SCHEMA)
    return read_checked(
        spark,
        path,
        [visit_schema[name] for name in columns],
        quarantine_path,
        file_format,
    )


def read_flow(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read a flow table with time, num and shop_id (null in single-shop files); see ``read_checked``."""
    return read_checked(
        spark,
        path,
        StructType.fromDDL(schemas.SHOP_FLOW_SCHEMA).fields,
        quarantine_path,
    )


def read_checked(
    spark: SparkSession,
    path: str,
    fields: Sequence[StructField],
    quarantine_path: str,
    file_format: str = "auto",
) -> DataFrame:
    """Read a flat or partitioned JSON Lines or Parquet table. Raises ``ValueError`` rather than treat invalid input as empty.

    JSON is parsed once and materialized. Numbers may be quoted. Lines that are malformed or lack the first field go
    to ``quarantine_path``; the read fails if every line is invalid. A Parquet read fails if the first field is missing.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, got {file_format!r}")
    required_column = fields[0].name
    if file_format == "parquet" or (
        file_format == "auto" and contains_parquet(spark, path)
    ):
        parquet_df = spark.read.parquet(path)
        if required_column not in parquet_df.columns:
            raise ValueError(f"{path} has no column {required_column}")
        return parquet_df.to(StructType(list(fields)))

    line = col("value")
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    record = from_json(
        line,
        f"{string_schema}, _broken string",
        {"columnNameOfCorruptRecord": "_broken"},
    )
    is_valid = col("_broken").isNull() & (
        col(required_column).isNotNull() | line.contains(f'"{required_column}"')
    )
    typed_columns = [col(field.name).try_cast(field.dataType) for field in fields]
    observation = Observation()
    # Use inline to parse each record once; projecting the struct's fields would parse it repeatedly.
    parsed = materialize(
        spark.read.text(path, recursiveFileLookup=True)
        .filter(trim(line) != "")
        .select(line, inline(array(record)))
        .select(*typed_columns, when(~is_valid, line).alias("line_text"))
        .observe(
            observation,
            count("*").alias("lines"),
            count("line_text").alias("unreadable"),
        ),
        "parsed",
    )
    line_count = observation.get["lines"]
    invalid_count = observation.get["unreadable"]
    if 0 < line_count == invalid_count:
        raise ValueError(
            f"none of the {line_count} lines under {path} is a JSON object with {required_column}"
        )
    if invalid_count or exists(spark, quarantine_path):
        write_json_lines(parsed.select("line_text").dropna(), quarantine_path)
    return parsed.filter(col("line_text").isNull()).drop("line_text")


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows``, keeping null fields, and return a DataFrame that reads the written files."""
    create_marker_writer(rows).mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report sorted by time with rates rounded to two decimals, and return it at full precision.

    Rows are globally sorted across part files in filename order, so no single task has to write the whole report.
    """
    materialized = materialize(report, "report")
    rounded_rates = {
        name: col(name).cast("decimal(20,2)")
        for name in materialized.columns
        if name.endswith("_rate")
    }
    write_json_lines(materialized.withColumns(rounded_rates).orderBy("time"), path)
    return materialized
