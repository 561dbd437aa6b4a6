"""Export tables from a data directory, values unchanged, in the input formats of the file-based jobs.

Each context manager yields the path of a temporary copy that is valid until the ``with`` block exits.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from storetide.sources.json_lines import write_json_lines
from storetide.sources.log_files import write_log
from storetide.sources.scratch import temporary_folder
from storetide.sources.tables import read_table


@contextmanager
def log_line_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export the raw text of ``log_lines`` as log files."""
    with temporary_folder(spark, "export") as temp_dir:
        read_table(spark, data_dir, "log_lines").select("line_text").write.text(
            f"{temp_dir}/log"
        )
        yield f"{temp_dir}/log"


@contextmanager
def probe_log_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export ``probe_log`` as log files."""
    with temporary_folder(spark, "export") as temp_dir:
        write_log(read_table(spark, data_dir, "probe_log"), f"{temp_dir}/log")
        yield f"{temp_dir}/log"


@contextmanager
def visit_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export ``visit_records`` as a JSON Lines visit table."""
    with temporary_folder(spark, "export") as temp_dir:
        write_json_lines(
            read_table(spark, data_dir, "visit_records").drop("shop_id", "loaded_at"),
            f"{temp_dir}/visits",
        )
        yield f"{temp_dir}/visits"


@contextmanager
def flow_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export ``people_flow`` as a JSON Lines flow table."""
    with temporary_folder(spark, "export") as temp_dir:
        flow = read_table(spark, data_dir, "people_flow").withColumnRenamed(
            "flow_time", "time"
        )
        write_json_lines(flow, f"{temp_dir}/flow")
        yield f"{temp_dir}/flow"
