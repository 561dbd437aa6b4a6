"""Builders for small test inputs. All addresses, shops and times in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetide.rules import DAY
from storetide.sources.schemas import TABLE_SCHEMAS

# Midnight UTC at the start of Monday, 3 March 2025.
MONDAY = 1_740_960_000


def to_naive_timestamp(seconds):
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(schema, rows):
    """Build a DataFrame from tuples, padding short tuples with nulls."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_input_df(table_name, rows):
    """Build a DataFrame with the schema of an input table."""
    return make_df(TABLE_SCHEMAS[table_name], rows)


def sightings(**times):
    return make_df(
        "mac string, t bigint", [(mac, t) for mac in times for t in times[mac]]
    )


def probe_log(probe_id="p1", **times):
    """Build a probe log from each MAC's sighting times, with no ingestion delay."""
    return make_input_df(
        "probe_log",
        [
            (probe_id, mac, str(t), "70", "3", to_naive_timestamp(t))
            for mac in times
            for t in times[mac]
        ],
    )


def make_visit_record(mac, in_time, stay, shop_id=1, loaded=0):
    """Build a stored visit row whose out_time is consistent with its in_time and stay."""
    return mac, in_time, in_time + stay, stay, shop_id, to_naive_timestamp(loaded)


def make_log_line(mac, time, probe_id="00aabb01"):
    return json.dumps(
        {
            "tanzhen_id": probe_id,
            "mac": mac,
            "time": str(time),
            "rssi": "70",
            "range": "3",
        }
    )


def write_lines(path, lines):
    """Write a text file, creating its parent folder if needed, and return the folder path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def write_data_folder(folder, **tables):
    """Write every input table as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def date_for_day(day_offset):
    """Return the date ``day_offset`` days after ``MONDAY``."""
    return to_naive_timestamp(MONDAY).date() + timedelta(days=day_offset)


def make_visit_on_day(day_offset, mac, stay=60, shop_id=1, second=0):
    """Build a stored visit row starting ``day_offset`` days and ``second`` seconds after ``MONDAY``."""
    return make_visit_record(mac, MONDAY + day_offset * DAY + second, stay, shop_id)


def make_log_row(mac, t, probe_id="p1", range_m="3", received=0):
    """Build a probe log row."""
    return probe_id, mac, str(t), "70", range_m, to_naive_timestamp(received)
