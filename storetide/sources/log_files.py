"""Read and write probe log files, which contain one JSON object of string fields per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_replace,
    substring_index,
    trim,
    when,
    xxhash64,
)

from storetide.functions.clock import as_utc
from storetide.functions.fields import is_epoch, is_filled, is_full_match
from storetide.sources.json_lines import write_json_lines
from storetide.sources.schemas import LOG_FIELDS
from storetide.sources.tables import create_file_stream_reader

_RECORD_ARRAY_SCHEMA = (
    "array<struct<" + ", ".join(f"`{field}` string" for field in LOG_FIELDS) + ">>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The canonical format written by a healthy probe: all five fields in order, with no characters that need escaping.
_COMPACT_LINE_PATTERN = r'\{"tanzhen_id":"\w*","mac":"[0123456789abcdef:]+","time":"\d{1,10}","rssi":"-?\d*","range":"-?\d*"\}'
_SPACED_LINE_PATTERN = _COMPACT_LINE_PATTERN.replace('":"', '": "').replace(
    '","', '", "'
)

# Matches from the end of the previous match up to the next unquoted JSON number, skipping string literals.
_NUMBER_PREFIX_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_UNQUOTED_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the log files under ``path``; see ``parse_lines``.

    Each line's ``received_at`` is the modification time of its file.
    """
    return parse_lines(
        _with_file_metadata(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        )
    )


def watch_log(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Like ``read_log``, but stream files as they arrive under ``path``, at most ``batch_bytes`` per micro-batch."""
    return parse_lines(
        _with_file_metadata(
            create_file_stream_reader(spark, batch_bytes).text(path, lineSep="\n")
        )
    )


def to_probe_log(lines: DataFrame) -> DataFrame:
    """Drop blank lines from the output of ``read_log`` or ``watch_log`` and select the probe log columns."""
    return lines.filter(trim("line_text") != "").select(
        *LOG_FIELDS.values(), "received_at"
    )


def write_log(log: DataFrame, path: str) -> DataFrame:
    """Write probe log rows as log files and return a DataFrame that reads them back."""
    fields = [
        col(column).cast("string").alias(field) for field, column in LOG_FIELDS.items()
    ]
    return write_json_lines(log.select(*fields), path).withColumnsRenamed(LOG_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the five probe log string columns and a ``fault`` column.

    ``fault`` is the first of 'blank', 'malformed', 'no_mac' and 'bad_time' that applies, or null for a valid
    sighting. Unquoted numbers are read as strings and unknown fields are ignored. Parsing dominates the cost
    of reading a log, so canonical lines take a fast path that splits on quotes; the rest use the JSON parser.
    """
    is_canonical = col("is_regular")
    record = when(get("values", 1)["mac"] == _build_sentinel(), get("values", 0))
    fields = {
        column: when(is_canonical, _extract_quoted_value(field_index)).otherwise(
            record[field]
        )
        for field_index, (field, column) in enumerate(LOG_FIELDS.items())
    }
    rejection_reason = (
        when(is_canonical, None)
        .when(trim("line_text") == "", "blank")
        .when(record.isNull(), "malformed")
        .when(~is_filled(record["mac"]), "no_mac")
        .when(~is_epoch(record["time"]), "bad_time")
    )
    # explode blocks predicate pushdown, so each line is parsed once rather than once per filter.
    return (
        lines.withColumn(
            "is_regular",
            is_full_match(
                "line_text", f"(?:{_COMPACT_LINE_PATTERN}|{_SPACED_LINE_PATTERN})"
            ),
        )
        .withColumn(
            "values", explode_outer(when(~is_canonical, array(_parse_with_sentinel())))
        )
        .withColumns({**fields, "fault": rejection_reason})
        .drop("is_regular", "values")
    )


def _extract_quoted_value(field_index: int) -> Column:
    """Extract a field value from a canonical line, where each field has exactly four quote characters."""
    return substring_index(
        substring_index("line_text", '"', 4 * (field_index + 1)), '"', -1
    )


def _parse_with_sentinel() -> Column:
    """Parse the line and a trailing sentinel as one JSON array.

    The sentinel is the second element only if the line is exactly one JSON value. On its own, ``from_json``
    ignores anything after the first value and would accept two concatenated lines as one record. It would
    also reformat numbers (1.50 becomes 1.5), so they are quoted first.
    """
    quoted_line = regexp_replace(
        "line_text", _NUMBER_PREFIX_PATTERN + _UNQUOTED_NUMBER_PATTERN, '$1"$2"'
    )
    json_array = concat(
        lit("["), quoted_line, lit(',{"mac":"'), _build_sentinel(), lit('"}]')
    )
    return from_json(json_array, _RECORD_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS)


def _build_sentinel() -> Column:
    """Build a sentinel from the line's own hash, so that the line's content cannot spoof it."""
    return xxhash64("line_text").cast("string")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    received_at = as_utc("_metadata.file_modification_time").alias("received_at")
    return text_df.select(
        col("_metadata.file_name"), received_at, col("value").alias("line_text")
    )
