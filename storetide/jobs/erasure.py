"""Erase devices from all stored datasets and produce a shareable erasure receipt."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
)

from storetide.functions.fields import is_full_match
from storetide.operators.joins import join_skew_aware
from storetide.session import run_concurrently
from storetide.sources.folders import has_success_marker, is_same_path
from storetide.sources.scratch import new_scratch_path, materialize
from storetide.sources.tables import (
    create_empty_table,
    read_table,
    get_table_path,
    write_table,
    overwrite_without_marker,
)

_RECEIPT_SCHEMA = (
    "store string, piece string, kept bigint, erased bigint, devices bigint"
)

# SQL expressions per store: the receipt's grouping key (piece) and the text to search for MAC addresses.
_RECORD_EXPRS_BY_STORE = {
    "probe_uploads": ("string(date(received_at))", "explode(readings.mac)"),
    "log_lines": ("file_name", "line_text"),
    "probe_log": ("string(date(received_at))", "mac"),
    "visit_records": ("string(date(loaded_at))", "mac"),
}


def run_erasure(devices: DataFrame, data_dir: str, output_dir: str) -> DataFrame:
    """Copy the uploads, log lines, probe log and visits, excluding the listed devices, and return the receipt.

    ``devices`` must have a ``mac`` column. A record is dropped if its MAC or line text contains the twelve hex digits
    of a listed device, ignoring case and separators. The output has the same layout as ``data_dir``. Each output table
    is rescanned and its counts reconciled before ``erasure_receipt`` is written. The receipt contains counts per store
    and piece, but no MAC addresses. The input is not modified.
    """
    spark = devices.sparkSession
    receipt_path = f"{output_dir}/erasure_receipt"
    if is_same_path(spark, data_dir, output_dir):
        raise ValueError("the erased copies need a folder of their own")
    overwrite_without_marker(create_empty_table(spark, _RECEIPT_SCHEMA), receipt_path)
    listed = devices.filter(
        is_full_match(_strip_separators("mac"), "[0-9a-fA-F]{12}")
    ).select(lower(_strip_separators("mac")).alias("device"))
    erase = partial(
        _erase_from_store,
        materialize(listed.distinct(), "listed"),
        data_dir,
        output_dir,
    )
    return write_table(
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(erase, store) for store in _RECORD_EXPRS_BY_STORE)
            ),
        ),
        receipt_path,
    )


def read_receipt(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the receipt written by ``run_erasure``. Raise ``FileNotFoundError`` if the erasure has not completed."""
    if not has_success_marker(spark, f"{output_dir}/erasure_receipt"):
        raise FileNotFoundError(f"no erasure into {output_dir} has been completed")
    return spark.read.schema(_RECEIPT_SCHEMA).parquet(f"{output_dir}/erasure_receipt")


def _erase_from_store(
    listed: DataFrame, data_dir: str, output_dir: str, store: str
) -> DataFrame:
    """Write one store without the listed devices, verify the output, and return the store's receipt rows."""
    source_df = listed.sparkSession.read.parquet(get_table_path(data_dir, store))
    source_counts = materialize(
        _count_device_matches(source_df, store, listed), "findings"
    )
    matched_counts = source_counts.filter(col("text").isNotNull())
    output_df = write_table(
        _without(source_df, store, matched_counts.select("text").distinct()),
        get_table_path(output_dir, store),
    )

    retained_counts = source_counts.filter(col("text").isNull()).select(
        "piece", "text", "records"
    )
    negated_output_counts = _count_device_matches(output_df, store, listed).select(
        "piece", "text", -col("records")
    )
    if (
        not retained_counts.union(negated_output_counts)
        .groupBy("piece", "text")
        .agg(F.sum("records").alias("off"))
        .filter("off != 0")
        .isEmpty()
    ):
        raise RuntimeError(
            f"the written {store} still names a listed device, or differs in its other records"
        )

    erased_by_device = matched_counts.selectExpr(
        "piece", "posexplode(devices) AS (nth, device)", "records"
    )
    return (
        erased_by_device.selectExpr(
            "piece", "device", "if(nth = 0, records, 0) AS erased", "0L AS kept"
        )
        .union(retained_counts.selectExpr("piece", "null", "0L", "records"))
        .groupBy(lit(store).alias("store"), "piece")
        .agg(
            F.sum("kept").alias("kept"),
            F.sum("erased").alias("erased"),
            count_distinct("device").alias("devices"),
        )
    )


def _count_device_matches(df: DataFrame, store: str, listed: DataFrame) -> DataFrame:
    """Count ``records`` per piece and ``text`` matching listed ``devices``; unmatched records get a null text.

    The unmatched count is the piece's total minus its matches, which avoids shuffling the unmatched texts.
    """
    piece_expr, text_expr = _RECORD_EXPRS_BY_STORE[store]
    texts = df.selectExpr(f"{piece_expr} AS piece", f"{text_expr} AS text")
    hex_substrings = regexp_extract_all(
        _strip_separators("text"), lit("(?=([0-9a-fA-F]{12}))")
    )
    candidate_macs = array_distinct(
        transform(hex_substrings, lambda digits: lower(digits))
    )
    matched_counts = (
        texts.withColumn("device", explode(candidate_macs))
        .join(listed, "device")
        .groupBy("piece", "text", "device")
        .count()
        .groupBy("piece", "text")
        .agg(
            sort_array(collect_set("device")).alias("devices"),
            F.max("count").alias("records"),
        )
    )
    return (
        matched_counts.selectExpr(
            "piece",
            "stack(2, text, devices, records, null, null, -records) AS (text, devices, records)",
        )
        .unionByName(
            texts.groupBy("piece").agg(count("*").alias("records")),
            allowMissingColumns=True,
        )
        .groupBy("piece", "text", "devices")
        .agg(F.sum("records").alias("records"))
    )


def _without(df: DataFrame, store: str, matched_texts: DataFrame) -> DataFrame:
    """Drop records whose text is in ``matched_texts``. For uploads, drop the matching readings but keep the row."""
    if store != "probe_uploads":
        join_key = _RECORD_EXPRS_BY_STORE[store][1]
        return join_skew_aware(
            df, matched_texts.toDF(join_key), join_key, "left_anti"
        ).select(*df.columns)
    erased_macs_by_upload = (
        join_skew_aware(
            df.select("upload_id", explode("readings.mac").alias("text")),
            matched_texts,
            "text",
        )
        .groupBy("upload_id")
        .agg(collect_set("text").alias("erased_macs"))
    )
    retained_readings = F.filter(
        "readings",
        lambda reading: ~array_contains("erased_macs", reading["mac"]).eqNullSafe(True),
    )
    return (
        join_skew_aware(df, erased_macs_by_upload, "upload_id", "left")
        .withColumn("readings", retained_readings)
        .select(*df.columns)
    )


def _strip_separators(text: str) -> Column:
    """Remove spaces, hyphens, colons and full-width colons from a string column."""
    return regexp_replace(text, "[ :：-]", "")


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase staff devices from the uploads, log lines, probe log and stored visits, and return the receipt.

    One row per store and piece (a log file, received date or load date), with the number of records kept and erased
    and the number of distinct listed devices found.
    """
    staff_devices = read_table(spark, data_dir, "device_labels").filter(
        col("device_kind") == "staff"
    )
    return run_erasure(staff_devices, data_dir, new_scratch_path(spark, "erasure"))
