"""Deduplicated archive of the probe log, partitioned by sighting date.

Each load is merged into the existing date partitions, so late-arriving rows and out-of-order loads are supported.
Duplicates are identified by their raw text, so a row with values that change when cast, such as "007" or "n/a", stores
a ``digest`` of that text. Other rows omit it because it does not compress and would dominate their size. For duplicated
sightings, ``archive_receipts`` records arrival times and counts, which distinguishes a replayed load from one that
contains new duplicates.

Overwriting a partition is not atomic, so merged partitions are first staged in ``archive_journal``. If a run is
interrupted, the next one completes the write from the journal.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from storetide.functions.clock import day_to_date, epoch_day
from storetide.functions.fields import is_sighting
from storetide.operators.joins import join_skew_aware
from storetide.plans.records import SIGHTING_COLUMNS, extract_sightings
from storetide.session import persisted, run_concurrently
from storetide.sources.folders import exists, has_success_marker
from storetide.sources.schemas import LOG_FIELDS, SIGHTING_SCHEMA, TABLE_SCHEMAS
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import create_empty_table, read_table, write_table

_ARCHIVE_SCHEMA = f"{SIGHTING_SCHEMA}, digest binary, received_at timestamp_ntz, copies bigint, seen_date date"
_JOURNAL_SCHEMA = f"{_ARCHIVE_SCHEMA}, came_once boolean"
_QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['probe_log']}, received_date date"
_DEDUP_KEYS = (*SIGHTING_COLUMNS, "digest", "seen_date")
_DEVICE_DAY_KEYS = ("probe_id", "mac", "seen_date")

# Rows are counted per hash bucket to detect skew. A bucket is skewed if it exceeds both a multiple of the mean
# and a minimum row count that rules out random variation.
_NUM_BUCKETS = 4096
_SKEW_FACTOR = 4
_SKEW_ROW_THRESHOLD = 1000


def run_archive(log: DataFrame, output_dir: str) -> DataFrame:
    """Merge deduplicated sightings into the date-partitioned ``archive`` and summarise the whole archive.

    Only partitions with new data are rewritten, and no archived rows are removed. Invalid rows are appended to
    ``archive_quarantine``, partitioned by received date. Replays are idempotent: rows that match stored rows,
    including their ``received_at``, are treated as the same load and have no effect.
    """
    spark = log.sparkSession
    with persisted(_count_log_rows(log)) as row_counts:
        bucket_counts = row_counts.filter("unusable IS NULL")
        invalid = row_counts.filter("unusable IS NOT NULL").withColumn(
            "copy", explode(sequence(lit(1), "count"))
        )
        run_concurrently(
            spark,
            lambda: _merge_sightings(log, bucket_counts, output_dir),
            lambda: _add_to_quarantine(
                invalid.select("unusable.*"), f"{output_dir}/archive_quarantine"
            ),
        )
    return (
        read_archive(spark, output_dir)
        .groupBy("seen_date")
        .agg(
            F.count("*").alias("kept"),
            F.sum(col("copies") - 1).alias("dropped"),
            count_distinct("mac").alias("devices"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
    )


def read_archive(
    spark: SparkSession, output_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Read the sightings written by ``run_archive``, scanning only partitions from ``first`` to ``last`` inclusive."""
    archive = _read_or_empty(spark, f"{output_dir}/archive", _ARCHIVE_SCHEMA).drop(
        "digest"
    )
    return archive.filter(col("seen_date").between(first.isoformat(), last.isoformat()))


def _count_log_rows(log: DataFrame) -> DataFrame:
    """Count sightings per date and bucket, and occurrences of each invalid row (``unusable``), in a single scan."""
    seen_date = when(
        is_sighting(), day_to_date(epoch_day(col("seen_time").try_cast("bigint")))
    )
    invalid = when(isnull("seen_date"), struct(*LOG_FIELDS.values(), "received_at"))
    return (
        log.withColumn("seen_date", seen_date)
        .groupBy("seen_date", _hash_bucket(), invalid.alias("unusable"))
        .count()
    )


def _merge_sightings(log: DataFrame, bucket_counts: DataFrame, output_dir: str) -> None:
    """Rewrite the partitions that ``log`` changes. ``bucket_counts`` has its sighting count per date and bucket."""
    spark = log.sparkSession
    journal = f"{output_dir}/archive_journal"
    if (
        has_success_marker(spark, journal)
        and not _read_or_empty(spark, journal, _ARCHIVE_SCHEMA).isEmpty()
    ):
        _publish(spark, journal, output_dir)

    merged, merged_bucket_counts = _union_stored_rows(
        _parse_incoming_sightings(log), bucket_counts, output_dir
    )
    with persisted(_flag_unique_rows(merged, merged_bucket_counts)) as flagged:
        stored_count = zeroifnull(F.max("copies"))
        batch_count = count_if(isnull("copies"))
        duplicate_counts = (
            flagged.filter("NOT came_once")
            .groupBy(*_DEDUP_KEYS, "received_at", "came_once")
            .agg(
                greatest(stored_count, batch_count).alias("copies"),
                (batch_count > stored_count).alias("gains"),
            )
        )
        unique_rows = flagged.filter("came_once").withColumn("copies", lit(1))
        is_changed_date = _changed_dates_filter(flagged, duplicate_counts)
        if is_changed_date is None:
            return
        write_table(
            duplicate_counts.drop("gains")
            .unionByName(unique_rows)
            .filter(is_changed_date),
            journal,
        )
    # Unpersist before publishing: after a write to one of the cache's source tables, Spark would replan the cache
    # while the other write is still running.
    _publish(spark, journal, output_dir)


def _changed_dates_filter(
    flagged: DataFrame, duplicate_counts: DataFrame
) -> Column | None:
    """Build a predicate for the dates with new data, or return None if there are none.

    A new unique sighting is enough to mark a date as changed, so ``duplicate_counts`` is evaluated only for the rest.
    """
    seen_date = col("seen_date")
    is_new = col("came_once") & isnull("copies")
    dates = flagged.groupBy(seen_date).agg(bool_or(is_new)).collect()
    changed_dates = [day for day, has_new in dates if has_new]
    changed_rows = duplicate_counts.filter(
        seen_date.isin([day for day, has_new in dates if not has_new])
    ).filter("gains")
    if not changed_dates and changed_rows.isEmpty():
        return None
    return seen_date.isin(changed_dates) | _date_partition_filter(
        changed_rows, "seen_date"
    )


def _parse_incoming_sightings(log: DataFrame) -> DataFrame:
    """Extract sightings and add ``seen_date``, plus a ``digest`` where the typed values differ from the raw text."""
    sightings = extract_sightings(log.withColumn("text", struct(*LOG_FIELDS.values())))
    digest = when(col("text") != _typed_columns_as_strings(), _text_digest(col("text")))
    return sightings.withColumns(
        {"digest": digest, "seen_date": day_to_date(epoch_day("t"))}
    )


def _union_stored_rows(
    incoming: DataFrame, bucket_counts: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Union a load and its ``bucket_counts`` with the stored rows for its dates. Only stored rows have ``copies``."""
    archived = _read_matching_partitions(
        bucket_counts, "seen_date", f"{output_dir}/archive", _ARCHIVE_SCHEMA
    )
    receipts = _read_matching_partitions(
        bucket_counts, "seen_date", f"{output_dir}/archive_receipts", _ARCHIVE_SCHEMA
    )
    # An archive may have a digest on every row. Null out redundant digests so those rows still match their duplicates.
    required_digest = when(
        col("digest") != _text_digest(_typed_columns_as_strings()), col("digest")
    )
    stored = (
        archived.withColumn("copies", lit(1))
        .unionByName(receipts)
        .withColumn("digest", required_digest)
    )
    return (
        stored.unionByName(incoming, allowMissingColumns=True).select(
            *_DEDUP_KEYS, "received_at", "copies"
        ),
        stored.select(_hash_bucket(), lit(1).alias("count")).unionByName(
            bucket_counts.select("bucket", "count")
        ),
    )


def _flag_unique_rows(df: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Flag rows known to be unique, so that only the rest need a second shuffle to count duplicates.

    Repartitioning also co-locates each device's rows, which improves compression. A skewed bucket, such as one with
    a burst of duplicates, would overload a window task. Its rows are left unflagged and counted later using
    map-side partial aggregation.
    """
    bucket_totals = dict(bucket_counts.groupBy("bucket").sum("count").collect())
    skew_threshold = max(
        _SKEW_FACTOR * sum(bucket_totals.values()) / _NUM_BUCKETS, _SKEW_ROW_THRESHOLD
    )
    is_skewed = _hash_bucket().isin(
        [bucket for bucket, count in bucket_totals.items() if count > skew_threshold]
    )
    is_unique = F.count("*").over(Window.partitionBy(*_DEDUP_KEYS)) == 1
    flagged = (
        df.filter(~is_skewed)
        .repartition(*_DEVICE_DAY_KEYS)
        .withColumn("came_once", is_unique)
    )
    return flagged.unionByName(df.filter(is_skewed).withColumn("came_once", lit(False)))


def _hash_bucket() -> Column:
    return pmod(xxhash64(*_DEVICE_DAY_KEYS), _NUM_BUCKETS).alias("bucket")


def _typed_columns_as_strings() -> Column:
    name_pairs = zip(SIGHTING_COLUMNS, LOG_FIELDS.values())
    return struct(
        *(col(column).cast("string").alias(field) for column, field in name_pairs)
    )


def _text_digest(text: Column) -> Column:
    return unhex(sha2(to_json(text), 256)).substr(1, 16)


def _publish(spark: SparkSession, journal: str, output_dir: str) -> None:
    """Overwrite the date partitions staged in the journal, then truncate the journal."""

    def overwrite_partitions(df: DataFrame, table_name: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        writer = df.hint("rebalance", "seen_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{output_dir}/{table_name}", mode="overwrite", partitionBy="seen_date"
        )

    staged = _read_or_empty(spark, journal, _JOURNAL_SCHEMA)
    is_unique = col("came_once").eqNullSafe(True)
    unique_rows = staged.filter(is_unique).drop("came_once")
    receipts = staged.filter(~is_unique).drop("came_once")
    agg_exprs = F.min("received_at").alias("received_at"), F.sum("copies").alias(
        "copies"
    )
    with persisted(receipts.groupBy(*_DEDUP_KEYS).agg(*agg_exprs)) as aggregated:
        deduped = unique_rows.unionByName(aggregated)
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*_DEDUP_KEYS).alias("sighting")
        duplicate_keys = aggregated.filter("copies > 1").select(join_key)
        duplicates = join_skew_aware(
            receipts.select("*", join_key), duplicate_keys, "sighting", "left_semi"
        ).drop("sighting")
        run_concurrently(
            spark,
            lambda: overwrite_partitions(deduped, "archive"),
            lambda: overwrite_partitions(duplicates, "archive_receipts"),
        )
    write_table(create_empty_table(spark, _ARCHIVE_SCHEMA), journal)


def _add_to_quarantine(invalid: DataFrame, path: str) -> None:
    incoming = invalid.select(
        *LOG_FIELDS.values(),
        "received_at",
        to_date("received_at").alias("received_date"),
    )
    stored = _read_matching_partitions(
        incoming, "received_date", path, _QUARANTINE_SCHEMA
    )
    with persisted(
        incoming.exceptAll(stored) if exists(invalid.sparkSession, path) else incoming
    ) as new_rows:
        if not new_rows.isEmpty():
            new_rows.hint("rebalance", "received_date").write.parquet(
                path, mode="append", partitionBy="received_date"
            )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_table(spark, schema)
    )


def _read_matching_partitions(
    df: DataFrame, partition_col: str, path: str, schema: str
) -> DataFrame:
    """Read the partitions whose dates appear in ``df``. ``df`` is scanned only if the table exists."""
    stored = _read_or_empty(df.sparkSession, path, schema)
    return (
        stored.filter(_date_partition_filter(df, partition_col))
        if exists(df.sparkSession, path)
        else stored
    )


def _date_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build an IN filter on the dates in ``df`` for partition pruning. Collects only one value per calendar date."""
    return col(partition_col).isin(
        [day for (day,) in df.select(partition_col).distinct().collect()]
    )


def archive_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the probe log, archive it by date and summarise each partition.

    Returns one row per seen_date: rows kept, duplicates dropped, distinct devices, first_t and last_t.
    Partitioning lets downstream jobs read only the dates they need.
    """
    return run_archive(
        read_table(spark, data_dir, "probe_log"), new_scratch_path(spark, "archive")
    )
