"""Reports updated incrementally from a stream of visit records, counting every row regardless of lateness.

With unbounded lateness, history can never be evicted. To keep the cost of a micro-batch proportional to the data
it affects, history is either looked up by key in the state store or read from individual day partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from storetide.functions.clock import day_to_date, epoch_day, epoch_seconds, floor_to
from storetide.functions.stays import is_bounce
from storetide.operators.changes import compute_new_returning_deltas
from storetide.operators.neighbours import with_overlapping_blocks
from storetide.plans.records import filter_entry_records, load_records
from storetide.rules import FIVE_MINUTES, MINUTE
from storetide.sources.keyed_table import KeyedTable
from storetide.sources.scratch import new_scratch_path
from storetide.sources.tables import read_table
from storetide.streaming.replay import ReplayFeed, replay
from storetide.streaming.sinks import start_table_updates

_LANES = 64


def get_bucket_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_bounces_and_departures``."""
    schema = "time bigint, visit_num bigint, jump_num bigint, jump_rate double, leave_num bigint"
    return KeyedTable(spark, f"{output_dir}/buckets", schema, ["time"])


def start_bounces_and_departures(
    records: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain arrival, bounce and departure counts in five-minute tumbling windows."""
    table = get_bucket_table(records.sparkSession, output_dir)
    buckets_df = (
        records.selectExpr(
            "stay_time", "stack(2, in_time, true, out_time, false) AS (t, arrives)"
        )
        .filter(col("t").isNotNull())
        .groupBy(floor_to("t", FIVE_MINUTES).alias("time"))
        .agg(
            count_if("arrives").alias("visit_num"),
            count_if(col("arrives") & is_bounce()).alias("jump_num"),
            count_if(~col("arrives")).alias("leave_num"),
        )
        .withColumn("jump_rate", try_divide("jump_num", "visit_num"))
    )
    return [start_table_updates(table, buckets_df, table.commit, every)]


def get_new_returning_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_new_returning``."""
    schema = "visit_date date, new_num bigint, old_num bigint"
    return KeyedTable(spark, f"{output_dir}/new_returning", schema, ["visit_date"])


def start_new_returning(
    records: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain daily counts of new and returning customers.

    The state store holds each MAC's visit dates with the timestamp of the micro-batch that added them, and emits only
    the MACs that gain a date. A late entry can therefore move a first visit date earlier. Rows are first deduplicated
    by MAC and date, with a salt to spread hot keys, which bounds the state per MAC to salt buckets times dates.
    """
    table = get_new_returning_table(records.sparkSession, output_dir)
    salt = (spark_partition_id() % _LANES).alias("lane")

    def get_distinct_dates(arrivals: Column) -> Column:
        return sort_array(array_distinct(arrivals["date"]))

    prior_arrivals = F.filter(
        "arrivals", lambda arrival: arrival["batch_time"] != current_timestamp()
    )
    customers_df = (
        filter_entry_records(records)
        .select("mac", day_to_date("day").alias("date"), salt)
        .dropDuplicates()
        .withColumn("batch_time", current_timestamp())
        .groupBy("mac")
        .agg(collect_set(struct("date", "batch_time")).alias("arrivals"))
        .select(
            get_distinct_dates(col("arrivals")).alias("dates"),
            get_distinct_dates(prior_arrivals).alias("former_dates"),
        )
    )
    return [
        start_table_updates(
            table,
            customers_df,
            lambda batch_id, batch_df: table.add(
                batch_id, compute_new_returning_deltas(batch_df)
            ),
            every,
        )
    ]


def get_entry_rate_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``start_entry_rate``."""
    schema = "shop_id bigint, time bigint, num bigint, flow bigint, in_rate double"
    return KeyedTable(spark, f"{output_dir}/entry_rates", schema, ["shop_id", "time"])


def start_entry_rate(
    records: DataFrame, flow: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the entry rate for each shop and minute with a flow count. Either stream may run ahead of the other.

    Both streams are written to one ``timeline`` table, where rows with a MAC are entries and rows without one are
    flow counts. Each micro-batch recomputes the minutes it affects, reading only the relevant shops and days.
    """
    spark = records.sparkSession
    day = epoch_day("t").alias("day")
    entry_rate_table = get_entry_rate_table(spark, output_dir)
    schema = "shop_id bigint, day bigint, t bigint, mac string, num bigint"
    timeline = KeyedTable(
        spark,
        f"{output_dir}/timeline",
        schema,
        ["shop_id", "day", "t", "mac", "num"],
        col("day"),
    )

    def upsert_entry_rates(batch_id: int, batch_df: DataFrame) -> None:
        timeline.commit(batch_id, batch_df.distinct().select("*", day))
        changes_df = timeline.changes(batch_id).select(
            *timeline.keys, lit(True).alias("is_fresh")
        )
        affected_days = array(
            epoch_day(col("t") - MINUTE), epoch_day(col("t") + MINUTE)
        )
        affected_keys_df = changes_df.select(
            "shop_id", explode(affected_days).alias("day")
        ).distinct()
        existing_df = timeline.read(
            before=batch_id, matching=affected_keys_df
        ).withColumn("is_fresh", lit(False))
        entry_rate_table.commit(
            batch_id, _find_affected_minutes(existing_df.unionByName(changes_df))
        )

    entries_df = filter_entry_records(records).selectExpr(
        "shop_id", "in_time AS t", "mac"
    )
    combined_df = entries_df.unionByName(
        flow.selectExpr("shop_id", "flow_time AS t", "num"), allowMissingColumns=True
    )
    return [
        start_table_updates(entry_rate_table, combined_df, upsert_entry_rates, every)
    ]


def _find_affected_minutes(timeline: DataFrame) -> DataFrame:
    """Compute entry rates for the flow count minutes that contain an entry and a row from the current micro-batch.

    These one-minute windows may start at any second and can overlap.
    """
    minute_window = (
        Window.partitionBy("shop_id", "block").orderBy("t").rangeBetween(0, MINUTE - 1)
    )
    per_second_df = timeline.groupBy("shop_id", "t").agg(
        count_distinct("mac").alias("entries"),
        F.max("num").alias("flow"),
        F.max(isnull("mac")).alias("is_counted"),
        F.max("is_fresh").alias("is_fresh"),
    )
    return (
        with_overlapping_blocks(per_second_df, look_ahead=MINUTE - 1)
        .withColumns(
            {
                "num": F.sum("entries").over(minute_window),
                "is_touched": F.max("is_fresh").over(minute_window),
            }
        )
        .filter("owned AND is_counted AND is_touched AND num > 0")
        .select(
            "shop_id",
            col("t").alias("time"),
            "num",
            "flow",
            try_divide("num", "flow").alias("in_rate"),
        )
    )


def _load_record_feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplayFeed:
    return ReplayFeed(
        load_records(spark, data_dir),
        epoch_seconds("loaded_at"),
        ["in_time", "stay_time", *columns],
    )


def stream_bounce_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute bounce and departure metrics incrementally from the visit stream.

    Returns one row per tumbling window start time: visit_num, jump_num and jump_rate for arrivals,
    and leave_num for departures.
    """
    output_dir = new_scratch_path(spark, "live-buckets")
    replay(
        partial(start_bounces_and_departures, output_dir=output_dir),
        _load_record_feed(spark, data_dir, "out_time"),
    )
    return get_bucket_table(spark, output_dir).read()


def stream_new_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new and returning customers incrementally from the visit stream.

    Returns one row per visit_date with an entry, across all shops: new_num and old_num. Customers are
    classified by visit date, regardless of load order.
    """
    output_dir = new_scratch_path(spark, "live-customers")
    replay(
        partial(start_new_returning, output_dir=output_dir),
        _load_record_feed(spark, data_dir, "mac", "shop_id"),
    )
    return get_new_returning_table(spark, output_dir).read()


def stream_entry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry rate per shop and minute incrementally from the visit and flow count streams.

    Returns one row per shop_id and start time of a minute with a flow count and at least one entry:
    num (the entry count), flow and in_rate.
    """
    output_dir = new_scratch_path(spark, "live-entry-rate")
    flow_df = read_table(spark, data_dir, "people_flow")
    feeds = _load_record_feed(spark, data_dir, "mac", "shop_id"), ReplayFeed(
        flow_df, col("flow_time"), flow_df.columns
    )
    replay(partial(start_entry_rate, output_dir=output_dir), *feeds)
    return get_entry_rate_table(spark, output_dir).read()
