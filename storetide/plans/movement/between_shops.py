"""Customer overlap and transitions between shops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, epoch_day, floor_div
from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.operators.joins import join_skew_aware, repartition_for_fanout
from storetide.operators.neighbours import with_previous
from storetide.operators.pagerank import pagerank
from storetide.operators.sessions import merge_intervals
from storetide.plans.customers.residents import find_residents
from storetide.plans.records import (
    extract_entries,
    extract_entry_intervals,
    filter_entry_records,
    load_records,
)
from storetide.rules import MINUTE
from storetide.sources.scratch import materialize
from storetide.sources.tables import read_table


def compute_customer_overlap(
    records: DataFrame, shops: DataFrame, chunk_size: int = 32
) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each pair of shops in a mall that share customers.

    To avoid generating pairs per customer, customers are first grouped by the set of shops they visited
    in a mall. Only distinct sets are exploded, and every pair of shops they produce appears in the result.
    Large sets, such as that of a MAC seen everywhere, are split across tasks in chunks of ``shop_a`` values.
    """
    shop_malls = shops.filter(col("mall_id").isNotNull()).select("shop_id", "mall_id")
    chunks = (
        filter_entry_records(records)
        .join(shop_malls, "shop_id")
        .groupBy("mac", "mall_id")
        .agg(sort_array(collect_set("shop_id")).alias("known"))
        .groupBy("mall_id", "known")
        .agg(count("*").alias("customers"))
        .withColumn("start", explode(sequence(lit(1), size("known"), lit(chunk_size))))
        .select(
            "mall_id",
            "customers",
            F.slice("known", "start", size("known")).alias("known"),
        )
    )
    # Each shop is also paired with itself; the self-pair holds its total customer count.
    shop_customer_count = F.max(when(col("shop_a") == col("shop_b"), col("shared")))
    return (
        repartition_for_fanout(chunks, "known")
        .select(
            "*", posexplode(F.slice("known", 1, chunk_size)).alias("position", "shop_a")
        )
        .withColumn(
            "shop_b", explode(F.slice("known", col("position") + 1, size("known")))
        )
        .groupBy("shop_a", "shop_b", "mall_id")
        .agg(F.sum("customers").alias("shared"))
        .select(
            "shop_a",
            "shop_b",
            "mall_id",
            shop_customer_count.over(Window.partitionBy("shop_a")).alias("customers_a"),
            shop_customer_count.over(Window.partitionBy("shop_b")).alias("customers_b"),
            "shared",
        )
        .filter(col("shop_a") < col("shop_b"))
        .withColumn("jaccard", expr("shared / (customers_a + customers_b - shared)"))
    )


def compute_mall_trips(
    records: DataFrame, shops: DataFrame, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize customer entries into trips and aggregate them per mall and date.

    Consecutive stops in a trip are at most ``max_gap`` seconds apart. The placeholder MAC and residents
    of any shop in a mall are excluded from that mall's trips.
    """
    shop_malls = shops.filter(col("mall_id").isNotNull()).select("shop_id", "mall_id")
    residents = (
        find_residents(records)
        .join(shop_malls, "shop_id")
        .select("mall_id", "mac", lit(True).alias("works"))
        .distinct()
    )
    stops = join_skew_aware(
        extract_entry_intervals(records).join(shop_malls, "shop_id"),
        residents,
        ["mall_id", "mac"],
        "left",
    )
    is_customer = col("works").isNull() & (col("mac") != PLACEHOLDER_MAC)
    stop_flag = is_customer.cast("int").alias("stops")
    stops = materialize(
        stops.select("mall_id", "mac", "in_time", "out_time", stop_flag), "stops"
    )
    return (
        merge_intervals(
            stops.filter("stops = 1"), ["mall_id", "mac"], max_gap, totals=["stops"]
        )
        .unionByName(
            stops.filter("stops = 0").select("mall_id", "in_time"),
            allowMissingColumns=True,
        )
        .groupBy("mall_id", day_to_date(epoch_day("in_time")).alias("visit_date"))
        .agg(
            count("stops").alias("trips"),
            count_if(col("stops") > 1).alias("multi_stop_trips"),
            avg("stops").alias("avg_stops"),
            avg("stay_time").alias("avg_trip_seconds"),
            count_if(isnull("stops")).alias("removed_entries"),
        )
    )


def get_entries_with_previous_shop(records: DataFrame) -> DataFrame:
    """Return each entry's mac and to_shop, with the from_shop and seconds since the device's previous entry that day."""
    lagged = with_previous(
        extract_entries(records),
        ["mac", "day"],
        ["in_time", "shop_id"],
        floor_div("in_time", MINUTE),
    )
    return lagged.select(
        "mac",
        col("previous.shop_id").alias("from_shop"),
        col("shop_id").alias("to_shop"),
        (col("in_time") - col("previous.in_time")).alias("seconds"),
    )


def compute_shop_transitions(records: DataFrame) -> DataFrame:
    """Aggregate transitions per ordered shop pair: count, distinct devices, mean seconds and outbound share."""
    return (
        get_entries_with_previous_shop(records)
        .filter(col("from_shop") != col("to_shop"))
        .groupBy("from_shop", "to_shop")
        .agg(
            count("*").alias("moves"),
            count_distinct("mac").alias("devices"),
            avg("seconds").alias("avg_seconds"),
        )
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_shop"))
        )
    )


def compute_shop_pagerank(records: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted in-degree, out-degree and PageRank on the transition graph for each shop with an entry."""
    # Keep non-transition entries with a null source so that every shop appears in the graph.
    source = nullif("from_shop", "to_shop").alias("source")
    by_edge = (
        get_entries_with_previous_shop(records)
        .select(source, col("to_shop").alias("target"))
        .groupBy("source", "target")
    )
    graph = materialize(by_edge.agg(count("source").alias("weight")), "shop-graph")
    degrees = (
        graph.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
        )
        .groupBy("node")
        .agg(*sum_columns("moves_in", "moves_out"))
    )
    nodes = graph.select(col("target").alias("node")).distinct()
    scores = pagerank(nodes, graph.filter(col("source").isNotNull()), damping)
    return degrees.join(scores, "node").withColumnRenamed("node", "shop_id")


def shop_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of shops in a mall.

    One row per mall_id, shop_a and shop_b, where shop_a < shop_b: customers_a, customers_b, shared and jaccard.
    Pairs with no shared customers are omitted.
    """
    return compute_customer_overlap(
        load_records(spark, data_dir), read_table(spark, data_dir, "shops")
    )


def mall_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mall's daily shopping trips, including their duration and number of stops.

    One row per mall_id and visit_date: trips, multi_stop_trips, avg_stops and avg_trip_seconds. Summing shop
    entries instead would count a shopper once per stop. Entries from staff, fixed equipment and the
    placeholder MAC are reported separately as removed_entries.
    """
    return compute_mall_trips(
        load_records(spark, data_dir), read_table(spark, data_dir, "shops")
    )


def shop_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize same-day customer transitions between shops.

    One row per from_shop and to_shop: moves, devices, avg_seconds between the two arrivals, and the share
    of all transitions out of from_shop.
    """
    return compute_shop_transitions(load_records(spark, data_dir))


def shop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anchor shops by running PageRank over customer transitions.

    One row per shop_id with an entry: moves_in, moves_out and its PageRank score. The scores sum to 1.
    """
    return compute_shop_pagerank(load_records(spark, data_dir))
