"""Test query scalability by checking physical plans and the handling of skewed keys."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, pmod, when, xxhash64

from storetide.catalog import QUERIES
from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.jobs.nightly import run_shop_days
from storetide.operators.pagerank import pagerank
from storetide.rules import DAY
from storetide.session import default_settings
from storetide.sources.schemas import TABLE_SCHEMAS
from storetide.sources.tables import read_table, read_table_at, read_table_stream_at
from storetide.streaming.live_reports import start_entry_rate, start_new_returning
from storetide.streaming.sinks import await_all
from tests.builders import make_arrow_table, make_visit_record
from tests.support import max_shuffle_records_read, total_input_records

# Expected (scan, shuffle) counts for the core queries; neither may grow with the number of days or devices.
PLAN_BUDGETS = {
    "probe_observations": (1, 0),
    "visits": (1, 2),
    "visits_compat": (1, 2),
    "shop_visits": (2, 2),
    "base_day": (1, 5),
    "bounce_per_5min": (1, 5),
    "departures_per_5min": (1, 5),
    "entry_rate_per_minute": (2, 4),
    "gap_sensitivity": (1, 3),
    "range_cutoff_footfall": (1, 3),
}

# Queries that sort or join rows per device or shop, mapped to their input table.
ORDERED_BY_KEY = {
    **dict.fromkeys(
        [
            "base_day",
            "visits_compat",
            "shop_visits",
            "entry_rate_per_minute",
            "zone_paths",
        ],
        "probe_log",
    ),
    **dict.fromkeys(
        ["visit_cycle", "shop_transitions", "shop_peak_occupancy", "customer_rollup"],
        "visit_records",
    ),
    **dict.fromkeys(
        ["stay_duration_profile", "top_customers_per_shop", "audit_visit_records"],
        "visit_records",
    ),
}


def get_physical_plan(df, capsys):
    """Return the physical plan, including subqueries, with adaptive query execution disabled."""
    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_stay_within_budget(spark, sample_dir, capsys, name):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(QUERIES[name](spark, sample_dir), capsys),
        re.MULTILINE,
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == PLAN_BUDGETS[name]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    plan = get_physical_plan(QUERIES["base_day"](spark, sample_dir), capsys)
    assert "ReadSchema: struct<mac:string,seen_time:string>" in plan
    assert "GreaterThan(stay_time,0)" in get_physical_plan(
        QUERIES["visit_cycle"](spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if ".plans." in query.__module__]
)
def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, odd_dir, capsys, name
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name", ["extract_visits", "clean_uploads", "companion_groups", "customer_segments"]
)
def test_queries_leave_no_persisted_rdds(spark, odd_dir, name):
    QUERIES[name](spark, odd_dir)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.fixture(scope="module")
def skewed_dir(spark, large_dir, tmp_path_factory):
    """Write skewed tables with a third of the sightings and visits assigned to one MAC address in one shop."""
    data_dir = tmp_path_factory.mktemp("skewed")
    probe = read_table(spark, large_dir, "probes").dropna().first()
    hot_values = {
        "mac": PLACEHOLDER_MAC,
        "probe_id": probe.probe_id,
        "shop_id": probe.shop_id,
    }
    for table_name in TABLE_SCHEMAS:
        df = read_table(spark, large_dir, table_name)
        if table_name in ORDERED_BY_KEY.values():
            is_hot, key_columns = (
                pmod(xxhash64(*df.columns), 3) == 0,
                hot_values.keys() & df.columns,
            )
            df = df.withColumns(
                {
                    key: when(is_hot, hot_values[key]).otherwise(df[key])
                    for key in key_columns
                }
            )
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.fixture
def largest_share(wide, skewed_dir, metrics_of):
    """Return a function measuring a query's largest per-task shuffle read as a fraction of a skewed table's rows."""

    def measure_skew(query, table_name):
        task_metrics = metrics_of(
            lambda: query(wide, skewed_dir).write.format("noop").mode("append").save()
        )
        return (
            max_shuffle_records_read(task_metrics)
            / read_table(wide, skewed_dir, table_name).count()
        )

    return measure_skew


def test_skewed_data_overloads_one_task_when_repartitioned_by_mac(largest_share):
    assert (
        largest_share(
            lambda *args: read_table(*args, "probe_log").repartition("mac"), "probe_log"
        )
        > 1 / 3
    )


@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_hot_key_does_not_overload_any_task(largest_share, name):
    assert largest_share(QUERIES[name], ORDERED_BY_KEY[name]) < 0.1


def test_pagerank_distributes_hub_edges_across_tasks(wide, metrics_of):
    wide.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    wide.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    wide.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    nodes_df = wide.range(60_000, numPartitions=16).toDF("node")
    hub_and_ring_expr = (
        "stack(3, node, 0L, 0L, node, node, (node + 1) % 60000) AS (source, target)"
    )
    edges_df = nodes_df.selectExpr(hub_and_ring_expr, "1 AS weight")
    task_metrics = metrics_of(
        lambda: pagerank(nodes_df, edges_df, damping=0.1, tolerance=1e-3)
    )
    assert max_shuffle_records_read(task_metrics) < 60_000 / 2


def test_pagerank_driver_result_size_does_not_scale_with_graph_size(spark, metrics_of):
    def measure_max_result_size(size):
        nodes_df = spark.range(size).toDF("node")
        edges_df = nodes_df.selectExpr(
            "node AS source", f"explode(array(node div 2, node * 7 % {size})) AS target"
        )
        task_metrics = metrics_of(
            lambda: pagerank(
                nodes_df,
                edges_df.withColumn("weight", lit(1)),
                damping=0.1,
                tolerance=1e-3,
            )
        )
        return max(task["Result Size"] for task in task_metrics)

    assert measure_max_result_size(50_000) < 2 * measure_max_result_size(500)


def nightly_report(inbox, output):
    run_shop_days(read_table_at(SparkSession.active(), inbox, "visit_records"), output)
    for input_file in Path(inbox).iterdir():
        input_file.unlink()


def live_customers(inbox, output):
    await_all(
        start_new_returning(
            read_table_stream_at(SparkSession.active(), inbox, "visit_records"), output
        )
    )


def live_entry_rate(inbox, output):
    visits_stream = read_table_stream_at(SparkSession.active(), inbox, "visit_records")
    await_all(
        start_entry_rate(
            visits_stream,
            visits_stream.selectExpr("shop_id", "in_time AS flow_time", "9L AS num"),
            output,
        )
    )


@pytest.mark.parametrize("run", [nightly_report, live_customers, live_entry_rate])
def test_tenfold_history_adds_less_than_one_day_of_records_to_incremental_read(
    tmp_path, metrics_of, run
):
    def measure_records_read(days):
        input_dir = tmp_path / f"inbox{days}"
        output_dir = f"{tmp_path}/output{days}"

        def write_visits(day, start_times):
            visits = [
                make_visit_record(f"mac{n}", start, 60, loaded=day)
                for n, start in enumerate(start_times)
            ]
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS["visit_records"], visits),
                input_dir / f"{day}.parquet",
            )

        input_dir.mkdir()
        for day in range(days):
            write_visits(day, [day * DAY + 100 * n for n in range(1, 501)])
        run(str(input_dir), output_dir)
        write_visits(days, [555, days * DAY + 555])
        return total_input_records(metrics_of(lambda: run(str(input_dir), output_dir)))

    assert measure_records_read(30) < measure_records_read(3) + 500
