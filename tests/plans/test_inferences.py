"""Test inference and imputation of missing data against held-out values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from storetide.plans.customers.retention import estimate_time_to_return
from storetide.plans.probes.calibration import fit_path_loss, estimate_ranges_from_rssi
from storetide.plans.probes.placement import infer_probe_shops
from storetide.plans.records import (
    load_records,
    load_sightings,
    extract_ranged_sightings,
)
from storetide.plans.shops.flow import impute_missing_flow, deduplicate_flow
from storetide.rules import DAY
from storetide.sources.tables import read_table
from tests.builders import make_visit_record, make_input_df
from tests.support import collect_sorted_rows


def is_in_hash_sample(column):
    return pmod(xxhash64(column), 5) == 0


def test_infers_correct_shops_for_held_out_probes(spark, sample_dir):
    probes = read_table(spark, sample_dir, "probes")
    expected_shops = dict(
        collect_sorted_rows(
            probes.filter(is_in_hash_sample("probe_id")).dropna(subset="shop_id"),
            "probe_id",
            "shop_id",
        )
    )
    predictions = infer_probe_shops(
        load_sightings(spark, sample_dir), probes.filter(~is_in_hash_sample("probe_id"))
    )
    inferred_shops = dict(
        collect_sorted_rows(
            predictions.filter(
                col("probe_id").isin(*expected_shops) & (col("votes") >= 10)
            ),
            "probe_id",
            "shop_id",
        )
    )
    assert inferred_shops.items() <= expected_shops.items()
    assert len(inferred_shops) >= 0.7 * len(expected_shops)


def test_estimated_ranges_approximate_measured_ranges(spark, sample_dir):
    log = read_table(spark, sample_dir, "probe_log")
    holdout = extract_ranged_sightings(
        log.filter(is_in_hash_sample("seen_time"))
    ).withColumn("measured", col("range_m"))
    estimated = estimate_ranges_from_rssi(
        holdout.filter("measured > 0"),
        fit_path_loss(log.filter(~is_in_hash_sample("seen_time"))),
    )
    assert estimated.agg(expr("median(abs(range_m / measured - 1))")).first()[0] < 0.3


def test_imputed_flow_total_approximates_held_out_total(spark, sample_dir):
    flow = read_table(spark, sample_dir, "people_flow")
    imputed = impute_missing_flow(
        load_records(spark, sample_dir), flow.filter(~is_in_hash_sample("flow_time"))
    )
    observed = (
        deduplicate_flow(flow)
        .withColumnRenamed("flow", "counted")
        .filter("counted > 0")
    )
    totals = (
        imputed.filter("is_estimated")
        .join(observed, ["shop_id", "time"])
        .agg(F.sum("flow"), F.sum("counted"))
    )
    estimated, actual = totals.first()
    assert estimated == pytest.approx(actual, rel=0.1)


def test_time_to_return_counts_customers_as_at_risk_until_censored():
    days_by_mac = {"back-after-2": [0, 2], "back-after-9": [1, 10], "not-yet": [7]}
    records = make_input_df(
        "visit_records",
        [
            make_visit_record(mac, day * DAY, 60)
            for mac in days_by_mac
            for day in days_by_mac[mac]
        ],
    )
    curve = estimate_time_to_return(
        records, make_input_df("shops", [(1, "Corner", None, None, "food")])
    )
    assert collect_sorted_rows(curve) == [
        ("food", 2, 4, 1, 0.25),
        ("food", 9, 1, 1, 1.0),
    ]
