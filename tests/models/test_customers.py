"""Tests for customer segmentation, return prediction and device classification on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from storetide.models.device_kinds import (
    DEFAULT_KIND,
    classify_device_kind,
    classify_devices,
)
from storetide.models.returns import predict_return, predict_return_probabilities
from storetide.models.segments import customer_segments, segment_customers
from storetide.rules import DAY, HOUR
from tests.builders import MONDAY, to_naive_timestamp, make_visit_record, make_input_df
from tests.support import collect_sorted_rows

INVALID_RECORDS = [
    make_visit_record(None, MONDAY, 60),
    make_visit_record("passer-by", MONDAY, 0),
    ("untimed", None, None, 60, 1, to_naive_timestamp(0)),
]


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed_metrics(spark):
    """Observe metrics to make the session non-serializable, so a model that still references it fails in every task."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def compute_auc(predictions):
    ranks = predictions.p_return.rank()
    n_positives = predictions.returned.sum()
    return (ranks[predictions.returned].mean() - (n_positives + 1) / 2) / (
        len(predictions) - n_positives
    )


def test_segments_are_compact_and_customers_map_to_nearest_centroid(spark, sample_dir):
    customers = customer_segments(spark, sample_dir).toPandas()
    features = np.log(
        np.column_stack([customers.visits, customers.avg_stay, 1 + customers.idle_days])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


def test_synthetic_segments_are_recovered_and_numbered_by_visit_frequency():
    profiles = [(1, 30, 1), (3, 5000, 5), (9, 30, 60), (27, 900, 50)]
    visits = [
        make_visit_record(
            f"{segment}-{n}", MONDAY + day * DAY + visit * HOUR, dwell_time + n
        )
        for segment, (count, dwell_time, day) in enumerate(profiles)
        for n in range(10)
        for visit in range(count)
    ]
    actual = collect_sorted_rows(
        segment_customers(make_input_df("visit_records", visits * 2 + INVALID_RECORDS)),
        "mac",
        "visits",
        "segment",
    )
    assert actual == [
        (f"{segment}-{n}", profile[0], segment)
        for segment, profile in enumerate(profiles)
        for n in range(10)
    ]


@pytest.mark.parametrize("stays, segments", [([60, 60], [0, 0]), ([60, 900], [0, 1])])
def test_handles_fewer_distinct_profiles_than_segments(stays, segments):
    visits_df = make_input_df(
        "visit_records",
        [
            make_visit_record(str(n), MONDAY, dwell_time)
            for n, dwell_time in enumerate(stays)
        ],
    )
    assert [
        row[-1] for row in collect_sorted_rows(segment_customers(visits_df))
    ] == segments


def test_return_predictions_have_high_auc_and_are_calibrated(spark, sample_dir):
    predictions = predict_return(spark, sample_dir).toPandas()
    assert compute_auc(predictions) >= 0.8
    assert predictions.p_return.between(0, 1).all()
    assert predictions.p_return.mean() == pytest.approx(
        predictions.returned.mean(), abs=0.1
    )


def test_visits_after_cutoff_do_not_leak_into_return_probabilities():
    rng = random.Random(3)
    visit_rates = {f"mac{n}": rng.choice([0.01, 0.3]) for n in range(300)}
    history = [
        make_visit_record(mac, MONDAY + day * DAY, 60)
        for mac in visit_rates
        for day in range(57)
        if rng.random() < visit_rates[mac]
    ]

    def predict_with_holdout(returning_macs):
        holdout_visits = [
            make_visit_record(mac, MONDAY + 70 * DAY, 60) for mac in returning_macs
        ]
        visits_df = make_input_df(
            "visit_records", history + holdout_visits + INVALID_RECORDS
        )
        return (
            predict_return_probabilities(visits_df, holdout_days=14)
            .orderBy("mac")
            .toPandas()
        )

    with_returns = predict_with_holdout(
        mac for mac in visit_rates if visit_rates[mac] > 0.1
    )
    without_returns = predict_with_holdout(["stranger"])
    assert compute_auc(with_returns) > 0.95 and not without_returns.returned.any()
    assert with_returns.past_visits.sum() == len(history)
    assert list(with_returns.p_return) == pytest.approx(
        list(without_returns.p_return), abs=1e-6
    )


def test_return_probability_defaults_to_half_with_insufficient_history():
    visits_df = make_input_df(
        "visit_records",
        [
            make_visit_record("a", MONDAY, 60),
            make_visit_record("a", MONDAY + 14 * DAY, 60),
            *INVALID_RECORDS,
        ],
    )
    assert collect_sorted_rows(
        predict_return_probabilities(visits_df, holdout_days=14)
    ) == [("a", 1, True, 0.5)]


def test_held_out_devices_have_high_per_class_recall(spark, large_dir):
    held_out_df = classify_device_kind(spark, large_dir).where("held_out")
    recall = avg((col("known_kind") == col("predicted_kind")).cast("int"))
    recall_by_kind = dict(
        collect_sorted_rows(held_out_df.groupBy("known_kind").agg(recall))
    )
    assert set(recall_by_kind) == {"shopper", "staff", "fixture"}
    assert min(recall_by_kind.values()) >= 0.8


def test_training_excludes_held_out_and_conflicting_labels():
    dwell_times = {"shopper": 300, "staff": 8 * HOUR, "fixture": 23 * HOUR}
    kind_by_mac = {f"{kind}-{n:x}": kind for kind in dwell_times for n in range(16)}
    visits = [
        make_visit_record(mac, MONDAY + day * DAY, dwell_times[kind])
        for mac, kind in kind_by_mac.items()
        for day in range(3)
    ]
    labels = [
        (mac, "decoy" if mac[-1] in "0123" else kind)
        for mac, kind in kind_by_mac.items()
    ] * 2
    labels += [("staff-f", "shopper"), ("never seen", "ghost")]
    devices_df = classify_devices(
        make_input_df("visit_records", visits + INVALID_RECORDS),
        make_input_df("device_labels", labels),
        "0123",
    )
    assert dict(collect_sorted_rows(devices_df, "mac", "predicted_kind")) == kind_by_mac
    assert collect_sorted_rows(
        devices_df.where("known_kind IS NULL"), "mac", "held_out"
    ) == [("staff-f", False)]


@pytest.mark.parametrize(
    "labels, kind", [([], DEFAULT_KIND), ([("a", "staff")], "staff")]
)
def test_classifies_devices_with_zero_or_one_label(labels, kind):
    visits_df = make_input_df(
        "visit_records",
        [make_visit_record("a", MONDAY, 60), make_visit_record("", MONDAY, 600)],
    )
    assert (
        collect_sorted_rows(
            classify_devices(visits_df, make_input_df("device_labels", labels)),
            "predicted_kind",
        )
        == [(kind,)] * 2
    )
