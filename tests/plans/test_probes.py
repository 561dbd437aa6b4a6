"""Test probe and MAC address queries against hand-computed results."""

from storetide.rules import DAY
from tests.builders import (
    MONDAY,
    to_naive_timestamp,
    date_for_day,
    make_log_row,
    make_visit_record,
)

MAC = "a4:00:00:00:00:0f"


def test_outages_are_gaps_over_two_hours_between_uploads_or_dataset_bounds(answer):
    upload_times = [
        ("p1", 0.9),
        ("p1", 7200.9),
        ("p1", 14_401),
        ("stranger", 7201),
        ("stranger", 14_402),
    ]
    uploads = [
        (upload_id, probe_id, to_naive_timestamp(t))
        for upload_id, (probe_id, t) in enumerate(upload_times)
    ]
    expected = [
        ("mute", 0, 14_402, 14_402, 2),
        ("p1", 7200, 14_401, 7201, 1),
        ("stranger", 0, 7201, 7201, None),
    ]
    expected += [("stranger", 7201, 14_402, 7201, None)]
    assert (
        answer("probe_outages", probe_uploads=uploads, probes=[("p1", 1), ("mute", 2)])
        == expected
    )


def test_probe_health_counts_delays_over_one_hour_as_late(answer):
    noon = MONDAY + DAY // 2
    log = [
        make_log_row("a", noon - delay, received=noon + 0.9)
        for delay in (-5, 10, 3600, 3601)
    ]
    log += [
        make_log_row("", noon, received=noon),
        make_log_row("a", "soon", None, received=noon + DAY),
    ]
    expected = [
        ("", date_for_day(1), 1, 1, 0, None, None, False),
        ("p1", date_for_day(0), 5, 1, 1, 10, 3601, True),
    ]
    assert answer("probe_health_daily", probe_log=log, probes=[("p1",)]) == expected


def test_footfall_map_floors_coordinates_and_deduplicates_normalized_macs(answer):
    readings = [
        (MAC, "3599"),
        ("A4-00-00-00-00-0F", "0"),
        ("a4000000000e", "3600"),
        ("a4", "0"),
        (MAC, "x"),
    ]
    probe_locations = [
        ("p1", (-0.005, 8.549)),
        ("p2", (-0.001, 8.541)),
        ("p3", (0.0, 0.0)),
        ("p4", (90.5, 0.0)),
        ("p5", None),
    ]
    uploads = [
        (
            1,
            probe_id,
            to_naive_timestamp(0),
            geo,
            [(*reading, "", "") for reading in readings],
        )
        for probe_id, geo in probe_locations
    ]
    assert answer("footfall_map", probe_uploads=uploads) == [
        (-1, 854, 0, 1, 2),
        (-1, 854, 3600, 1, 2),
    ]


def test_private_mac_is_identified_by_second_hex_digit(answer):
    macs = [MAC, "DA:00:00:00:00:01", "03:00:00:00:00:01", "da-00-00-00-00-01"]
    log = [make_log_row(mac, MONDAY) for mac in macs * 2] + [
        make_log_row(mac, MONDAY + DAY) for mac in (MAC, MAC.upper())
    ]
    assert answer("random_mac_share", probe_log=log) == [
        *(
            (date_for_day(0), "factory", 1, 0, 0.25),
            (date_for_day(0), "invalid", 1, 0, 0.25),
            (date_for_day(0), "private", 2, 0, 0.5),
        ),
        (date_for_day(1), "factory", 2, 1, 1.0),
    ]


def test_mac_collision_uses_elapsed_time_not_fixed_time_buckets(answer):
    shops = [
        (1, "", None, "Oslo"),
        (2, "", None, "Rome"),
        (3, "", None, "Oslo"),
        (4, "", None, None),
    ]
    transitions = [
        ("across", 899, 901, 2),
        ("just", 0, 899, 2),
        ("slow", 0, 900, 2),
        ("local", 0, 1, 3),
        ("lost", 0, 1, 4),
    ]
    visits = [
        row
        for mac, first_time, next_time, to_shop in transitions
        for row in (
            make_visit_record(mac, first_time, 1),
            make_visit_record(mac, next_time, 1, to_shop),
        )
    ]
    rows = answer("shared_addresses", visit_records=visits, shops=shops)
    assert rows == [("across", 1, 901, 901), ("just", 1, 899, 899)]


def test_visits_merge_sightings_only_across_probes_in_same_shop(answer):
    log = [
        make_log_row("a", 900),
        make_log_row("a", 1200, "p2"),
        make_log_row("a", 1350, "p3"),
        make_log_row("a", 1400, "p9"),
        make_log_row("a", 1501),
    ]
    expected = [
        (1, "a", 900, 1200, 300, 2, 1),
        (1, "a", 1501, 1501, 0, 1, 2),
        (2, "a", 1350, 1350, 0, 1, 1),
    ]
    assert (
        answer(
            "shop_visits", probe_log=log * 2, probes=[("p1", 1), ("p2", 1), ("p3", 2)]
        )
        == expected
    )


def test_distinct_devices_is_case_sensitive_and_compares_times_numerically(answer):
    log = [
        make_log_row("a", 9),
        make_log_row("a", 9),
        make_log_row("a", 10, "p2"),
        make_log_row("A", 5, ""),
        make_log_row("A", 5, None),
        make_log_row("b", "-1"),
    ]
    assert answer("distinct_devices", probe_log=log) == [
        ("A", 5, 5, 2, 0),
        ("a", 9, 10, 3, 2),
    ]


def test_inactivity_equal_to_gap_does_not_split_visit(answer):
    assert answer(
        "gap_sensitivity",
        probe_log=[make_log_row("a", t) for t in (0, 60, 180, 780, 4380)],
    ) == [
        *(
            (60, 4, 1, 4, 0, 15.0),
            (120, 3, 1, 3, 0, 60.0),
            (300, 3, 1, 3, 0, 60.0),
            (600, 2, 1, 1, 0, 390.0),
        ),
        *(
            (1800, 2, 1, 1, 0, 390.0),
            (3600, 1, 1, 0, 1, 4380.0),
            (21_600, 1, 1, 0, 1, 4380.0),
        ),
    ]


def test_range_cutoff_is_applied_before_sessionization(answer):
    log = [
        make_log_row("a", MONDAY + t, range_m=range_m)
        for t, range_m in ((0, "5"), (200, "10"), (400, "005"))
    ]
    log += [
        make_log_row(mac, MONDAY, range_m=range_m)
        for mac, range_m in zip("bcde", ("50", "51", "-1", None))
    ]
    expected = [
        (5, 2, 1, 0, 0.0),
        (10, 1, 1, 1, 400.0),
        (20, 1, 1, 1, 400.0),
        (50, 2, 2, 1, 200.0),
    ]
    assert answer("range_cutoff_footfall", probe_log=log) == [
        (row[0], date_for_day(0), *row[1:]) for row in expected
    ]


def test_heavy_hitter_threshold_is_one_thousandth_of_sightings(answer):
    log = (
        [make_log_row("flood", 1)] * 2000
        + [make_log_row("just", 1)] * 5
        + [make_log_row(f"rare{n // 2}", 1) for n in range(2995)]
    )
    assert answer("approx_heavy_devices", probe_log=[*log, make_log_row("", 1)]) == [
        ("flood", 2000, 5000),
        ("just", 5, 5000),
    ]
