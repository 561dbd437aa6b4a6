"""Tests for linking rotating MAC addresses, using synthetic phones with known ground truth."""

import math
import random

from storetide.functions.macs import PLACEHOLDER_MAC
from storetide.models.rotation import link_addresses, measure_rotation_effect
from storetide.rules import DAY
from tests.builders import MONDAY, to_naive_timestamp, make_input_df
from tests.support import collect_sorted_rows


def make_mac_address(number):
    return f"da:00:00:00:{number // 256:02x}:{number % 256:02x}"


def make_track(mac, start, end, distance=3, probe_id="p1"):
    rssi = round(90 - 25 * math.log10(distance))
    return [
        (
            probe_id,
            mac,
            str(MONDAY + t),
            str(rssi),
            str(distance),
            to_naive_timestamp(0),
        )
        for t in (*range(start, end, 100), end)
    ]


def link_tracks(*tracks):
    calibration_tracks = [
        make_track("a4:00:00:00:00:01", 0, 0, distance, probe_id)
        for distance in range(1, 13)
        for probe_id in ("p1", "p2")
    ]
    invalid_rows = [
        ("p1", None, "1", "n/a", "-1", to_naive_timestamp(0)),
        (None, make_mac_address(1), "", None, None, to_naive_timestamp(0)),
    ]
    probe_log_df = make_input_df(
        "probe_log",
        [row for rows in (*tracks, *calibration_tracks, invalid_rows) for row in rows],
    )
    return link_addresses(probe_log_df, make_input_df("probes", [("p1", 1), ("p2", 2)]))


def test_links_three_addresses_across_midnight_into_one_deep_visit():
    linked_df = link_tracks(
        *(
            make_track(make_mac_address(3 - n), DAY - 530 + n * 560, DAY - 30 + n * 560)
            for n in range(3)
        )
    )
    assert (
        collect_sorted_rows(linked_df, "phone_mac", "visit_in_time", "linked")
        == [(make_mac_address(3), MONDAY + DAY - 530, True)] * 3
    )
    assert collect_sorted_rows(measure_rotation_effect(linked_df)) == [
        (to_naive_timestamp(MONDAY).date(), 3, 1, 0, 1)
    ]


def test_ambiguous_or_implausible_rotations_are_not_linked():
    unlinkable_successors = [
        [(make_mac_address(10), 800, 900)],
        [(make_mac_address(11), 400, 900)],
        [(make_mac_address(12), 550, 900, 3, "p2")],
        [(make_mac_address(13), 550, 900, 40)],
        [(make_mac_address(14), 550, 900), (make_mac_address(15), 560, 900)],
        [(PLACEHOLDER_MAC, 550, 900)],
        [("a4:00:00:00:00:02", 550, 900)],
    ]
    tracks = [
        make_track(mac, day * DAY + start, day * DAY + end, *location)
        for day, successors in enumerate(unlinkable_successors)
        for mac, start, end, *location in [(make_mac_address(day), 0, 500), *successors]
    ]
    assert collect_sorted_rows(link_tracks(*tracks), "linked") == [(False,)] * 13


def test_rotation_linking_meets_precision_and_recall_thresholds():
    rng = random.Random(21)
    tracks = []
    phone_by_mac = {}
    for phone_id in range(150):
        t = rng.randrange(4 * DAY)
        distance = rng.randrange(1, 11)
        for _ in range(rng.randrange(1, 4)):
            mac, end = make_mac_address(len(phone_by_mac)), t + rng.randrange(200, 900)
            phone_by_mac[mac] = phone_id
            tracks.append(make_track(mac, t, end, distance + rng.randrange(2)))
            t = end + rng.randrange(10, 120)
    links = collect_sorted_rows(
        link_tracks(*tracks).filter("mac != phone_mac"), "mac", "phone_mac"
    )
    true_positives = sum(
        phone_by_mac[mac] == phone_by_mac[first_mac] for mac, first_mac in links
    )
    assert true_positives >= 0.85 * len(links)
    assert true_positives >= 0.7 * (len(phone_by_mac) - 150)
