"""Tests for license detection rules and the resolution of overlapping matches."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storetide.llm.license_rules import MAX_MATCH_WORDS, RULES, Rule
from storetide.llm.licenses import license_findings, scan_licenses
from tests.llm.brute_force import match_base_licenses
from tests.llm.corpora import make_numbered_corpus, read_corpus_rows, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic license notices mapped to their expected labels and score.
NOTICES = {
    "Nothing to see; mit Freude, a public licence to fish, cc: Bye.": ("", 0.0),
    "// SPDX-License-Identifier: GPL-2.0-or-later": ("gpl-2.0", 1.0),
    "SPDX-License-Identifier: MIT-0": ("mit-0", 1.0),
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ("cc-by-nc-sa", 1.0),
    'Licensed under the Apache License, Version 2.0 (the "License")': (
        "apache,apache-2.0",
        0.95,
    ),
    "Permission is hereby granted, free of charge,\n# to any person obtaining a copy of this software": (
        "mit",
        0.95,
    ),
    "Under the GNU Lesser General Public Licence v2.1.": ("lgpl-2.1", 0.85),
    "Dual: MIT License or GNU General Public License, version 3.": (
        "gpl,gpl-3.0,mit",
        0.85,
    ),
    "CC BY-NC-ND 4.0": ("cc-by,cc-by-nc-nd-4.0", 0.85),
    "Copyright (c) 2031 Nobody. Tous droits réservés.": (
        "all-rights-reserved,copyright-notice",
        0.3,
    ),
}


def assert_base_matches_definition(spark, data_dir):
    actual = [row[:6] for row in license_findings(spark, data_dir).collect()]
    assert_same_rows(
        actual,
        [
            (doc_id, *match_base_licenses(text))
            for doc_id, text in read_corpus_rows(data_dir)
        ],
    )


def test_base_phrases_match_reference(spark, any_corpus):
    assert_base_matches_definition(spark, any_corpus)


def test_base_phrases_match_whole_words_and_count_all_occurrences(spark, tmp_path):
    texts = [
        "MIT_LICENSE",
        "MİT license",
        "mit licence",
        "émit license",
        "mit license",
        "cc by4",
        "cc cc by by",
    ]
    texts += ["..cc\x00by..CC-BY", "apache license mit license", "cc by " * 5000]
    assert_base_matches_definition(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )


def test_notices_get_their_most_specific_label(spark, tmp_path):
    findings = license_findings(spark, write_corpus(tmp_path, list(enumerate(NOTICES))))
    assert [
        row[1:] for row in collect_sorted_rows(findings, "doc_id", "labels", "score")
    ] == list(NOTICES.values())


def test_overlaps_are_resolved_by_containment_then_order_then_priority():
    priorities = {"a b c": 0, "b": 9, "a (?:b) c": 0, "c d": 1, "d e": 1}
    rules = [
        Rule(pattern, pattern, ("b", "d"), priority, 0.5)
        for pattern, priority in priorities.items()
    ]
    scanned = sorted(
        scan_licenses(
            make_numbered_corpus("x a b c", "a b c d e", "b", "c e"), rules
        ).collect()
    )
    unsuppressed = [
        [
            detection[:2] + (detection.label,)
            for detection in row.detections
            if not detection.suppressed
        ]
        for row in scanned
    ]
    assert unsuppressed == [
        [(1, 4, "a b c")],
        [(2, 4, "c d"), (3, 5, "d e")],
        [(0, 1, "b")],
        [],
    ]


def test_rule_is_skipped_when_keyword_is_absent():
    (scanned,) = scan_licenses(
        make_numbered_corpus("a b"), [Rule("gated", "a b", ("c",), 0, 1.0)]
    ).collect()
    assert scanned.detections == []


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in RULES}))
@settings(max_examples=10, deadline=None)
@given(data=st.data())
def test_every_match_has_bounded_length_and_contains_a_rule_keyword(priority, data):
    for rule in (rule for rule in RULES if rule.priority == priority):
        words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        assert set(words) & set(rule.keywords) and all(words), rule
        assert (
            not re.search(r"[*+]|,}", rule.pattern)
            and rule.pattern.count(" ") < MAX_MATCH_WORDS
        ), rule
