"""Licence detection with ordered rules, using only built-in Spark functions.

Each text is split into words once and prefiltered on the rules' keywords, which eliminates most texts. For the rest,
only rules with a matching keyword are evaluated. Matches are reduced to word offsets and the text is dropped, so
resolving overlaps shuffles only one narrow row per match.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    from_json,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from storetide.llm.corpus import read_documents
from storetide.llm.license_rules import MAX_MATCH_WORDS, RULES, Rule
from storetide.llm.working_tables import materialize_result_table

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule int, label string, pattern string, keywords array<string>, priority int, confidence double, base boolean"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``n_words`` and its licence ``detections``, ordered by position.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A detection spans the
    zero-based word range [``start``, ``end``). It is ``suppressed`` if it is contained in a longer detection, has the
    same span as one from an earlier rule, or partially overlaps one of higher priority. Empty and null texts have no
    detections. Custom rules must not match more than ``MAX_MATCH_WORDS`` words.

    Rows are processed independently, including duplicates and rows with null ids. Long texts are not truncated, other
    columns are ignored regardless of name, and empty input gives an empty result.
    """
    scanned_docs = materialize_result_table(
        _match_rules(docs, rules).withColumn("row", monotonically_increasing_id()),
        "license-matches",
    )
    detection = struct(
        "start", "end", "rule", "label", "priority", "confidence", "base", "suppressed"
    )
    matched_docs = (
        _flag_suppressed_matches(_explode_match_positions(scanned_docs))
        .groupBy("row", "doc_id", "n_words")
        .agg(sort_array(collect_list(detection)).alias("detections"))
        .drop("row")
    )
    return matched_docs.union(
        scanned_docs.filter(size("hits") == 0).select("doc_id", "n_words", array())
    )


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's ``hits``: the matching rules, each with the relative word spans of its matches."""
    rule_records = [
        {"rule": rule_id, **rule._asdict()} for rule_id, rule in enumerate(rules)
    ]
    rule_array = from_json(
        lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>"
    )
    keywords = split(
        lit(" ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))),
        " ",
    )

    # Unicode lowercasing is much faster than translating only A to Z, and preserves word boundaries and keywords.
    words = array_remove(split(lower("text"), _WORD_SEPARATOR_PATTERN), "")
    normalised_text = regexp_replace(
        concat(lit(" "), "text", lit(" ")), _WORD_SEPARATOR_PATTERN, " "
    )
    has_keyword = size("present") > 0
    candidate_rules = F.filter(
        rule_array, lambda rule: arrays_overlap(rule["keywords"], "present")
    )
    hits = transform(
        candidate_rules,
        lambda rule: rule.withField(
            "steps", _relative_match_spans(col("spaced"), rule["pattern"])
        ),
    )
    hits = transform(
        F.filter(hits, lambda hit: size(hit["steps"]) > 0),
        lambda hit: hit.dropFields("pattern"),
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .withColumn("words", words)
        .withColumns(
            {
                "n_words": size("words").cast("bigint"),
                "present": array_intersect("words", keywords),
            }
        )
        .withColumn(
            "spaced",
            when(
                has_keyword,
                translate(
                    normalised_text, string.ascii_uppercase, string.ascii_lowercase
                ),
            ),
        )
        .select(
            "doc_id",
            "n_words",
            when(has_keyword, hits).otherwise(array()).alias("hits"),
        )
    )


def _relative_match_spans(normalised_text: Column, pattern: Column) -> Column:
    """Return each match's gap from the previous match (``skipped``) and its length (``taken``), in words.

    ``normalised_text`` must have exactly one space before every word.
    """

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    whole_word_pattern = concat(lit(" (?:"), pattern, lit(")(?= )"))
    spans = zip_with(
        split(normalised_text, whole_word_pattern),
        regexp_extract_all(normalised_text, whole_word_pattern, 0),
        lambda gap, match: struct(
            count_words(gap).alias("skipped"), count_words(match).alias("taken")
        ),
    )
    return F.filter(spans, lambda span: span["taken"].isNotNull())


def _explode_match_positions(scanned_docs: DataFrame) -> DataFrame:
    """Explode hits into one row per match with absolute ``start`` and ``end`` offsets, partitioned by document."""
    spans = scanned_docs.select("row", "doc_id", "n_words", inline("hits")).select(
        "*", posexplode("steps")
    )
    cumulative_window = Window.partitionBy("row", "rule").orderBy("pos")
    return (
        spans.drop("steps")
        .repartition("row")
        .withColumn(
            "end", F.sum(col("col.skipped") + col("col.taken")).over(cumulative_window)
        )
        .withColumn("start", col("end") - col("col.taken"))
    )


def _flag_suppressed_matches(matches: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag to each match. Match length is bounded, so only nearby matches need comparing."""
    start, end = col("start"), col("end")

    def is_suppressed_by(other: Column) -> Column:
        within_other = (other["start"] <= start) & (end <= other["end"])
        contains_other = (start <= other["start"]) & (other["end"] <= end)
        overlaps = (other["start"] < end) & (start < other["end"])
        return (
            when(within_other & contains_other, other["rule"] < col("rule"))
            .when(within_other | contains_other, within_other)
            .otherwise(overlaps & (other["priority"] > col("priority")))
        )

    overlap_window = (
        Window.partitionBy("row")
        .orderBy("start")
        .rangeBetween(-MAX_MATCH_WORDS, MAX_MATCH_WORDS)
    )
    nearby_matches = collect_list(struct("start", "end", "rule", "priority")).over(
        overlap_window
    )
    return matches.withColumn("rivals", nearby_matches).withColumn(
        "suppressed", exists("rivals", is_suppressed_by)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licences mentioned in each document.

    ``n_base`` counts matches of the four base phrases, ``first_word`` and ``last_word`` are their first and last start
    offsets, and ``base_labels`` lists their labels. ``labels`` also includes all unsuppressed detections, and ``score``
    is the highest confidence among the reported detections, or 0 if there are none.
    """

    def format_labels(detections_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{detections_col}.label")), ",")

    base_detections = F.filter("detections", lambda detection: detection["base"])
    reported_detections = F.filter(
        "detections", lambda detection: detection["base"] | ~detection["suppressed"]
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumns({"base": base_detections, "reported": reported_detections})
        .select(
            "doc_id",
            "n_words",
            size("base").cast("bigint").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("reported").alias("labels"),
            coalesce(array_max("reported.confidence"), lit(0.0)).alias("score"),
        )
    )
