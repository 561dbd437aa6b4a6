"""Deduplicate passages using paragraph-level MinHash LSH.

Exact duplicate paragraphs are first collapsed by digest. Each distinct paragraph gets one key per band of its MinHash
signature. Candidates that share a key are verified by the exact Jaccard similarity of their shingles, and verified
matches form connected components. The first occurrence in each component is kept and all others are removed.

A passage embedded in otherwise different paragraphs does not make them similar enough to match, so overlapping,
content-defined excerpts are compared as well. An excerpt is too short to remain similar when one of its words changes,
so its digest is the only band it needs. A matched excerpt is then extended in both directions for as long as the
surrounding words match those around its first occurrence.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count_if,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storetide.llm.batches import map_rows, map_text_batches
from storetide.llm.corpus import read_documents
from storetide.llm.linking import find_bucketed_components
from storetide.llm.passages import PASSAGES_SCHEMA, MatchConfig, find_passages
from storetide.llm.spans import remove_spans, to_keyed_texts, join_texts_with_ranges
from storetide.llm.working_tables import Store, materialize_result_table, passing_tables
from storetide.operators.joins import join_skew_aware

# Small enough for a slice's word arrays to fit in the CPU cache.
_SLICE_BYTES = 2**18

_WORD_PATTERN = re.compile(rb"\S+")


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig(), cell_size: int = 256
) -> DataFrame:
    """Return each row's deduplicated ``text``, the removed byte ``spans``, and its original UTF-8 size ``n_bytes``.

    Words are split on ASCII whitespace, and A to Z are lower-cased for comparison. The first occurrence is determined
    by smallest id (nulls last), then text hash, then position in the text. Rows with the same id and text count as one
    document and get the same result. Texts without words, including nulls, are unchanged.

    Long texts are not truncated, other columns are ignored regardless of name, and empty input returns an empty result.
    """
    texts = to_keyed_texts(docs)
    with passing_tables(docs.sparkSession, "passages") as materialize:
        extracted = map_text_batches(
            partial(find_passages, matching), col("text"), PASSAGES_SCHEMA, _SLICE_BYTES
        )
        extracted = materialize(
            texts.select("key", extracted.alias("found")).select("key", "found.*"),
            "passages",
        )
        paragraphs, excerpts, intra_doc_duplicates = (
            extracted.select("key", inline(passage_type)).withColumn(
                "place", struct("key", "start", "end")
            )
            for passage_type in ("paragraphs", "excerpts", "echoes")
        )
        passages = excerpts.unionByName(
            paragraphs.drop("bands"), allowMissingColumns=True
        )
        duplicate_digests = materialize(
            passages.groupBy("digest").count().filter("count > 1").select("digest"),
            "recurring",
        )
        exact_matches = materialize(
            passages.join(duplicate_digests, "digest").select(
                "digest", "place", "lead", "trail"
            ),
            "equal",
        )
        first_occurrences = exact_matches.groupBy("digest").agg(
            F.min(struct("place", "lead", "trail")).alias("first")
        )
        exact_duplicates = materialize(
            join_skew_aware(exact_matches, first_occurrences, "digest").filter(
                "place != first.place"
            ),
            "copies",
        )
        near_duplicates = _find_near_duplicate_paragraphs(
            paragraphs, texts, matching, cell_size, materialize
        )
        other_duplicates = materialize(
            near_duplicates.select("place").union(intra_doc_duplicates.select("place")),
            "others",
        )
        duplicate_spans = exact_duplicates.unionByName(
            other_duplicates, allowMissingColumns=True
        )
        duplicate_spans = materialize_result_table(
            duplicate_spans.select("place.*").union(
                _extend_excerpt_matches(duplicate_spans, texts, materialize)
            ),
            "repeated-passages",
        )
    return remove_spans(texts, duplicate_spans).select(
        "doc_id", col("kept").cast("string").alias("text"), "n_bytes", "spans"
    )


def _extend_excerpt_matches(
    duplicate_spans: DataFrame, texts: DataFrame, materialize: Store
) -> DataFrame:
    """Extend each matched excerpt's range into its margins for as long as they match those of its first occurrence."""
    extendable = materialize(_filter_extendable_excerpts(duplicate_spans), "outermost")
    excerpt_ranges = extendable.select(
        "place.*", "lead", "trail", "digest", lit(False).alias("is_first")
    ).union(
        extendable.select(
            "first.place.*", "first.lead", "first.trail", "digest", lit(True)
        ).distinct()
    )
    range_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start int, end int"
    )
    margin_schema = (
        f"{range_schema}, digest binary, is_first boolean, lead binary, trail binary"
    )
    margins = materialize(
        map_rows(
            join_texts_with_ranges(texts, excerpt_ranges),
            _extract_excerpt_contexts,
            margin_schema,
        ),
        "margins",
    )
    first_margins = margins.filter("is_first").selectExpr(
        "digest", "lead as first_lead", "trail as first_trail"
    )
    return map_rows(
        margins.filter("not is_first")
        .join(first_margins, "digest")
        .drop("digest", "is_first"),
        _iter_extended_ranges,
        range_schema,
    )


def _filter_extendable_excerpts(duplicate_spans: DataFrame) -> DataFrame:
    """Keep excerpts with a margin not already covered by ``duplicate_spans``. Extending the others would add nothing."""
    start = col("place.start")
    end = col("place.end")
    doc_window = Window.partitionBy("key").orderBy(start, end)
    run_window = Window.partitionBy("key", "run")
    is_run_start = start > F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_past_run = (start - col("lead") < F.min(start).over(run_window)) | (
        end + col("trail") > F.max(end).over(run_window)
    )
    return (
        duplicate_spans.distinct()
        .withColumn("key", col("place.key"))
        .withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(doc_window))
        .withColumn("reaches_out", extends_past_run)
        .filter("reaches_out")
        .select(*duplicate_spans.columns)
    )


def _extract_excerpt_contexts(texts: Iterator[tuple]) -> Iterator[tuple]:
    for key, text, _, excerpts in texts:
        for excerpt in excerpts:
            start, end = excerpt["start"], excerpt["end"]
            lead = text[start - excerpt["lead"] : start]
            trail = text[end : end + excerpt["trail"]]
            yield key, start, end, excerpt["digest"], excerpt["is_first"], lead, trail


def _iter_extended_ranges(excerpts: Iterator[tuple]) -> Iterator[tuple]:
    for key, start, end, lead, trail, first_lead, first_trail in excerpts:
        yield key, start - _common_word_prefix_bytes(
            lead[::-1], first_lead[::-1]
        ), end + _common_word_prefix_bytes(trail, first_trail)


def _common_word_prefix_bytes(text: bytes, reference: bytes) -> int:
    """Return the byte offset in ``text`` where its common word prefix with ``reference`` ends."""
    end = 0
    for word_match, reference_word in zip(
        _WORD_PATTERN.finditer(text.lower()), reference.lower().split()
    ):
        if word_match[0] != reference_word:
            break
        end = word_match.end()
    return end


def _find_near_duplicate_paragraphs(
    paragraphs: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    cell_size: int,
    materialize: Store,
) -> DataFrame:
    """Return the first ``place`` of each distinct paragraph that comes entirely after another in its component."""
    paragraphs = paragraphs.filter(size("bands") > 0)
    distinct = paragraphs.groupBy("digest").agg(
        F.min("place").alias("place"), first("bands").alias("bands")
    )
    distinct = materialize(
        distinct.select(monotonically_increasing_id().alias("node"), "place", "bands"),
        "paragraphs",
    )
    banded = distinct.select("node", explode("bands").alias("bucket"))
    candidates = join_skew_aware(
        banded,
        banded.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "left_semi",
    )
    candidates = materialize(candidates, "colliding")

    candidate_ranges = distinct.join(candidates, "node", "left_semi").select(
        "place.*", "node"
    )
    candidate_texts = materialize(
        map_rows(
            join_texts_with_ranges(texts, candidate_ranges),
            _normalise_paragraphs,
            "node bigint, item binary",
        ),
        "wording",
    )
    equivalence_classes = materialize(
        _group_equivalent_candidates(candidate_texts, matching, materialize), "twins"
    )
    representatives = (
        candidates.join(equivalence_classes, "node")
        .select("bucket", col("twin").alias("node"))
        .distinct()
    )
    representatives = materialize(
        representatives.join(candidate_texts, "node"), "compared"
    )
    representative_components = find_bucketed_components(
        representatives, partial(link_by_jaccard, matching), cell_size
    )
    root = coalesce("root", when(col("twins_link"), col("twin"))).alias("root")
    components = (
        equivalence_classes.join(
            representative_components.withColumnRenamed("node", "twin"), "twin", "left"
        )
        .select("node", root)
        .dropna()
    )
    linked = distinct.join(components, "node")

    # A multi-line paragraph can match one of its own lines. The inner line then sorts first and the paragraph is kept.
    first_occurrence = min_by(
        "place", struct("place.key", "place.end", -col("place.start"))
    ).alias("first")
    linked = join_skew_aware(
        linked, linked.groupBy("root").agg(first_occurrence), "root"
    )
    return linked.filter("place.key != first.key or place.start >= first.end")


def _normalise_paragraphs(texts: Iterator[tuple]) -> Iterator[tuple]:
    for _, text, _, paragraphs in texts:
        yield from (
            (span["node"], b" ".join(text[span["start"] : span["end"]].lower().split()))
            for span in paragraphs
        )


def _group_equivalent_candidates(
    candidate_texts: DataFrame, matching: MatchConfig, materialize: Store
) -> DataFrame:
    """Return each viable ``node``, its equivalence class representative ``twin``, and whether class members match each other.

    A shingle unique to one paragraph affects only that paragraph's size. Paragraphs with the same size and shared
    shingles are therefore equally similar to any other paragraph. A large group of near-duplicates reduces to a few such
    classes, and a paragraph that collides only by quoting a common passage shares too few shingles and is pruned.
    """
    words = col("words")
    width = matching.shingle_words
    starts = sequence(lit(1), size(words) - width + 1)
    shingles = array_distinct(
        transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
    )
    word_hashes = transform(
        split(col("item").cast("string"), " "), lambda word: xxhash64(word)
    )
    node_shingles = candidate_texts.select("node", word_hashes.alias("words")).select(
        "node", explode(shingles).alias("shingle")
    )
    node_shingles = materialize(node_shingles, "shingles")

    is_shared = col("count").isNotNull()
    n_shingles = F.count("*")
    n_shared = count_if(is_shared)
    node_classes = (
        join_skew_aware(
            node_shingles,
            node_shingles.groupBy("shingle").count().filter("count > 1"),
            "shingle",
            "left",
        )
        .groupBy("node")
        .agg(
            struct(
                n_shingles, n_shared, bit_xor(when(is_shared, col("shingle")))
            ).alias("kind"),
            (n_shared / n_shingles >= matching.similarity).alias("can_link"),
            (n_shared / (2 * n_shingles - n_shared) >= matching.similarity).alias(
                "twins_link"
            ),
        )
        .filter("can_link")
    )
    return join_skew_aware(
        node_classes,
        node_classes.groupBy("kind").agg(F.min("node").alias("twin")),
        "kind",
    ).drop("kind", "can_link")


def link_by_jaccard(matching: MatchConfig, paragraphs: list[bytes]) -> np.ndarray:
    """Return the index of each paragraph's component representative. Already connected pairs are not compared."""
    shifts = range(matching.shingle_words)
    shingle_sets = [
        set(zip(*(words[shift:] for shift in shifts)))
        for words in map(bytes.split, paragraphs)
    ]
    shared_shingles = (
        shingle
        for shingle, count in Counter(chain.from_iterable(shingle_sets)).items()
        if count > 1
    )
    shingle_to_bit = {shingle: bit for bit, shingle in enumerate(shared_shingles)}

    def to_bitset(shingles: set) -> int:
        flags = np.zeros(len(shingle_to_bit), bool)
        flags[
            [
                shingle_to_bit[shingle]
                for shingle in shingles
                if shingle in shingle_to_bit
            ]
        ] = True
        return int.from_bytes(np.packbits(flags).tobytes(), "little")

    bitsets = [to_bitset(shingles) for shingles in shingle_sets]
    sizes = [len(shingles) for shingles in shingle_sets]

    def is_similar(left: int, right: int) -> bool:
        n_shared = (bitsets[left] & bitsets[right]).bit_count()
        return n_shared / (sizes[left] + sizes[right] - n_shared) >= matching.similarity

    labels, unvisited = np.arange(len(paragraphs)), set(range(len(paragraphs)))
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {other for other in unvisited if is_similar(member, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        labels[component] = component[0]
    return labels


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with previously seen passages removed, along with the removed byte and span counts."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("text")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        "text",
    )
