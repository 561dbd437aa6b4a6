"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
import string
from collections import Counter
from itertools import combinations

import xxhash

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_LOWER)


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_repeated_positions(sequences, width):
    """Return a mask per sequence marking positions in windows that occur more than once across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence, width)
    )
    masks = []
    for sequence in sequences:
        mask = bytearray(len(sequence))
        for start, window in enumerate(sliding_windows(sequence, width)):
            if counts[window] > 1:
                mask[start : start + width] = b"\1" * width
        masks.append(mask)
    return masks


def find_components(items, has_edge):
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def compute_word_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = sum(find_repeated_positions([tuple(words)], 8)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def match_base_licenses(text):
    """Match the base license phrases and return (n_words, n_base, first_word, last_word, base_labels)."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if window == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def compute_simhash(text, width=3):
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def group_by_simhash(rows, radius=2):
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row."""
    fingerprints = [compute_simhash(text) for _, text in rows]
    labels = find_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= radius
    )
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(label))
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]


def remove_repeated_spans(rows, width):
    """Return (doc_id, n_bytes, retained bytes, number of removed spans) for each (doc_id, text) row."""
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            len(re.findall(b"\1+", mask)),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, find_repeated_positions(texts, width)
        )
    ]


def summarize_repeated_bytes(rows):
    return [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, n_spans in remove_repeated_spans(rows, 400)
    ]


def allocate_source_budgets(sizes, weights, budget, max_epochs=3):
    """Allocate the budget by weight, redistributing the excess until no source exceeds max_epochs times its size."""
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in active_sources
        )
        capped_sources = {
            source
            for source in active_sources
            if rate * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: rate * weights[source] for source in active_sources
            }
        targets |= {
            source: float(max_epochs * sizes[source]) for source in capped_sources
        }
        active_sources -= capped_sources
    return targets


def pack_first_fit(sizes, capacity):
    """Return each item's (bin, offset) using first-fit bin packing with a linear scan of the bins."""
    bin_usage, placements = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(
            index for index, used in enumerate(bin_usage) if used + size <= capacity
        )
        placements.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += size
    return placements


def count_unigram_tokens(pre_token, scores, unknown_score, max_piece_length=16):
    """Count the tokens in the most probable segmentation, using a Viterbi search over a single pre-token."""
    best = [(0.0, 0)]
    for end, char in enumerate(pre_token, 1):
        candidates = (
            []
            if char in scores
            else [(best[-1][0] + unknown_score, best[-1][1] + len(char.encode()))]
        )
        for start in reversed(range(max(0, end - max_piece_length), end)):
            if pre_token[start:end] in scores:
                candidates.append(
                    (best[start][0] + scores[pre_token[start:end]], best[start][1] + 1)
                )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]
