"""Brute-force, single-machine reference implementations of the operators."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Texts


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = encode_utf8(text).lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_similar_pairs(sets: dict[Hashable, set], threshold: float) -> list[tuple]:
    min_similarity = Fraction(str(threshold))
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_jaccard_groups(
    texts: Texts, width: int, threshold: float
) -> dict[int, tuple[int, int, int]]:
    """Return the shingle count, component ID and number of similar documents for each document."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = find_similar_pairs(shingle_sets, threshold)
    labels = find_connected_components(shingle_sets, pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def remove_duplicate_substrings(
    texts: Texts, length: int
) -> dict[int, tuple[list[dict], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = encode_utf8(texts[doc_id])
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results[doc_id] = spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
    return results


def measure_contamination(
    texts: Texts, items: list[tuple], window: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each document."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", encode_utf8(text).lower()))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in range(1, window + 1):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
    return results


def assign_shards_with_heap(texts: Texts, num_shards: int) -> dict[int, int]:
    sizes = Counter()
    for text in texts.values():
        sizes[encode_utf8(text)] += len(encode_utf8(text)) + 8
    heap = [(0, shard) for shard in range(num_shards)]
    shard_by_text = {}
    for text in sorted(
        sizes, key=lambda text: (-sizes[text], hashlib.sha256(text).digest())
    ):
        load, shard_by_text[text] = heap[0]
        heapq.heapreplace(heap, (load + sizes[text], shard_by_text[text]))
    return {doc_id: shard_by_text[encode_utf8(text)] for doc_id, text in texts.items()}


def find_exact_duplicate_groups(texts: Texts) -> dict[int, tuple[int, int, bool]]:
    """Return each document's canonical document ID, duplicate group size and whether it is retained."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(rb"\s+", b" ", encode_utf8(text))].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def find_periodic_runs(words, min_words=2):
    """Return (start, length, period) for every periodic run by checking each period at each position."""
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(min_words, 2 * period):
                    period_by_span.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    first_mismatch = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return shorter == longer[:first_mismatch] + longer[first_mismatch + 1 :]


def find_canonical_spellings(counts, ratio=2):
    """Return (form, root, n, n_near, form_n) for each word using an all-pairs comparison."""
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return {
        w: (
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    }
