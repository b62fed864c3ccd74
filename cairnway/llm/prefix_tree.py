"""A trie of sorted token sets that runs a similarity search for many probes in one traversal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from cairnway.llm.arrays import lengths_to_offsets, row_indices

_MEMBERSHIP_CELLS = 2**23


@dataclass
class _Node:
    edge: np.ndarray
    ending_here: np.ndarray
    smallest_size: int
    longest_rest: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of sets, each given as an ascending array of token ids.

    Token t represents `weights[t]` elements. A set's size also includes the elements unique to that
    set, which are not represented by tokens.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, weights: np.ndarray
    ):
        self._sizes, self._weights = sizes, weights
        order = np.array(
            sorted(
                range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
            )
        )
        paths = [sets[index] for index in order]
        lengths = np.array([len(path) for path in paths])
        path_weights = np.array([weights[path].sum() for path in paths])
        lcp_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(paths), 0, 0)]
        while stack:
            siblings, start, end, depth, prefix_weight = stack.pop()
            split_depth = lcp_lengths[start : end - 1].min(initial=lengths[start])
            edge = paths[start][depth:split_depth]
            prefix_weight += weights[edge].sum()
            child_start = start + np.count_nonzero(lengths[start:end] == split_depth)
            node = _Node(
                edge,
                order[start:child_start],
                sizes[order[start:end]].min(),
                path_weights[start:end].max() - prefix_weight,
            )
            siblings.append(node)
            if child_start < end:
                child_offsets = [
                    child_start,
                    *(
                        child_start
                        + 1
                        + np.flatnonzero(
                            lcp_lengths[child_start : end - 1] == split_depth
                        )
                    ),
                    end,
                ]
                stack += [
                    (node.children, *branch, split_depth, prefix_weight)
                    for branch in pairwise(child_offsets)
                ]

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_token_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix (indexed sets by probes) of the pairs with Jaccard similarity at least `threshold`.

        A probe's overlap with a prefix is computed once for all sets that share it. A subtree is pruned
        for a probe when the smaller of their remaining weights cannot add enough overlap to reach the
        threshold. Only pairs whose first common token is set in `first_token_mask` are reported.
        """
        batch_size = max(1, _MEMBERSHIP_CELLS // len(self._weights))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(probes), batch_size)
        )
        return np.hstack(
            [
                self._traverse(probes[batch], sizes[batch], threshold, first_token_mask)
                for batch in batches
            ]
        )

    def _traverse(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_token_mask: np.ndarray,
    ) -> np.ndarray:
        tokens = np.concatenate(probes)
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        probe_indices = row_indices(offsets)
        vocab_size = len(self._weights)
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[tokens, probe_indices] = True
        probe_token_keys = probe_indices * vocab_size + tokens
        cumulative_weights = lengths_to_offsets(self._weights[tokens])

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        matches = np.zeros((len(self._sizes), len(probes)), bool)
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes)))
            for root in self._roots
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            hits = membership[node.edge].take(active, axis=1)
            overlap = parent_overlap + self._weights[node.edge].astype(float) @ hits
            suffix_starts = np.searchsorted(
                probe_token_keys,
                active * vocab_size + node.edge.max(initial=-1),
                side="right",
            )
            max_remaining = np.minimum(
                cumulative_weights[offsets[active + 1]]
                - cumulative_weights[suffix_starts],
                node.longest_rest,
            )
            is_candidate = meets_threshold(
                overlap + max_remaining, sizes[active] + node.smallest_size
            )
            if (
                is_first_hit := is_candidate & (parent_overlap == 0) & (overlap > 0)
            ).any():
                is_candidate[is_first_hit] = first_token_mask[
                    node.edge[hits[:, is_first_hit].argmax(axis=0)]
                ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_index in node.ending_here:
                    matches[set_index, active] = meets_threshold(
                        overlap, sizes[active] + self._sizes[set_index]
                    )
                stack += [(child, active, overlap) for child in node.children]
        return matches


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.append(left[:length] != right[:length], True).argmax()
