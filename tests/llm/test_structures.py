"""The structures that tasks build, each against the obvious way of getting its answers."""

from fractions import Fraction
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.llm.arrays import iter_chunks, sort_with_indices
from cairnway.llm.bits import BitVector, EliasFano, PerfectHash
from cairnway.llm.prefix_tree import PrefixTree
from cairnway.llm.text_indexes import FmIndex, RunLengthIndex, suffix_array
from cairnway.llm.words import find_words
from tests.llm import naive

hypothesis_settings = settings(
    max_examples=120, derandomize=True, database=None, deadline=None
)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"banana-split"]), min_size=1
).map(b"".join)


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=300))
def test_rank_and_select(bits):
    bits = np.array(bits, bool)
    vector = BitVector.of(bits)
    assert vector.at(np.arange(len(bits))).tolist() == bits.tolist()
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [0, *np.cumsum(bits)]
    assert (
        vector.select(np.arange(bits.sum())).tolist() == np.flatnonzero(bits).tolist()
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trip(values):
    packed = EliasFano.of(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.from_bytes(packed, len(values)).at(np.arange(len(values))).tolist()
        == values
    )


def test_boundaries_of_documents_of_a_thousand_ids_take_about_twelve_bits():
    bounds = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert 8 * len(EliasFano.of(bounds).to_bytes()) / len(bounds) < 12.1


def test_the_perfect_hash_is_minimal_and_small_even_for_keys_that_differ_in_one_word():
    keys = np.zeros((20_000, 4), np.uint64)
    keys[:, 3] = np.arange(len(keys))
    function = PerfectHash.of(keys)
    assert sorted(function.slots(keys)) == list(range(len(keys)))
    assert 8 * len(function.placed.packed) / len(keys) < 3.5
    assert function.slots(keys + 1).max() < len(keys)


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_sorting_with_order(keys):
    ordered, order = sort_with_indices(np.array(keys, np.int64))
    assert ordered.tolist() == [keys[index] for index in order] == sorted(keys)


@hypothesis_settings
@given(repetitive_bytes)
def test_suffix_array(data):
    symbols = np.array([*(byte + 1 for byte in data), 0])
    assert suffix_array(symbols).tolist() == sorted(
        range(len(data) + 1), key=lambda start: data[start:]
    )


@hypothesis_settings
@given(
    st.lists(st.integers(1, 3), max_size=120),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_the_fm_index_finds_every_occurrence(symbols, phrase):
    symbols = [*symbols, 1, 2, 3]
    index = FmIndex(np.array(symbols))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@hypothesis_settings
@given(repetitive_bytes)
def test_runs_and_matching_statistics(data):
    index = RunLengthIndex(np.frombuffer(data, np.uint8))
    suffixes = sorted(range(len(data) + 1), key=lambda start: data[start:])
    runs = [
        (head, len(list(run)))
        for head, run in groupby(
            data[start - 1] + 1 if start else 0 for start in suffixes
        )
    ]
    assert list(zip(index.heads, index.lengths, strict=True)) == runs

    sources, lengths = map(
        np.concatenate, zip(*index.matching_statistics(enough=20), strict=True)
    )
    for above, start in pairwise(suffixes):
        assert sources[start] == above
        assert min(lengths[start], 20) == min(
            len(commonprefix([data[above:], data[start:]])), 20
        )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.lists(st.booleans(), min_size=8, max_size=8),
)
def test_the_prefix_tree_finds_the_similar_pairs_that_it_may_open(
    entries, threshold, may_open
):
    weights = np.array([1, 1, 3, 1, 2, 1, 5, 1])
    sets = [np.array(sorted(tokens)) for tokens, _ in entries]
    sizes = np.array(
        [weights[list(tokens)].sum() + private for tokens, private in entries]
    )
    found = PrefixTree(sets, sizes, weights).similar(
        sets, sizes, threshold, np.array(may_open)
    )
    for (i, j), is_found in np.ndenumerate(found):
        common = sorted(entries[i][0] & entries[j][0])
        overlap = int(weights[common].sum())
        assert is_found == (
            overlap >= threshold * int(sizes[i] + sizes[j] - overlap)
            and may_open[common[0]]
        )


@hypothesis_settings
@given(
    st.lists(st.lists(st.sampled_from([*"aAé\0 \n", "abcdefgh", "\x1f"])).map("".join)),
    st.integers(1, 4),
)
def test_shingle_hashes_are_equal_exactly_where_shingles_are(texts, width):
    hashes, bounds = find_words(pa.array(texts, pa.string())).shingle_sets(width)
    hashed = [set(hashes[first:last]) for first, last in pairwise(bounds)]
    plain = [naive.shingles(text, width) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, plain))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in plain for b in plain
    ]


def test_chunks_keep_every_row_and_end_after_a_long_text():
    batch = pa.record_batch({"text": ["aa", "b" * 50, "", "cc", "d"]})
    assert [chunk["text"].to_pylist() for chunk in iter_chunks([batch], 10)] == [
        ["aa", "b" * 50],
        ["", "cc", "d"],
    ]
