"""Tests for detecting and collapsing periodic runs. All texts are synthetic."""

from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.llm import periodic_runs
from cairnway.llm.periodic_runs import collapse_periodic_runs, find_runs
from cairnway.llm.reports import periodic_run_report
from tests.llm import naive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_random_words,
)

NO_CANDIDATES = np.zeros(0, int), np.zeros(0, int)


def list_runs(symbols):
    starts, ends, periods = find_runs(np.array(symbols, int))
    return list(
        zip(starts.tolist(), (ends - starts).tolist(), periods.tolist(), strict=True)
    )


def make_morphic_sequence(rules, size):
    symbols = [0]
    while len(symbols) < size:
        symbols = [replacement for symbol in symbols for replacement in rules[symbol]]
    return symbols[:size]


def repeated(parts, times, extra):
    pattern = [symbol for part in parts for symbol in part]
    return (pattern * times + pattern[:extra])[:400]


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda parts: st.builds(
        repeated, st.lists(parts, max_size=3), st.integers(1, 14), st.integers(0, 9)
    ),
)


@settings(max_examples=400, deadline=None, database=None)
@given(nested_repeats)
def test_nested_repeats_match_brute_force(symbols):
    assert list_runs(symbols) == naive.find_periodic_runs(symbols)


@pytest.mark.parametrize(
    "symbols",
    [
        make_morphic_sequence({0: [0, 1], 1: [0]}, 1000),
        make_morphic_sequence({0: [0, 1], 1: [1, 0]}, 1024),
        ([0, 1] * 120 + [0]) * 3,
        ([0] * 150 + [1]) * 4,
        (list(range(13)) * 20 + [0, 1]) * 2,
        [0] * 500,
        [],
    ],
)
def test_highly_repetitive_sequences_match_brute_force(symbols):
    assert list_runs(symbols) == naive.find_periodic_runs(symbols)


def test_run_requires_two_full_periods():
    for period in range(1, 420):
        square = [period, *range(period), *range(period)]
        assert (list_runs(square), list_runs(square[:-1])) == (
            [(1, 2 * period, period)],
            [],
        )


def test_long_periods_are_found_via_synchronising_positions_or_neighbouring_regions(
    monkeypatch,
):
    def find_longest_periods(disabled_function):
        with monkeypatch.context() as patch:
            patch.setattr(periodic_runs, disabled_function, lambda *_: NO_CANDIDATES)
            squares = list(range(50)) * 2, ([0, 1] * 20 + [0]) * 2
            return [
                max((period for *_, period in list_runs(square)), default=None)
                for square in squares
            ]

    assert find_longest_periods(disabled_function="_equal_contexts") == [None, 41]
    assert find_longest_periods(disabled_function="_neighbouring_regions") == [50, 23]


def test_synchronising_positions_are_sparse_with_gaps_bounded_by_scale():
    window_ids = np.random.default_rng(1).integers(0, 10**9, 20_000)
    scale = 32
    positions = periodic_runs.synchronising_positions(
        window_ids, scale, find_runs(np.zeros(0, int))
    )
    assert np.diff(positions).max() <= scale
    assert len(positions) < 2.2 * len(window_ids) / scale


def test_periodic_run_report_matches_brute_force(spark):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 11,
        "x " * 12,
        "x " * 6,
        "x " * 6,
        "A a " * 6,
        "p q r s t u " * 2 + "v w x y z 0 " * 2,
    ]
    for _ in range(60):
        pattern = make_random_words(
            rng, rng.randrange(1, 70), vocabulary=rng.choice([2, 5000])
        )
        words = (
            make_random_words(rng, rng.randrange(20))
            + pattern * rng.randrange(1, 5)
            + pattern[:9]
            + make_random_words(rng, 3)
        )
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    expected = {}
    for doc_id, text in enumerate(texts):
        runs = naive.find_periodic_runs(words := naive.encode_utf8(text).split(), 12)
        dropped_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        longest_run = max(runs, key=lambda run: run[1], default=None)
        expected[doc_id] = (
            len(runs),
            *(
                (*longest_run, 1000 * longest_run[1] // longest_run[2])
                if runs
                else [None] * 4
            ),
            sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
            sha256(
                b" ".join(
                    word for i, word in enumerate(words) if i not in dropped_indices
                )
            ).hexdigest(),
        )
    report_df = periodic_run_report(
        collapse_periodic_runs(make_documents_df(spark, texts))
    )
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == expected


def test_preserves_whitespace_around_retained_words(spark):
    texts = [" Start:\tné ha\nné  ha né ha\n\nEnd ", " \n", None]
    collapsed_df = collapse_periodic_runs(make_documents_df(spark, texts), min_words=4)
    assert collect_by_doc_id(collapsed_df, "n_words", "n_dropped", "text") == {
        0: (8, 4, " Start:\tné ha\n\nEnd "),
        1: (0, 0, " \n"),
        2: (0, 0, ""),
    }


def test_handles_very_long_texts_and_periods(spark):
    unique_words = [f"w{i}" for i in range(200_000)]
    alternating_words = ["a", "b"] * 150_000 + ["a"]
    texts = [
        " ".join(["title", *unique_words, *unique_words, "w0"]),
        "a " * 1_200_000,
        " ".join(alternating_words * 2),
    ]
    actual = collect_by_doc_id(
        collapse_periodic_runs(make_documents_df(spark, texts)), "runs", "text"
    )
    assert actual[0] == (
        [{"start": 1, "length": 400_001, "period": 200_000}],
        " ".join(["title", *unique_words]),
    )
    assert actual[1] == ([{"start": 0, "length": 1_200_000, "period": 1}], "a ")
    assert sorted(run["period"] for run in actual[2][0]) == [
        2,
        2,
        *accumulate([7] + [2] * 149_997),
    ]
