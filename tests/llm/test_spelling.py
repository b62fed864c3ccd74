"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cairnway.llm import spelling
from cairnway.llm.spelling import (
    PartEnum,
    count_words,
    group_spellings,
    find_similar_word_pairs,
)
from tests.builders import frame, collect_rows
from tests.llm import naive
from tests.llm.corpora import make_documents_df


def make_word_counts_df(spark, counts):
    return frame(
        spark,
        [{"word": word, "n": n} for word, n in counts.items()],
        "word string, n bigint",
    ).coalesce(3)


def collect_by_word(df):
    rows = [list(row.values()) for row in collect_rows(df)]
    assert len({row[0] for row in rows}) == len(rows)
    return {word: tuple(values) for word, *values in rows}


def make_dense_vocabulary():
    rng = Random(2)
    words = ["".join(rng.choices("abé😀", k=rng.randrange(5, 7))) for _ in range(500)]
    words += ["".join(rng.choices("abcdefghij", k=9)) for _ in range(20)]
    for _ in range(300):
        word = rng.choice(words[500:])
        position = rng.randrange(len(word))
        words.append(
            word[:position]
            + rng.choice(["", "k", word[position] + "ÿ"])
            + word[position + 1 :]
        )
    return {
        word: rng.choice([3, 3, 6, 7, 12, 25, 50, 100])
        for word in words
        if len(word) >= 5
    }


@pytest.mark.parametrize(
    ("search", "task_rows"),
    [
        ({}, 10**6),
        ({"scheme": PartEnum(2, 3), "bucket_words": 10**6}, 10**6),
        ({"bucket_words": 3}, 400),
    ],
)
def test_canonical_spellings_match_brute_force_regardless_of_bucketing(
    spark, limit_task_rows, search, task_rows
):
    limit_task_rows(task_rows)
    counts = make_dense_vocabulary()
    assert collect_by_word(
        group_spellings(make_word_counts_df(spark, counts), **search)
    ) == naive.find_canonical_spellings(counts)


def test_anagrams_do_not_trigger_all_pairs_comparison(spark, monkeypatch):
    counts = dict.fromkeys(
        ["".join(letters) + "tionally" for letters in permutations("abcdefg")], 3
    )
    max_bucket_sizes = []
    original_checked_pairs = spelling._checked_pairs

    def checked_pairs_spy(members_df):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_checked_pairs(members_df)

    monkeypatch.setattr(spelling, "_checked_pairs", checked_pairs_spy)
    pairs = collect_rows(
        find_similar_word_pairs(
            make_word_counts_df(spark, counts | {"abcdeftionally": 9}),
            PartEnum(1, 3),
            bucket_words=30,
        )
    )
    assert (len(pairs), max(max_bucket_sizes) <= 30) == (7, True)


def test_handles_ties_thresholds_and_transitive_chains(spark):
    chain = {"b" * (5 + i): 3 * 2**i for i in range(11)}
    counts = {
        "house": 3,
        "mouse": 6,
        "éouse": 6,
        "louse": 6,
        "table": 3,
        "cable": 5,
        "fable": 2,
        "able": 99,
        **chain,
    }
    actual = collect_by_word(
        group_spellings(
            make_word_counts_df(spark, counts | {"tabel": 50, None: 9, "sable": None})
        )
    )
    assert actual["house"] == ("louse", "louse", 3, 3, 6)
    assert actual["table"] == (None, "table", 3, 1, None)
    assert actual["tabel"] == (None, "tabel", 50, 0, None)
    assert {actual[word][1] for word in chain} == {"b" * 15}
    assert actual.keys() == counts.keys() - {"fable", "able"} | {"tabel"}


def test_very_long_words_are_compared_without_truncation(spark):
    base_word = "".join(Random(1).choices("abc", k=4000))
    counts = {
        base_word: 9,
        base_word[:3000] + base_word[3001:]: 3,
        base_word[:-1] + "z": 3,
        "y" + base_word[1:-1] + "y": 3,
    }
    assert collect_by_word(
        group_spellings(make_word_counts_df(spark, counts))
    ) == naive.find_canonical_spellings(counts)


def test_count_words_handles_long_texts_and_edge_case_rows(spark):
    texts = {
        1: "Été ÉTÉ été, it's x×y a1b abΩcd",
        2: None,
        3: "",
        4: "filler " * 400_000 + "END",
        5: "end",
    }
    docs_df = make_documents_df(spark, texts).union(
        make_documents_df(spark, {5: "end", None: "lost"})
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["word", "n", "token", "bucket"], expr("map(1, 2)"))
    )
    singleton_counts = dict.fromkeys(
        ["Été", "ÉtÉ", "été", "it", "s", "x×y", "a", "b", "ab", "cd"], (1,)
    )
    assert collect_by_word(count_words(docs_df)) == singleton_counts | {
        "filler": (400_000,),
        "end": (2,),
    }
    assert "abΩcd" in collect_by_word(count_words(docs_df, r"\p{L}"))


@pytest.mark.parametrize("texts", [[], [None, "", "12 34"]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    result_df = group_spellings(count_words(make_documents_df(spark, texts)))
    assert (result_df.columns, collect_rows(result_df)) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )


def test_rejects_settings_that_would_miss_pairs_or_create_cycles(spark):
    with pytest.raises(ValueError, match="untouched"):
        PartEnum(1, 2)
    with pytest.raises(ValueError, match="circles"):
        group_spellings(make_word_counts_df(spark, {}), ratio=1)
