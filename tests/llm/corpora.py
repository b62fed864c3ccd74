"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cairnway.llm.tokenizer import DEFAULT_FILE
from tests.builders import frame, collect_rows

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "\n\n\n\n",
    "one",
    "ONE",
    "one two",
    " One\ttwo ",
    "É one two",
    "é one two",
    "nul\0 in\0side",
    "nul in\0side",
    "日本語のテキスト 😀😀 " * 40,
    "a" * 40_000,
    "ab " * 300,
    "it's <|endoftext|>  <|endoftext|>'ll 12,5% x   y\u0085 z\x1c w",
]


def make_random_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(50)}"
    return words


def wrap_words(words: list[str], width: int = 40) -> str:
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def make_mixed_corpus() -> Texts:
    """Generate edge cases, unrelated texts, duplicates, clustered and chained near-duplicates, and a shared passage."""
    rng = Random(7)
    original, passage, chain_words = (
        make_random_words(rng, 160),
        make_random_words(rng, 60),
        make_random_words(rng, 200),
    )
    texts = [
        wrap_words(make_random_words(rng, rng.randrange(1, 200))) for _ in range(25)
    ]
    texts += [wrap_words(original)] * 30 + [
        wrap_words(apply_random_edits(rng, original, rng.randrange(1, 6)))
        for _ in range(50)
    ]
    texts += [
        wrap_words(chain_words := apply_random_edits(rng, chain_words, 2))
        for _ in range(12)
    ]
    texts += [
        " ".join(make_random_words(rng, 50) + passage + make_random_words(rng, 40))
        for _ in range(20)
    ]
    texts += [" ".join(make_random_words(rng, 60, vocabulary=3)) for _ in range(15)]
    long_doc_words = make_random_words(rng, 12_000)
    texts += [
        wrap_words(long_doc_words),
        wrap_words(apply_random_edits(rng, long_doc_words, 30)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 10**6), len(texts) - 2)]
    return dict(zip(rng.sample(doc_ids, len(doc_ids)), texts, strict=True))


def make_documents_df(
    spark: SparkSession, texts: Texts | list[str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in id_text_pairs]
    return frame(spark, rows, "doc_id bigint, text string").coalesce(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to a column value, or a tuple for multiple columns. Asserts that `doc_id` is unique."""
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {
        row["doc_id"]: (
            tuple(map(row.__getitem__, columns)) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
