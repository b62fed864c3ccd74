import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.llm import bpe
from cairnway.llm.tokenizer import ByteBpe, encode_words, concat_word_ids
from tests.builders import frame, collect_rows
from tests.llm.corpora import collect_by_doc_id, make_documents_df

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"  \n\na1é'.|<>ß…᠎﻿​",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "endoftext",
]


@settings(max_examples=400, derandomize=True, database=None, deadline=None)
@given(
    samples=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library, samples):
    words, offsets = tokenizer.split(pa.array(samples, pa.string()))
    ids = concat_word_ids(
        encode_words(library, words.dictionary), words.indices, offsets
    )
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in samples
    ]


@pytest.mark.parametrize("max_common_words", [0, 300, 2**19])
def test_token_ids_match_reference_and_round_trip(
    corpus, texts, tokenizer, token_ids, max_common_words
):
    round_trip_df = bpe.decode(
        bpe.encode(corpus, tokenizer, max_common_words), tokenizer
    )
    assert collect_by_doc_id(round_trip_df, "ids", "text") == {
        doc_id: (token_ids[doc_id], text or "") for doc_id, text in texts.items()
    }


def test_rare_word_ids_are_not_broadcast_even_when_files_are_small(
    corpus, tokenizer, capsys
):
    bpe.encode(corpus, tokenizer).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer, library):
    rows = collect_rows(
        bpe.build_word_table(make_documents_df(spark, ["so so so.", "so."]), tokenizer),
        "word",
    )
    expected = {" so": 2, ".": 2, "so": 2}
    assert rows == [
        {"word": w.encode(), "occurrences": n, "ids": library.encode(w).ids}
        for w, n in expected.items()
    ]


def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(
    spark, tokenizer, library
):
    id_sequences = [
        list(range(50_257)),
        library.encode("😀").ids[:1],
        [64, 10**6, 65],
        [],
    ]
    rows = [
        {"doc_id": i, "ids": ids}
        for i, ids in enumerate([*id_sequences, None, [None, -1, 64]])
    ]
    decoded_df = bpe.decode(
        frame(spark, rows, "doc_id bigint, ids array<int>"), tokenizer
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "a",
    ]
    assert collect_by_doc_id(decoded_df, "text") == dict(enumerate(expected))


def test_rejects_tokenizer_incompatible_with_per_word_encoding(
    spark, library, tmp_path
):
    (path := tmp_path / "lowering.json").write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, path)
