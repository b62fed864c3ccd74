from random import Random

import numpy as np
import pytest

from cairnway.llm import paragraph_dedup
from cairnway.llm.arrays import flatten_list, list_column
from cairnway.llm.corpus import as_corpus
from cairnway.llm.paragraph_dedup import Banding, dedup_paragraphs, tune_bands
from cairnway.llm.spans import remove_spans
from cairnway.session import setting_held
from tests.event_log import recorded
from tests.llm import naive
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    wrap_words,
    make_random_words,
)


def test_tune_bands_maximizes_selectivity_at_target_recall():
    assert tune_bands(0.8) == Banding(bands=9, rows=4)
    assert Banding(9, 4).recall(0.8) >= 0.99 > Banding(9, 5).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01)


@pytest.mark.parametrize("block_bytes", [2**18, 4000])
def test_keeps_first_paragraph_of_each_connected_component(spark, block_bytes):
    """Words are shuffled to preserve each paragraph's word set without triggering substring deduplication."""
    rng = Random(5)
    paragraphs, chained_words, base_words = (
        [make_random_words(rng, 40) for _ in range(30)],
        make_random_words(rng, 40),
        make_random_words(rng, 40),
    )
    paragraphs += [
        chained_words := apply_random_edits(rng, chained_words, rng.choice([2, 4, 9]))
        for _ in range(40)
    ]
    paragraphs += [
        apply_random_edits(rng, base_words, rng.randrange(7)) for _ in range(80)
    ]
    rng.shuffle(paragraphs)
    lines = {
        divmod(i, 3): " ".join(rng.sample(words, 40)) + "\n"
        for i, words in enumerate(paragraphs)
    }
    pairs = naive.find_similar_pairs(
        {line_key: naive.shingles(line, 1) for line_key, line in lines.items()}, 0.8
    )
    representatives = set(naive.find_connected_components(lines, pairs).values())
    assert 30 < len(representatives) < 120

    def build_texts(line_keys):
        return {
            doc_id: "".join(
                lines[doc_id, n] for n in range(3) if (doc_id, n) in line_keys
            )
            for doc_id in range(50)
        }

    result_df = dedup_paragraphs(
        make_documents_df(spark, build_texts(lines)),
        width=1,
        banding=Banding(16, 2),
        block_bytes=block_bytes,
    )
    assert collect_by_doc_id(result_df, "text") == build_texts(representatives)


def test_default_banding_has_high_recall_at_threshold(spark):
    rng = Random(6)
    originals = [make_random_words(rng, 49) for _ in range(300)]
    near_duplicates = [[*words[:24], "other", *words[25:]] for words in originals]
    deduped = collect_by_doc_id(
        dedup_paragraphs(
            make_documents_df(
                spark, [" ".join(words) for words in originals + near_duplicates]
            )
        ),
        "text",
    )
    assert [deduped[doc_id].split() for doc_id in range(300)] == originals
    assert sum(deduped[doc_id] == "" for doc_id in range(300, 600)) >= 292


def test_removes_near_duplicates_regardless_of_line_wrapping_or_script(spark):
    rng = Random(9)
    words = make_random_words(rng, 200)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(5000))
    texts = [
        " ".join(words),
        f"Title\n\n{wrap_words(apply_random_edits(rng, words, 3), 12)}\n\nEnd",
    ]
    texts += [
        cjk_text,
        cjk_text,
        cjk_text[:900] + "。" + cjk_text[901:3000] + cjk_text[3002:],
        "=" * 300,
        "=" * 300,
        "=" * 255,
    ]
    texts += ["=" * 255, "".join(reversed(cjk_text))]
    expected = [texts[0], "Title\n\nEnd", cjk_text, "", "", "=" * 300, "", *texts[7:]]
    assert collect_by_doc_id(
        dedup_paragraphs(make_documents_df(spark, texts)), "text"
    ) == dict(enumerate(expected))


def test_default_settings_approximate_all_pairs_comparison(spark):
    rng = Random(4)
    originals = [make_random_words(rng, rng.randrange(25, 120)) for _ in range(60)]
    paragraphs = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(3)))
        for _ in range(400)
    ]
    pairs = naive.find_similar_pairs(
        {doc_id: naive.shingles(text, 5) for doc_id, text in enumerate(paragraphs)}, 0.8
    )
    representatives = set(naive.find_connected_components(range(400), pairs).values())
    deduped = collect_by_doc_id(
        dedup_paragraphs(make_documents_df(spark, paragraphs)), "text"
    )
    removed_ids = {doc_id for doc_id, text in deduped.items() if not text}
    assert (
        len(removed_ids - representatives) >= 0.99 * (400 - len(representatives)) > 150
    )
    # A component's representative is removed only if all its words are covered by passages that occur earlier.
    for doc_id in removed_ids & representatives:
        words, preceding_text = paragraphs[doc_id].split(), "\n".join(
            paragraphs[:doc_id]
        )
        duplicate_spans = (
            range(i, i + 25)
            for i in range(len(words) - 24)
            if " ".join(words[i : i + 25]) in preceding_text
        )
        assert set().union(*duplicate_spans) == set(range(len(words)))


def test_removes_embedded_duplicate_passages_and_preserves_other_text(spark):
    rng = Random(8)
    passages = [
        [f"p{passage_id}-{i}" for i in range(49 + passage_id)]
        for passage_id in range(20)
    ]
    paragraphs = [
        make_random_words(rng, rng.randrange(90))
        + passages[i % 20]
        + make_random_words(rng, 70)
        for i in range(60)
    ]
    clean_texts = [
        " ".join(make_random_words(rng, 3000)),
        "A short notice.",
        "A short notice.",
        "",
        "é\n\n",
        None,
    ]
    deduped = collect_by_doc_id(
        dedup_paragraphs(
            make_documents_df(
                spark, [*map(" ".join, paragraphs), *clean_texts, "la " * 9000]
            )
        ),
        "text",
    )
    assert [deduped[doc_id].split() for doc_id in range(20)] == paragraphs[:20]
    for doc_id in range(20, 60):
        assert deduped[doc_id] == " ".join(
            word for word in paragraphs[doc_id] if word not in passages[doc_id % 20]
        )
    assert [deduped[60 + i] for i in range(len(clean_texts))] == [
        text or "" for text in clean_texts
    ]
    assert len(deduped[66]) < 100


@pytest.mark.parametrize("task_rows", [10**6, 20])
def test_removes_entire_frequent_passage_at_any_position(
    spark, limit_task_rows, task_rows
):
    """Lines are short and separated by blank lines, since a full paragraph would be dropped as a near-duplicate."""
    limit_task_rows(task_rows)
    words = [f"pé{i}" for i in range(70)]
    passage = wrap_words(words, 10)
    capitalized = wrap_words(words, 9).replace("p", "P")
    cases = [
        (f"first {passage} last", f"first {passage} last"),
        (passage, ""),
        (f"{passage} after", "after"),
        (f"before\n{passage}", "before\n"),
        (f"a {capitalized}\tb", "a \tb"),
        (f"c {passage} d {passage} e", "c d e"),
        (f"f first {passage} last g", "f g"),
        (f"h {wrap_words(words[7:61], 12)} i", "h i"),
        *((f"x{n} {passage} y{n}", f"x{n} y{n}") for n in range(60)),
    ]
    texts, expected = (
        [text.replace("\n", "\n\n") for text in case_texts]
        for case_texts in zip(*cases, strict=True)
    )
    assert collect_by_doc_id(
        dedup_paragraphs(make_documents_df(spark, list(texts))), "text"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("colliding", ["all", "none"])
def test_removal_requires_band_collision_and_word_verification(
    spark, monkeypatch, colliding
):
    rng = Random(2)
    original_describe_units = paragraph_dedup._describe_units
    passage = " ".join(f"p{i}" for i in range(60))
    paragraph = make_random_words(rng, 200)
    a, b, c, d = (" ".join(make_random_words(rng, 50)) for _ in range(4))
    texts = [f"{a} 1 {passage} 2 {b}", f"{c} {passage} {d}", *[" ".join(paragraph)] * 2]
    texts.append(" ".join(apply_random_edits(rng, paragraph, 2)))

    def describe_with_forced_keys(chunk, **kwargs):
        units = original_describe_units(chunk, **kwargs)
        keys, offsets = flatten_list(units["bands"])
        forced_keys = np.random.default_rng().integers(
            1 if colliding == "all" else 2**62, size=len(keys)
        )
        return units | {"bands": list_column(forced_keys, offsets)}

    monkeypatch.setattr(paragraph_dedup, "_describe_units", describe_with_forced_keys)
    expected = [texts[0], f"{c} {d}", texts[2], "", ""] if colliding == "all" else texts
    assert collect_by_doc_id(
        dedup_paragraphs(make_documents_df(spark, texts)), "text"
    ) == dict(enumerate(expected))


def test_paragraphs_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    rng = Random(3)
    row_counts = []
    original_map_groups = paragraph_dedup.map_groups
    boilerplate = make_random_words(rng, 24)
    texts = [
        " ".join([*boilerplate, *(f"own{doc_id}-{i}" for i in range(8))])
        for doc_id in range(1500)
    ]
    monkeypatch.setattr(
        paragraph_dedup,
        "map_groups",
        lambda df, *args: row_counts.append(df.count())
        or original_map_groups(df, *args),
    )
    result_df = dedup_paragraphs(
        make_documents_df(spark, [*texts, f"{texts[7]} more"]), block_bytes=8000
    )
    assert collect_by_doc_id(result_df, "text") == dict(enumerate([*texts, ""]))
    within_block_rows, cross_block_rows = row_counts
    assert cross_block_rows < 500 < within_block_rows


def test_remove_spans_does_not_shuffle_unaffected_documents(spark, tmp_path):
    corpus = as_corpus(
        spark.range(5000).selectExpr("id AS doc_id", "'text ' || id AS text")
    )
    spans_df = spark.range(0, 5000, 100).selectExpr(
        "id AS doc_id", "0L AS start", "5L AS end"
    )
    with setting_held(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), recorded(
        spark, tmp_path
    ) as metrics:
        actual = sorted(
            (row.doc_id, row.kept.decode())
            for row in remove_spans(corpus, spans_df).collect()
        )
    assert actual == [(i, f"text {i}" if i % 100 else f"{i}") for i in range(5000)]
    assert metrics.shuffled < 500


def test_band_keys_are_shuffled_once_and_match_within_and_across_chunks(
    spark, tmp_path
):
    """The synthetic documents share no words, except that the second and last are duplicates of the first."""
    words_expr = (
        "transform(sequence(1, 30), i -> 'w' || if(id IN (1, 399), 0, id) || '_' || i)"
    )
    docs_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    with setting_held(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), recorded(
        spark, tmp_path
    ) as metrics:
        removed_ids = [
            row.doc_id for row in dedup_paragraphs(docs_df).collect() if not row.text
        ]
    assert sorted(removed_ids) == [1, 399]
    assert (
        sum(row_count > 9 * 390 for row_count in metrics.shuffled_by_stage.values())
        == 1
    )
