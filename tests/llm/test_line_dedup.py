import re

from cairnway.llm import corpus as storage
from cairnway.llm.line_dedup import dedup_lines
from tests.llm.corpora import collect_by_doc_id, make_documents_df

# doc_id -> (input text, expected text, removed line spans)
CASES = {
    1: ("a\nb\nc\nd", "a\nb\nc\nd", []),
    2: ("x\na\nb\nc\nd\ny", "x\ny", [(1, 5)]),
    3: ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
    4: (" a\r\n\n\tb\nc \n", "", [(0, 4)]),
    5: ("k\nk\nk\nk\nk", "k", [(1, 5)]),
    6: ("a\nb\nc\na\nb\nc\nq\nb\nc\nd", "q", [(0, 6), (7, 10)]),
    7: ("A\nb\nc", "A\nb\nc", []),
    8: ("\n\n\n\n", "\n\n\n\n", []),
    9: ("\n\n\n\n", "\n\n\n\n", []),
    10: ("a\nb", "a\nb", []),
    11: (None, "", []),
    12: ("x\na\nb\né", "é", [(0, 3)]),
}


def test_removes_duplicate_windows_and_merges_their_lines_into_spans(spark):
    result_df = dedup_lines(
        make_documents_df(
            spark, {doc_id: text for doc_id, (text, _, _) in reversed(CASES.items())}
        )
    )
    assert collect_by_doc_id(result_df, "text", "spans", "n_lines", "n_removed") == {
        doc_id: (
            expected_text,
            [{"start": start, "end": end} for start, end in spans],
            text.count("\n") + 1 if text else 0,
            sum(end - start for start, end in spans),
        )
        for doc_id, (text, expected_text, spans) in CASES.items()
    }


def test_splitting_hot_keys_preserves_results(corpus, texts, limit_task_rows):
    limit_task_rows(16)
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            if (window := tuple(lines[i].encode().strip() for i in indices)) in seen:
                removed.update(range(indices[0], indices[2] + 1))
            seen.add(window)
        expected[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    assert collect_by_doc_id(dedup_lines(corpus), "text") == expected


def test_plans_contain_no_python_udfs(corpus, capsys, monkeypatch):
    original_checkpoint = storage.checkpoint_as_table
    monkeypatch.setattr(
        storage,
        "checkpoint_as_table",
        lambda df: df.explain() or original_checkpoint(df),
    )
    dedup_lines(corpus).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 1
    assert not re.search("Python|Pandas|InArrow", plans)
