"""Check that all operators and stages handle null IDs, duplicate rows, extra columns and empty tables consistently."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from cairnway.llm import queries
from cairnway.llm.periodic_runs import collapse_periodic_runs
from tests.builders import frame, collect_rows

# All test texts are synthetic.
PASSAGE = "\n".join(
    " ".join(f"line{line}word{word}" for word in range(30)) for line in range(4)
)
CLEAN_ROWS = [
    (1, PASSAGE),
    (2, PASSAGE),
    (3, f"{PASSAGE} more"),
    (4, None),
    (5, ""),
    (7, "the answer"),
    (8, "zebra"),
]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    *CLEAN_ROWS[:4],
    (None, PASSAGE),
    (None, None),
    (8, "aardvark"),
    (8, None),
]
LABELS = [(1, 1), (4, 1), (5, None), (7, 1), (8, 0)]
BENCHMARK_ITEMS = [(1, "The answer"), (2, None)]
CONFLICTING_COLUMNS = """row size count first start end spans cell block digest shard slot range ids score label kept words copies
              runs"""


def periodic_runs(spark, data_dir):
    return collapse_periodic_runs(queries.read_table(spark, data_dir))


QUERIES = [
    queries.ngram_jaccard_join,
    queries.quality_classifier,
    queries.line_dedup,
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.exact_dedup,
    queries.balanced_shards,
    queries.benchmark_decontamination,
    queries.suffix_array_dedup,
    queries.token_id_files,
    periodic_runs,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    def make_df(rows, schema):
        column_names = [field.split()[0] for field in schema.split(",")]
        return frame(
            spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
        ).coalesce(1)

    def write_dataset(name, rows, extra_names=""):
        folder = tmp_path_factory.mktemp(name)
        extra_columns = dict.fromkeys(
            extra_names.split(), expr("if(doc_id % 2 = 0, map('a', 1), NULL)")
        )
        make_df(rows, "doc_id bigint, text string").withColumns(
            extra_columns
        ).write.parquet(f"{folder}/documents.parquet")
        labels, items = (LABELS, BENCHMARK_ITEMS) if rows else ([], [])
        make_df(labels, "doc_id bigint, quality int").withColumns(
            extra_columns
        ).write.parquet(f"{folder}/labels.parquet")
        make_df(items, "item_id bigint, text string").write.parquet(
            f"{folder}/benchmark.parquet"
        )
        return str(folder)

    return [
        write_dataset("tidy", CLEAN_ROWS),
        write_dataset("untidy", DIRTY_ROWS, CONFLICTING_COLUMNS),
        write_dataset("blank", CLEAN_ROWS[3:5]),
        write_dataset("empty", []),
    ]


def run_job_on_folders(job, spark, folders):
    def run_job(folder):
        result_df = job(spark.newSession(), folder)
        return result_df.dtypes, collect_rows(result_df, "doc_id")

    with ThreadPoolExecutor(len(folders)) as pool:
        return list(pool.map(run_job, folders))


@pytest.mark.parametrize("query", QUERIES)
def test_operators_handle_edge_case_rows(spark, folders, query):
    (dtypes, clean_rows), dirty_result, (_, blank_rows), empty_result = (
        run_job_on_folders(query, spark, folders)
    )
    assert [row["doc_id"] for row in clean_rows] == [doc_id for doc_id, _ in CLEAN_ROWS]
    assert dirty_result == (dtypes, clean_rows)
    assert [row["doc_id"] for row in blank_rows] == [4, 5]
    assert empty_result == (dtypes, [])


@pytest.mark.parametrize(
    ("stage", "dropped", "blank_kept"),
    list(
        zip(
            STAGES,
            [{4, 5, 8}, {2, 5}, {2, 3}, {7}, set()],
            [0, 1, 2, 2, 2],
            strict=True,
        )
    ),
)
def test_stages_handle_edge_case_rows(spark, folders, stage, dropped, blank_kept):
    def run_stage(session, folder):
        return stage(session, queries.read_table(session, folder), folder)

    (dtypes, clean_rows), (dirty_dtypes, dirty_rows), (_, blank_rows), empty_result = (
        run_job_on_folders(run_stage, spark, folders)
    )
    assert [row["doc_id"] for row in clean_rows] == [
        doc_id for doc_id, _ in CLEAN_ROWS if doc_id not in dropped
    ]
    assert [{name: row[name] for name, _ in dtypes} for row in dirty_rows] == clean_rows
    assert stage is STAGES[-1] or [name for name, _ in dirty_dtypes] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS.split(),
    ]
    assert (len(blank_rows), empty_result) == (blank_kept, (dtypes, []))
