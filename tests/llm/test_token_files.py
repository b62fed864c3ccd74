from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from cairnway.llm.token_files import TokenFile, read_token_files, write_token_files
from cairnway.llm.tokenizer import ByteBpe
from tests.builders import column
from tests.llm.corpora import collect_by_doc_id


def with_start_offsets(token_ids, end_id):
    ids_by_doc = {doc_id: [*token_ids[doc_id], end_id] for doc_id in sorted(token_ids)}
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return {doc_id: (next(offsets), ids) for doc_id, ids in ids_by_doc.items()}


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_ids_in_order_and_support_random_access(
    spark, corpus, tokenizer, token_ids, tmp_path, end_id, id_type
):
    write_token_files(corpus, tmp_path, tokenizer, end_id)
    expected = with_start_offsets(token_ids, end_id)
    assert (
        collect_by_doc_id(read_token_files(spark, tmp_path), "start", "ids") == expected
    )

    stored_ids = []
    for file_name in column(
        spark.read.parquet(f"{tmp_path}/manifest"), "file", "start"
    ):
        token_file = TokenFile(pa.BufferReader((tmp_path / file_name).read_bytes()))
        stored_ids += np.fromfile(
            tmp_path / file_name, id_type, token_file.offsets(0, len(token_file))[-1]
        ).tolist()
        middle = len(token_file) // 2
        assert token_file.ids(middle, middle + 1).to_pylist() == [
            expected[token_file.doc_ids(middle, middle + 1)[0]][1]
        ]
    assert stored_ids == [token for _, ids in expected.values() for token in ids]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus, tmp_path, tokenizer, end_id)


def test_task_retries_do_not_corrupt_output(spark, corpus, token_ids, tmp_path):
    class FlakyTokenizer(ByteBpe):
        def split(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            return super().split(texts)

    write_token_files(corpus, tmp_path, FlakyTokenizer(spark), end_id=2)
    assert collect_by_doc_id(
        read_token_files(spark, tmp_path), "start", "ids"
    ) == with_start_offsets(token_ids, 2)


@pytest.mark.parametrize("content", [b"", bytes(500)])
def test_rejects_file_without_trailer(content):
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(content))
