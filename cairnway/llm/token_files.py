"""Binary files of token ids for training, with Elias-Fano encoded document offsets.

A folder contains `.tokens` files and a Parquet `manifest` that lists them in order. Each file has the
following layout, with all numbers little-endian:

- the concatenated token ids of its documents, as 2- or 4-byte unsigned integers, so that a data
  loader can memory-map them from offset 0;
- the document offsets into that array, from 0 to its length, as `EliasFano`;
- the document ids relative to the first document id, as `EliasFano`;
- a trailer: the first document id, the document and token counts, the size of the offsets in bytes,
  the width of a token id in bytes, and the magic bytes `CWTOKEN1`.

The manifest is written last and lists only files from successful tasks, so failed or retried
tasks do not affect readers.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cairnway.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    flatten_list,
    list_column,
    run_offsets,
)
from cairnway.llm.bits import EliasFano
from cairnway.llm.corpus import Documents, as_corpus
from cairnway.llm.tokenizer import ByteBpe, encode_words, concat_word_ids, pack_ids
from cairnway.sources.filesystem import Folder, get_arrow_filesystem, task_output

_MAGIC = b"CWTOKEN1"
_TRAILER_FORMAT = "<qQQQQ8s"
_MAX_CACHE_BYTES = 32 * 2**20
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: Documents,
    folder: str,
    tokenizer: ByteBpe,
    end_id: int,
    file_text_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize the documents, append `end_id` to each and write them to a new `folder`, ordered by id.

    Each file covers at most about `file_text_bytes` of text. Null or empty text is encoded as just `end_id`,
    and empty input produces an empty manifest. Rows with a null id are dropped, and rows sharing an id count
    as one document. Fails if the folder already has a manifest.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must be from 0 to 2**31 - 1.")
    corpus = as_corpus(docs)
    target = Folder(corpus.spark, folder).uri
    id_dtype = np.dtype("<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        filesystem, path = get_arrow_filesystem(target)
        filename = f"{first_chunk['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.tokens"
        encoder = _CachingEncoder(tokenizer)
        doc_ids = []
        token_counts = []
        with task_output(filesystem, f"{path}/{filename}") as stream:
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = flatten_list(encoder.encode(chunk["text"]))
                stream.write(
                    np.insert(
                        token_ids.to_numpy().astype(id_dtype), offsets[1:], end_id
                    )
                )
                doc_ids.append(chunk["doc_id"].to_numpy().copy())
                token_counts.append(np.diff(offsets) + 1)
            doc_ids, offsets = np.concatenate(doc_ids), lengths_to_offsets(
                np.concatenate(token_counts)
            )
            stream.write(_build_footer(doc_ids, offsets, id_dtype.itemsize))
        entry = {
            "file": filename,
            "first_doc_id": doc_ids[0],
            "n_docs": len(doc_ids),
            "n_ids": offsets[-1],
        }
        yield pa.RecordBatch.from_pylist([entry])

    parallelism = corpus.spark.sparkContext.defaultParallelism
    partitions_per_core = corpus.text_bytes // (parallelism * file_text_bytes) + 1
    sorted_texts = corpus.texts.repartitionByRange(
        partitions_per_core * parallelism, "doc_id"
    ).sortWithinPartitions("doc_id")
    manifest = sorted_texts.mapInArrow(
        write_partition, "file string, first_doc_id bigint, n_docs bigint, n_ids bigint"
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("first_doc_id")) - col("n_ids")
    manifest.withColumn("start", start_offset).write.parquet(f"{target}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its token `ids`, and `start`, its token offset across all files.

    `packed` contains the same token ids as little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_arrow_filesystem(source)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                doc_offsets = token_file.offsets(0, len(token_file))[:-1]
                for start, stop in pairwise(run_offsets(doc_offsets // _IDS_PER_BATCH)):
                    token_ids = token_file.ids(start, stop)
                    columns = [
                        token_file.doc_ids(start, stop),
                        entry["start"] + doc_offsets[start:stop],
                        token_ids,
                        pack_ids(token_ids),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids", "packed"])

    manifest = spark.read.parquet(f"{source}/manifest")
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>, packed binary"
    )


class TokenFile:
    """Random-access reader for one token file. Methods take a range of document indices, `[start, stop)`."""

    def __init__(self, stream: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        index_end = stream.size() - trailer_size
        trailer = stream.read_at(trailer_size, index_end) if index_end >= 0 else b""
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a whole token file.")
        self._first_id, self._count, num_tokens, offsets_size, self._width, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        index_data = stream.read_at(
            index_end - num_tokens * self._width, num_tokens * self._width
        )
        self._bounds = EliasFano.from_bytes(index_data[:offsets_size], self._count + 1)
        self._id_steps = EliasFano.from_bytes(index_data[offsets_size:], self._count)
        self._stream = stream

    def __len__(self) -> int:
        return self._count

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return each document's token offset in the file, followed by the end offset of the last one."""
        return self._bounds.at(np.arange(start, stop + 1)).view(np.int64)

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        return self._id_steps.at(np.arange(start, stop)).view(np.int64) + self._first_id

    def ids(self, start: int, stop: int) -> pa.Array:
        """Return each document's token ids, reading only the required byte range."""
        offsets = self.offsets(start, stop)
        data = self._stream.read_at(
            (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
        )
        return list_column(
            np.frombuffer(data, f"<u{self._width}").astype(np.int32),
            offsets - offsets[0],
        )


def _build_footer(doc_ids: np.ndarray, offsets: np.ndarray, width: int) -> bytes:
    encoded_offsets = EliasFano.of(offsets).to_bytes()
    encoded_doc_ids = EliasFano.of(doc_ids - doc_ids[0]).to_bytes()
    trailer = struct.pack(
        _TRAILER_FORMAT,
        doc_ids[0],
        len(doc_ids),
        offsets[-1],
        len(encoded_offsets),
        width,
        _MAGIC,
    )
    return encoded_offsets + encoded_doc_ids + trailer


class _CachingEncoder:
    """Encoder that caches each word's token ids across chunks, up to `_MAX_CACHE_BYTES` and without eviction."""

    def __init__(self, tokenizer: ByteBpe):
        self._split = tokenizer.split
        self._loaded = tokenizer.load()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._split(texts)
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays(
            [self._ids, encode_words(self._loaded, uncached_words)]
        )
        if (
            self._words.nbytes + uncached_words.nbytes + token_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return concat_word_ids(
            token_ids, cache_indices[words.indices.to_numpy()], offsets
        )
