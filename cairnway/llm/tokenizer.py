"""Byte-level BPE tokenization that encodes only the distinct words in a batch of texts."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cairnway.llm.arrays import binary_column, flatten_bytes, flatten_list, list_column

if TYPE_CHECKING:
    from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_CALL = 512
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
# In any Unicode version, the UTF-8 encoding of non-ASCII whitespace ends in one of these bytes.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1]
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
}
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """Wrapper for using a `tokenizers` tokenizer in Spark tasks, with truncation and padding disabled.

    `path` is a local file on the driver. It defaults to `DEFAULT_FILE` in the directory given by
    the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _require_byte_level(config)
        self._definition = spark.sparkContext.broadcast(config_json)
        self.largest_id = max(_build_vocab(config).values())
        self._left, self._right = _build_boundary_tables(
            [token["content"] for token in config["added_tokens"]]
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words whose concatenated token ids equal those of the full text.

        A word is a run of the tokenizer's pre-tokens. Splits occur only at pre-token boundaries that
        hold in every Unicode version: before whitespace that follows non-whitespace, and before
        ASCII punctuation that follows an ASCII letter or digit.
        """
        data, text_offsets = flatten_bytes(texts)
        left, right = (
            np.frombuffer(bytearray(data).translate(table), np.uint8)
            for table in (self._left, self._right)
        )
        # No character from U+00C0 to U+07FF is whitespace.
        left[1:] |= ((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)) * np.uint8(
            _BEFORE_SPACE
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = left[:-1] & right[1:]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_column(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, text_offsets
        )

    def load(self) -> Tokenizer:
        # Import lazily so that the other operators work without the library installed.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> pa.Array:
        """Return the decoded bytes of each token id, or empty bytes for unused ids."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        pieces = [b""] * (self.largest_id + 1)
        for piece, token_id in _build_vocab(json.loads(self._definition.value)).items():
            is_byte_level = all(char in char_to_byte for char in piece)
            pieces[token_id] = (
                bytes(map(char_to_byte.get, piece)) if is_byte_level else piece.encode()
            )
        return pa.array(pieces, pa.binary())


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Invalid UTF-8 is decoded as replacement characters."""
    token_ids = [np.zeros(0, np.int32)]
    word_indices = [np.zeros(0, np.int32)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        texts = [word.decode(errors="replace") for word in batch]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoding.ids, np.int32))
        word_indices.append(np.array(encoding.word_ids, np.int32) + start)
    return list_column(
        np.concatenate(token_ids),
        np.searchsorted(np.concatenate(word_indices), np.arange(len(words) + 1)),
    )


def concat_word_ids(
    ids_per_word: pa.Array,
    word_indices: np.ndarray | pa.Array,
    text_offsets: np.ndarray,
) -> pa.Array:
    """Concatenate the token ids of each text's words, given as a ragged array of indices into `ids_per_word`."""
    token_ids, word_offsets = flatten_list(ids_per_word.take(word_indices))
    return list_column(token_ids, word_offsets[text_offsets])


def pack_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of token ids as little-endian unsigned 32-bit integers, for checksums and data loaders."""
    values, offsets = flatten_list(id_lists)
    return binary_column(values.to_numpy().astype("<u4"), 4 * offsets)


def _build_vocab(config: dict) -> dict[str, int]:
    return config["model"]["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without a normaliser, a prefix space or dropout can be encoded by word."
        )


def _build_boundary_tables(added_tokens: list[str]) -> tuple[bytes, bytes]:
    """Build lookup tables such that a nonzero `left[a] & right[b]` marks a word boundary between bytes a and b."""
    left, right = bytearray(256), bytearray(256)
    for byte in {*range(0x21, 0x7F), *range(0x80, 0xC0)} - _WHITESPACE_LAST_BYTES:
        left[byte] = _BEFORE_SPACE | _BEFORE_PUNCTUATION * bytes([byte]).isalnum()
    inside_added_token = b"".join(token.encode()[1:] for token in added_tokens)
    for chars, flag in (
        (string.whitespace, _BEFORE_SPACE),
        (string.punctuation, _BEFORE_PUNCTUATION),
    ):
        for byte in set(chars.encode()) - set(inside_added_token):
            right[byte] = flag
    return bytes(left), bytes(right)
