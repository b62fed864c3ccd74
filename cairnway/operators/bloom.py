"""A Bloom filter built from Spark expressions, used to drop non-matching rows before a join shuffles them.

Each key sets three bits of one 64-bit word (a blocked filter; Putze, Sanders and Singler, WEA 2007). The
filter is a table with sixteen words per row, capped at `FILTER_WORDS` words so that it can always be
broadcast. At eight keys per word the false positive rate is about 4%. Far more keys would saturate the
filter, so a coarser key, such as a tile instead of a cell, is used in that case. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cairnway.functions import named_columns

FILTER_WORDS = "spark.cairnway.filterWords"
DEFAULT_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 8
_WORDS_PER_BLOCK = 16


def choose_filter_key(keys: DataFrame, candidates: Sequence[str], max_rows: int) -> str:
    """Return the first of `candidates` (finest first) that fits a filter, or the last. `keys` has at most `max_rows` rows."""
    capacity = _KEYS_PER_WORD * _get_filter_words(keys)
    if max_rows <= capacity:
        return candidates[0]
    counts = keys.selectExpr(
        *(f"approx_count_distinct({key})" for key in candidates)
    ).first()
    return next(
        (
            key
            for key, count in zip(candidates, counts, strict=True)
            if count <= capacity
        ),
        candidates[-1],
    )


def bloom_semi_join(
    df: DataFrame, keys: DataFrame, key: str, max_keys: int | None = None
) -> DataFrame:
    """Return the rows whose `key` appears in `keys`, plus some false positives. `max_keys` keeps the filter small."""
    # Spark may reorder a later join ahead of an inner join, but not ahead of a semi join.
    return _bloom_join(df, keys, key, max_keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, key: str, max_keys: int | None = None
) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out."""
    return _bloom_join(df, keys, key, max_keys, "left_anti")


def _bloom_join(
    df: DataFrame, keys: DataFrame, key: str, max_keys: int | None, how: str
) -> DataFrame:
    num_words = (
        _get_filter_words(df)
        if max_keys is None
        else min(_get_filter_words(df), max_keys // 2 + _WORDS_PER_BLOCK)
    )
    # Only the low six bits of the shift amount are used, so no masking is needed.
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {offset})))"
        for offset in (46, 52, 58)
    )
    word_index = f"pmod(xxhash64({key}), {num_words})"
    hash_cols = named_columns(
        _line=f"{word_index} DIV {_WORDS_PER_BLOCK}",
        _word=f"int({word_index} % {_WORDS_PER_BLOCK})",
        _bits=mask_sql,
    )
    block_sql = ", ".join(
        f"bit_or(if(_word = {i}, _bits, 0))" for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = (
        keys.select(*hash_cols)
        .groupBy(*named_columns(_set_line="_line"))
        .agg(*named_columns(_set=f"array({block_sql})"))
    )
    might_contain = expr("_line = _set_line AND _set[_word] & _bits = _bits")
    return (
        df.select("*", *hash_cols)
        .join(broadcast(bloom_filter), might_contain, how)
        .select(df.columns)
    )


def _get_filter_words(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(FILTER_WORDS, str(DEFAULT_FILTER_WORDS)))
