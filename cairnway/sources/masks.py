"""Deletion masks (deletion vectors) that mark rows as deleted without rewriting their Parquet files.

A mask is a bitmap over a block of 1,024 consecutive rows in a file. Only blocks with deleted rows have
one, so masks are far smaller than their table and can be applied at read time with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MASK_ROWS = 1024
MASKS_SCHEMA = "mask_file string, mask_no bigint, mask_bits array<bigint>"

# A row's physical position: its file path relative to the table root, and its row index in that file.
ROW_POSITION_EXPRS = (
    "substring_index(_metadata.file_path, '/', -4) AS _file",
    "_metadata.row_index AS _row",
)
IS_MASKED = (
    f"_file = mask_file AND _row DIV {MASK_ROWS} = mask_no "
    f"AND getbit(mask_bits[int(_row % {MASK_ROWS} DIV 64)], int(_row % 64)) = 1"
)
MASKED_FOLDER = "substring_index(mask_file, '/', 3)"

_WORD_INDEXES = range(MASK_ROWS // 64)
# About 80 MB. Above this threshold, masks are applied with a shuffle hash join.
_MAX_BROADCAST_MASKS = 2**18


def build_deletion_masks(positions: DataFrame) -> DataFrame:
    """Build masks from distinct row positions (`ROW_POSITION_EXPRS`), with each mask's deleted row count in `hidden`."""
    word_index_sql = f"_row % {MASK_ROWS} DIV 64"
    bit_sql = "shiftleft(1L, int(_row % 64))"
    words_sql = ", ".join(
        f"bit_or(if({word_index_sql} = {i}, {bit_sql}, 0))" for i in _WORD_INDEXES
    )
    blocks = positions.groupBy(
        expr("_file AS mask_file"), expr(f"_row DIV {MASK_ROWS} AS mask_no")
    )
    return blocks.agg(
        expr(f"array({words_sql}) AS mask_bits"), expr("count(*) AS hidden")
    )


def merge_deletion_masks(masks: DataFrame) -> DataFrame:
    """Merge `masks` into one mask per block using bitwise OR."""
    words_sql = ", ".join(f"bit_or(mask_bits[{i}])" for i in _WORD_INDEXES)
    return masks.groupBy("mask_file", "mask_no").agg(
        expr(f"array({words_sql}) AS mask_bits")
    )


def choose_join_hint(mask_count: int) -> str:
    return "broadcast" if mask_count <= _MAX_BROADCAST_MASKS else "shuffle_hash"


def apply_deletion_masks(df: DataFrame, masks: DataFrame, mask_count: int) -> DataFrame:
    """Filter out the rows that `masks` marks as deleted.

    `df` must include the `ROW_POSITION_EXPRS` columns. `mask_count` is an upper bound on the number of masks.
    """
    return df.join(
        masks.hint(choose_join_hint(mask_count)), expr(IS_MASKED), "left_anti"
    )
