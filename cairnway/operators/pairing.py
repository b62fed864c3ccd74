"""Many-to-many equi-join for keys that are skewed on both sides."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cairnway.operators.skew import skew_join, repartition_for_fanout
from cairnway.session import checkpoint, task_rows


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, distributing the output of each hot key across tasks.

    A few thousand rows on each side produce millions of matches from too few input bytes for Spark
    to detect the skew. Both sides of such a key are therefore salted into slices. Each pair of slices
    becomes a separate join key that produces roughly the target number of rows per task.
    """
    keys = list(keys)
    rows_per_slice = isqrt(task_rows(left.sparkSession))
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false AS _left")
    )
    slice_counts = checkpoint(
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(_left) / {rows_per_slice}) AS _left_slices"),
            expr(f"ceil(count_if(NOT _left) / {rows_per_slice}) AS _right_slices"),
        )
        .where("greatest(_left_slices, _right_slices) > 1")
    )
    if slice_counts.isEmpty():
        return left.join(right, keys)

    salted_keys = [*keys, "_left_slice", "_right_slice"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        matched = skew_join(df, slice_counts, keys, spread_by=df.columns).where(
            f"NOT _{other_side}_slices <=> 0"
        )
        salt_expr = f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_{side}_slices, 1)) AS _{side}_slice"
        replicate_expr = f"explode(sequence(0L, coalesce(_{other_side}_slices, 1) - 1)) AS _{other_side}_slice"
        return repartition_for_fanout(
            matched.selectExpr(*df.columns, salt_expr, replicate_expr), *salted_keys
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), salted_keys)
        .drop("_left_slice", "_right_slice")
    )
