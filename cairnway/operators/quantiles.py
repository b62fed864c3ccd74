"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. That is the fastest
approach for normal-sized groups; hot groups are ranked block by block instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from cairnway.functions import named_columns
from cairnway.operators.sequences import IN_HOT_GROUP, Sequences, group_sum, running_sum

# Maps each expression to its output columns and probabilities, e.g. {"time_delta": {"median_gap": 0.5}}.
Quantiles = Mapping[str, Mapping[str, float]]


def compute_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    source_row_count: int | None = None,
) -> DataFrame:
    """Return one row per key with a column per requested quantile, given each distinct `value` and its `count`."""
    ordered_values = Sequences.of(counts, keys, ("value",), source_row_count)
    ranked = ordered_values.scan(
        through=running_sum("count"), total=group_sum("count")
    ).rows

    def value_at_rank_sql(rank: str) -> str:
        return f"min(if(through > {rank}, value, NULL))"

    def quantile_sql(probability: float) -> str:
        rank = f"(total - 1) * {probability}D"
        lower = value_at_rank_sql(f"floor({rank})")
        upper = value_at_rank_sql(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked.groupBy(*keys).agg(
        *named_columns(
            **{
                name: quantile_sql(probability)
                for name, probability in probabilities.items()
            }
        )
    )


def aggregate_with_quantiles(
    groups: Sequences, quantiles: Quantiles, **aggregates: Column | str
) -> DataFrame:
    """Return one row per group with the given aggregates and exact quantiles. Nulls are ignored."""
    columns = dict(aggregates)
    for value_expr, probabilities in quantiles.items():
        in_memory_expr = (
            f"if({IN_HOT_GROUP}, NULL, {value_expr})" if groups.is_cut else value_expr
        )
        probabilities_sql = ", ".join(
            f"{probability}D" for probability in probabilities.values()
        )
        columns |= {
            name: f"percentile({in_memory_expr}, array({probabilities_sql}))[{i}]"
            for i, name in enumerate(probabilities)
        }
    summary = groups.frame.groupBy(*groups.keys).agg(*named_columns(**columns))
    if not groups.is_cut:
        return summary
    join_key = struct(*groups.keys)
    hot_quantiles = groups.hot.per_block(
        _compute_hot_group_quantiles(groups, quantiles)
        .withColumn("_key", join_key)
        .drop(*groups.keys)
    )
    coalesced = {
        name: coalesce(name, f"_hot_{name}")
        for probabilities in quantiles.values()
        for name in probabilities
    }
    return (
        summary.withColumn("_key", join_key)
        .join(hot_quantiles, "_key", "left")
        .withColumns(coalesced)
        .select(summary.columns)
    )


def _compute_hot_group_quantiles(groups: Sequences, quantiles: Quantiles) -> DataFrame:
    values_sql = ", ".join(f"double({value_expr})" for value_expr in quantiles)
    counts = (
        groups.hot_groups.frame.selectExpr(
            *groups.keys, f"posexplode(array({values_sql})) AS (measure, value)"
        )
        .where("value IS NOT NULL")
        .groupBy(*groups.keys, "measure", "value")
        .count()
    )
    all_probabilities = {
        name: probability
        for probabilities in quantiles.values()
        for name, probability in probabilities.items()
    }
    pivot_exprs = {
        f"_hot_{name}": f"max(if(measure = {i}, {name}, NULL))"
        for i, probabilities in enumerate(quantiles.values())
        for name in probabilities
    }
    by_measure = compute_quantiles_from_counts(
        counts, (*groups.keys, "measure"), all_probabilities, groups.size
    )
    return by_measure.groupBy(*groups.keys).agg(*named_columns(**pivot_exprs))
