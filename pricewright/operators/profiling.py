"""Profiling of numeric columns: missing values, ranges, quantiles, correlations and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import finite_or_null, is_infinite, parse_as
from pricewright.functions.sketches import approx_distinct_count, approx_quantile
from pricewright.operators.moments import compute_moments_by_key, merge_moments
from pricewright.operators.ranks import equal_frequency_ranks, values_at_ranks
from pricewright.schema import RecordSchema, require_columns
from pricewright.support.frames import (
    aggregate_as_rows,
    limit_partitions,
    create_small_dataframe,
)

# Lower bound on each bin's proportion, since an empty bin would make the stability index infinite.
MIN_BIN_SHARE = 0.0001


def profile_raw_numbers(raw_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return parse outcome counts and finite-value statistics for each numeric column of raw string records."""
    require_columns(raw_df, schema.numbers)

    def build_profile_exprs(name: str) -> dict[str, Column]:
        text, value = F.col(name), F.col(f"{name}_value")
        finite = finite_or_null(value)
        return {
            "column_name": F.lit(name),
            "n_null": F.count("*") - F.count(text),
            "n_unreadable": F.count(text) - F.count(value),
            "n_nan": F.count_if(F.isnan(value)),
            "n_infinite": F.count_if(is_infinite(value)),
            "n_finite": F.count(finite),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
            "mean_value": F.avg(finite),
            "std_value": F.stddev_samp(finite),
        }

    parsed_cols = {
        f"{name}_value": parse_as(F.col(name), schema.fields[name].dataType)
        for name in schema.numbers
    }
    return aggregate_as_rows(
        raw_df.withColumns(parsed_cols), map(build_profile_exprs, schema.numbers)
    )


def sketch_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, approximate distinct count and approximate quartiles of each column's finite values."""

    def build_sketch_exprs(name: str) -> dict[str, Column]:
        value = F.col(name)
        quartiles = approx_quantile(value, [0.25, 0.5, 0.75])
        return {
            "column_name": F.lit(name),
            "n_finite": F.count(value),
            "n_distinct": approx_distinct_count(value),
            "p25": quartiles[0],
            "p50": quartiles[1],
            "p75": quartiles[2],
        }

    return aggregate_as_rows(
        limit_partitions(_nullify_non_finite(df, columns)),
        map(build_sketch_exprs, columns),
    )


def compute_correlations(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, over the rows where both are finite.

    Moments are aggregated once, grouped by which columns are finite. Each pair then merges the groups
    in which both of its columns are finite. The correlation is null if either column is constant in those rows.
    """
    columns = schema.numbers
    finite_flags = {f"has_{name}": F.col(name).isNotNull() for name in columns}
    group_moments = compute_moments_by_key(
        _nullify_non_finite(df, columns)
        .withColumns(finite_flags)
        .fillna(0.0, schema.label),
        schema,
        *finite_flags,
    )

    def correlate_pair(i: int, j: int) -> tuple:
        merged = merge_moments(
            (
                moments
                for is_finite, moments in group_moments.items()
                if is_finite[i] and is_finite[j]
            ),
            schema,
        )
        correlation = None
        if merged.low[i] < merged.high[i] and merged.low[j] < merged.high[j]:
            scatter = merged.filled([0.0] * len(schema.features))[1]
            if scatter[i, i] > 0 and scatter[j, j] > 0:
                correlation = float(
                    np.clip(
                        scatter[i, j] / np.sqrt(scatter[i, i] * scatter[j, j]), -1, 1
                    )
                )
        return columns[i], columns[j], merged.count, correlation

    correlations = [
        correlate_pair(i, j) for i, j in combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession,
        correlations,
        "column_a string, column_b string, n_rows long, correlation double",
    )


def compute_stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per column: 0 for matching distributions, higher with drift.

    Bin edges are exact quantiles of the baseline's finite values. Null and non-finite values share one extra bin.
    The PSI is null if either DataFrame is empty.
    """
    rankings = values_at_ranks(
        _nullify_non_finite(baseline_df, columns),
        columns,
        equal_frequency_ranks(num_bins),
    )
    n_baseline = baseline_df.count()
    baseline_counts = {
        name: [*(edge.n_up_to for edge in edges), n_finite, n_baseline]
        for name, (n_finite, edges) in rankings.items()
    }

    def build_cumulative_counts(name: str) -> Column:
        value = F.col(name)
        edge_counts = [F.count_if(value <= edge.value) for edge in rankings[name].found]
        return F.array(*edge_counts, F.count(value), F.count("*")).alias(name)

    current_counts = (
        _nullify_non_finite(current_df, columns)
        .agg(*map(build_cumulative_counts, columns))
        .first()
    )
    psi_rows = [
        (name, _psi(baseline_counts[name], current_counts[name])) for name in columns
    ]
    return create_small_dataframe(
        baseline_df.sparkSession, psi_rows, "column_name string, psi double"
    )


def _psi(baseline_counts: Sequence[int], current_counts: Sequence[int]) -> float | None:
    """Compute the PSI from cumulative bin counts."""
    if not (baseline_counts[-1] and current_counts[-1]):
        return None
    p, q = (
        np.maximum(np.diff(counts, prepend=0) / counts[-1], MIN_BIN_SHARE)
        for counts in (baseline_counts, current_counts)
    )
    return float((q - p) @ np.log(q / p))


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.select(*[finite_or_null(F.col(name)).alias(name) for name in columns])
