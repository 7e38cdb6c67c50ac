"""Approximate aggregates that use bounded memory. Both ignore nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def approx_quantile(column: Column, quantile: float | list[float]) -> Column:
    """Return an approximate quantile, or an array of them. Each result is an actual value from the column."""
    return F.percentile_approx(column, quantile, QUANTILE_ACCURACY)


def approx_distinct_count(column: Column) -> Column:
    """Estimate the number of distinct values with a HyperLogLog sketch.

    At this accuracy ``approx_count_distinct`` would spread its registers over more than a thousand columns.
    """
    sketch = F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION_BITS
    )
    return F.least(F.hll_sketch_estimate(sketch), F.count(column))
