"""A hedonic price index that separates price changes from changes in product mix."""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.models.least_squares import NormalEquations, standardized_scatter
from pricewright.operators.moments import compute_moments_by_key, merge_moments
from pricewright.schema import RecordSchema
from pricewright.support.frames import cached, create_small_dataframe


def compute_price_index(
    df: DataFrame, schema: RecordSchema, period_col: str
) -> DataFrame:
    """Return ``n_rows`` and two price indices per period, both with base 100 in the first period.

    Rows must have finite features and a positive label. ``raw_index`` tracks the geometric mean of the
    label. ``like_for_like_index`` tracks the per-period intercept in a regression of the log label with
    coefficients shared across periods. The coefficients are estimated from within-period variation, so a
    single pass over the data is enough.
    """
    log_df = df.select(
        period_col, *schema.features, F.log(schema.label).alias(schema.label)
    )
    with cached(log_df):
        period_moments = dict(
            sorted(
                compute_moments_by_key(
                    log_df, schema, period_col, has_gaps=False
                ).items()
            )
        )
    output_schema = StructType([df.schema[period_col]]).add("n_rows", "long")
    output_schema.add("raw_index", "double").add("like_for_like_index", "double")
    if not period_moments:
        return create_small_dataframe(df.sparkSession, [], output_schema)

    equations = NormalEquations.of(merge_moments(period_moments.values(), schema))
    means, scatters = zip(
        *(
            moments.filled(equations.preparation.fills)
            for moments in period_moments.values()
        )
    )
    gram, cross = standardized_scatter(sum(scatters), equations.preparation)
    coefs = (
        dataclasses.replace(equations, gram=gram, cross=cross)
        .least_squares()
        .unit_coefs
    )

    deltas = np.array(means) - means[0]
    indices = 100 * np.exp(
        np.column_stack((deltas[:, -1], deltas[:, -1] - deltas[:, :-1] @ coefs))
    )
    rows = [
        (*key, moments.count, *pair)
        for (key, moments), pair in zip(period_moments.items(), indices.tolist())
    ]
    return create_small_dataframe(df.sparkSession, rows, output_schema)
