"""Tests comparing the weekly price index with a NumPy fit on the individual feed messages."""

import numpy as np

from pricewright.models.price_index import compute_price_index
from pricewright.plans import profiling
from pricewright.plans.tables_sql import FEED, NUMBERS, format_per_column
from tests.fixtures import FLAT_SCHEMA, make_flats_df, solve_least_squares
from tests.helpers import assert_same_rows, to_tuples, run_sql


def test_price_index_matches_regression_with_week_fixed_effects(spark, tables):
    sql = f"""WITH {FEED} SELECT DISTINCT message_id, date_trunc('week', timezone('UTC', sent_at))::DATE AS week,
        {format_per_column("{0}", NUMBERS)} FROM feed
        WHERE is_whole AND {format_per_column("isfinite({0})", NUMBERS, " AND ")} AND price > 0 AND sent_at IS NOT NULL"""
    _, dates, *features, prices = map(np.array, zip(*to_tuples(run_sql(tables, sql))))
    weeks = sorted(set(dates))
    log_prices = np.log(prices)
    week_masks = [dates == week for week in weeks]
    coefs = solve_least_squares(np.column_stack([*week_masks, *features]), log_prices)
    log_levels = np.array(
        [
            (log_prices[mask].mean(), intercept)
            for mask, intercept in zip(week_masks, coefs)
        ]
    )
    indices = 100 * np.exp(log_levels - log_levels[0])
    expected = [
        (week, mask.sum(), *week_indices)
        for week, mask, week_indices in zip(weeks, week_masks, indices)
    ]
    assert_same_rows(profiling.weekly_price_index(spark, tables), expected)
    assert compute_price_index(make_flats_df(spark, []), FLAT_SCHEMA, "town").isEmpty()
