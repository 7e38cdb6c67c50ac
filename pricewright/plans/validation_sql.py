"""DuckDB SQL reference queries for ``plans.validation``."""

from pricewright.plans.tables_sql import (
    FEED,
    MAE,
    METRICS,
    OFFERS,
    PREDICTION,
    RMSE,
    USABLE,
    format_per_column,
    build_model_ctes,
    least_squares,
    preparation,
)

_RMSE_WHERE = "sqrt(avg((price - prediction) ^ 2) FILTER ({0}))"
_PREDICTION_IF_FITTED = f"CASE WHEN {format_per_column('{0}_fill IS NOT NULL', sep=' AND ')} THEN {PREDICTION} END"

FOLD_METRICS = f"""
WITH {OFFERS}, {least_squares(preparation("FROM range(5) folds(fit) JOIN offers ON bucket // 20 <> fit"))}
SELECT fit::INTEGER AS fold, n_train, count(*) AS n_test, {METRICS}
FROM (SELECT *, {PREDICTION} AS prediction FROM offers JOIN model ON bucket // 20 = fit)
GROUP BY fit, n_train
"""

_PER_PENALTY = "SELECT unnest([0, 0.01, 0.1, 1, 10]::DOUBLE[]) AS fit, * FROM offers WHERE bucket < 60"
RIDGE_ERRORS = f"""
WITH {OFFERS}, {least_squares(preparation(_PER_PENALTY), penalty="fit")}
SELECT fit AS penalty, {_RMSE_WHERE.format("bucket < 60")} AS train_rmse,
    {_RMSE_WHERE.format("bucket BETWEEN 60 AND 79")} AS validation_rmse,
    {_RMSE_WHERE.format("bucket >= 80")} AS test_rmse,
    validation_rmse IS NOT NULL AND row_number() OVER (ORDER BY validation_rmse, penalty) = 1 AS is_best
FROM (SELECT *, {PREDICTION} AS prediction FROM offers, model)
GROUP BY fit
"""

LEARNING_CURVE = f"""
WITH {OFFERS}, shares AS (SELECT unnest([5, 10, 20, 40, 80]) AS fit),
{least_squares(preparation("FROM shares JOIN offers ON bucket < fit"))}
SELECT fit AS train_percent, count(*) FILTER (bucket < fit) AS n_train,
    {_RMSE_WHERE.format("bucket < fit")} AS train_rmse, {_RMSE_WHERE.format("bucket >= 80")} AS test_rmse
FROM shares LEFT JOIN (SELECT *, {_PREDICTION_IF_FITTED} AS prediction FROM offers, model) USING (fit)
GROUP BY fit
"""

WEEKLY_BACKTEST = f"""
WITH {FEED},
used AS (
    SELECT *, make_timestamp(epoch_us(sent_at)) AS sent, make_timestamp(epoch_us(received_at)) AS received,
        date_trunc('week', sent) AS week
    FROM feed WHERE is_whole AND {USABLE} AND sent_at IS NOT NULL
),
{least_squares(preparation("FROM (SELECT DISTINCT week AS fit FROM used) JOIN used ON sent < fit AND received < fit"))}
SELECT fit::DATE AS week_start, n_train, count(*) AS n_test, {MAE} AS mae, {RMSE} AS rmse
FROM (SELECT *, {_PREDICTION_IF_FITTED} AS prediction FROM used JOIN model ON week = fit WHERE n_train >= 50)
GROUP BY fit, n_train
"""

PREDICTION_INTERVALS = f"""
WITH {OFFERS}, {build_model_ctes("offers WHERE bucket < 60")},
scored AS (SELECT *, {PREDICTION} AS prediction FROM offers, model),
margin AS (
    SELECT abs(price - prediction) AS error FROM scored WHERE bucket BETWEEN 60 AND 79
    QUALIFY row_number() OVER (ORDER BY error) = least(count(*) OVER (), (9 * (count(*) OVER () + 1) + 9) // 10)
)
SELECT laptop_id, price, prediction,
    prediction - (FROM margin) AS lower_bound, prediction + (FROM margin) AS upper_bound
FROM scored WHERE bucket >= 80
"""
