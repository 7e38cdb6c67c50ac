"""DuckDB SQL reference queries for ``plans.scoring``."""

from pricewright.plans.tables_sql import (
    BIAS,
    EFFECT,
    FEED,
    FILLED,
    LOG_ERROR,
    MAE,
    METRICS,
    LATEST_MODEL,
    NO_INFINITE_FEATURE,
    NUMBERS,
    OFFERS,
    PERCENT_ERROR,
    PREDICTION,
    RECORDS,
    RMSE,
    SCORED_FEED,
    SCORED_OFFERS,
    SERVED_FEED,
    USABLE,
    format_per_column,
    build_model_ctes,
    concat_fields,
    preparation,
)

OFFER_PREDICTIONS = f"WITH {LATEST_MODEL} SELECT laptop_id, model_id, {PREDICTION} AS prediction FROM laptops, model"

FEATURE_EFFECTS = f"""
WITH {LATEST_MODEL}
SELECT laptop_id, {format_per_column(f"{EFFECT} AS {{0}}_effect")}, {PREDICTION} AS prediction,
    CASE greatest({format_per_column("abs({0}_effect)")}) {format_per_column("WHEN abs({0}_effect) THEN '{0}'", sep=" ")} END AS top_feature
FROM laptops, model WHERE {NO_INFINITE_FEATURE}
"""

ROW_ERRORS = f"""
WITH {SCORED_OFFERS}
SELECT laptop_id, price, prediction, {PERCENT_ERROR} AS abs_percent_error,
    price > 0 AND prediction > 0 AS is_positive, {LOG_ERROR} AS log_error
FROM scored
"""

FIRST_POSITIVE_PREDICTIONS = f"""
WITH {SCORED_OFFERS}
SELECT laptop_id, price, prediction FROM scored WHERE price > 0 AND prediction > 0 ORDER BY laptop_id LIMIT 5
"""

STORED_MODEL_METRICS = f"""
WITH {OFFERS}, scored AS (SELECT model_id, price, {PREDICTION} AS prediction FROM offers, price_models)
SELECT model_id, count(price) AS n_rows, count(*) FILTER (price > 0 AND prediction > 0) AS n_positive, {METRICS},
    n_rows > 0 AND row_number() OVER (ORDER BY rmse::FLOAT, model_id DESC) = 1 AS is_best
FROM price_models LEFT JOIN scored USING (model_id) GROUP BY model_id
"""

BRAND_METRICS = f"""
WITH {SCORED_OFFERS} SELECT brand, count(*) AS n_rows, {BIAS} AS bias, {METRICS} FROM scored GROUP BY brand
"""

LARGEST_ERRORS = f"""
WITH {SCORED_OFFERS}
SELECT laptop_id, brand,
    (row_number() OVER (PARTITION BY brand ORDER BY abs(price - prediction) DESC, laptop_id))::INTEGER AS place,
    price, prediction, price - prediction AS residual
FROM scored QUALIFY place <= 5
"""

DECILE_CALIBRATION = f"""
WITH {SCORED_OFFERS},
placed AS (SELECT *, row_number() OVER (ORDER BY prediction, laptop_id) - 1 AS place, count(*) OVER () AS n FROM scored)
SELECT (10 * place // n + 1)::INTEGER AS decile, count(*) AS n_rows, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(price) AS mean_price, {MAE} AS mae
FROM placed GROUP BY decile
"""

BRAND_ERROR_TREND = f"""
WITH {SCORED_FEED},
days AS (
    SELECT brand, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS n_lines, {BIAS} AS bias,
        {MAE} AS mae, sum(abs(price - prediction)) AS error
    FROM scored WHERE is_whole AND {USABLE} AND sent_at IS NOT NULL GROUP BY ALL
)
SELECT today.* EXCLUDE (error), sum(recent.error) / sum(recent.n_lines) AS mae_7d
FROM days today JOIN days recent ON today.brand = recent.brand AND today.sent_day - recent.sent_day BETWEEN 0 AND 6
GROUP BY ALL
"""

DEPLOYED_MODEL_METRICS = f"""
WITH {SERVED_FEED}
SELECT model_id, count(*) AS n_rows, {BIAS} AS bias, {METRICS}
FROM scored WHERE is_whole AND {USABLE} AND model_id IS NOT NULL GROUP BY model_id
"""

ERROR_BY_NOVELTY = f"""
WITH {RECORDS}, {FEED}, {build_model_ctes(f"records WHERE {USABLE}")},
trained_lines AS (SELECT {concat_fields("nan")} FROM history_records SEMI JOIN train USING (record_id))
SELECT replayed, count(*) AS n_lines, {MAE} AS mae, {RMSE} AS rmse
FROM (
    SELECT line_text IN (FROM trained_lines) AS replayed, price, {PREDICTION} AS prediction
    FROM feed, model WHERE is_whole AND {USABLE}
)
GROUP BY replayed
"""

NEAREST_PRICED_OFFERS = f"""
WITH {preparation(f"SELECT 0 AS fit, * FROM laptops WHERE {format_per_column('isfinite({0})', NUMBERS, ' AND ')}")},
targets AS (
    SELECT laptop_id, {format_per_column(f"{FILLED} AS {{0}}, {{0}}_std")} FROM laptops, preparation
    WHERE coalesce(isnan(price), true) AND {NO_INFINITE_FEATURE}
),
pairs AS (
    SELECT t.laptop_id, c.laptop_id AS comparable_id, c.price AS comparable_price,
        sqrt({format_per_column("if({0}_std = 0, 0, ((t.{0} - c.{0}) / {0}_std) ^ 2)", sep=" + ")}) AS distance
    FROM targets t, train c
),
nearest AS (SELECT min_by(pairs, (round(distance, 6), comparable_id), 5) AS five FROM pairs GROUP BY laptop_id)
SELECT pair.laptop_id, place::INTEGER AS place, pair.comparable_id, pair.comparable_price, pair.distance
FROM (SELECT unnest(five) AS pair, generate_subscripts(five, 1) AS place FROM nearest)
"""
