"""DuckDB reference queries for ``plans.fitting``."""

from pricewright.plans.tables_sql import (
    CSV_RECORDS,
    FILLED,
    IS_MISSING,
    MEAN_FILLS,
    METRICS,
    NO_INFINITE_FEATURE,
    NUMBERS,
    OFFERS,
    PREDICTION,
    RECORDS,
    USABLE,
    format_per_column,
    build_model_ctes,
    least_squares,
    preparation,
)

CSV_TRAINING_REPORT = f"""
WITH {CSV_RECORDS}, kept AS (FROM csv_records WHERE {USABLE}), {build_model_ctes("kept WHERE is_train")}
SELECT (SELECT count(*) FROM csv_records) AS n_read, (SELECT count(*) FROM kept) AS n_kept,
    (SELECT count(*) FROM train) AS n_train, count(*) AS n_test, {METRICS}
FROM (SELECT price, {PREDICTION} AS prediction FROM kept, model WHERE NOT is_train)
"""

OFFERS_PRICED_FROM_RECORDS = f"""
WITH {RECORDS}, {build_model_ctes(f"records WHERE is_train AND {USABLE}")}
SELECT laptop_id, price, {PREDICTION} AS prediction FROM laptops, model
"""

STORED_VS_RETRAINED_MODEL = f"""
WITH {RECORDS}, {build_model_ctes(f"records WHERE is_train AND {USABLE}")},
newest AS (FROM price_models ORDER BY model_id DESC LIMIT 1),
rivals AS (
    SELECT *, false AS is_new FROM newest
    UNION ALL BY NAME SELECT model.*, model_id + 1 AS model_id, true AS is_new FROM model, newest
)
SELECT model_id, count(*) AS n_rows, count(*) FILTER (price > 0 AND prediction > 0) AS n_positive, {METRICS},
    row_number() OVER (ORDER BY rmse, model_id DESC) = 1 AS is_best, is_new
FROM (SELECT *, {PREDICTION} AS prediction FROM records, rivals WHERE NOT is_train AND {USABLE})
GROUP BY model_id, is_new
"""

_TERM = "SELECT '{0}' AS term, {0}_fill AS fill_value, {0}_mean AS mean_value, {0}_std AS std_value, {0}_coef AS coef"
MODEL_TERMS = f"""
WITH {OFFERS}, {build_model_ctes("offers WHERE is_train")}
{format_per_column(f"{_TERM} FROM model", sep=" UNION ALL ")}
UNION ALL SELECT 'intercept', NULL, NULL, NULL, intercept FROM model
"""

TEST_PREDICTIONS = f"""
WITH {OFFERS}, {build_model_ctes("offers WHERE is_train")}
SELECT laptop_id, price, {PREDICTION} AS prediction FROM offers, model WHERE NOT is_train
"""

MISSING_PRICE_ESTIMATES = f"""
WITH {OFFERS}, {build_model_ctes("offers")}
SELECT laptop_id, brand, {PREDICTION} AS prediction, {format_per_column(f"{IS_MISSING}::INTEGER", sep=" + ")} AS n_filled
FROM laptops, model WHERE {IS_MISSING.format("price")} AND {NO_INFINITE_FEATURE}
"""

# Brands with at least 50 training offers get group IDs starting at 1; all other offers go to group 0.
_BRAND_GROUPS = f"""{OFFERS},
known AS MATERIALIZED (
    SELECT brand, row_number() OVER (ORDER BY brand) AS number
    FROM offers WHERE is_train AND brand IS NOT NULL GROUP BY brand HAVING count(*) >= 50
),
grouped AS (SELECT offers.*, coalesce(number, 0) AS brand_group FROM offers LEFT JOIN known USING (brand)),
overall_fills AS (SELECT {MEAN_FILLS} FROM offers WHERE is_train)"""

_BRAND_AND_GLOBAL_PREPARATION = preparation(
    "SELECT unnest(list_distinct([0, brand_group])) AS fit, * FROM grouped WHERE is_train",
    fills="FROM (SELECT DISTINCT fit FROM train), overall_fills",
)
PER_BRAND_PREDICTIONS = f"""
WITH {_BRAND_GROUPS}, {least_squares(_BRAND_AND_GLOBAL_PREPARATION)}
SELECT laptop_id, brand_group > 0 AS own_model, {PREDICTION} AS prediction
FROM grouped JOIN model ON fit = brand_group WHERE NOT is_train
"""

BRAND_INTERCEPT_PREDICTIONS = f"""
WITH {_BRAND_GROUPS},
filled AS (SELECT grouped.* REPLACE ({format_per_column(f"{FILLED} AS {{0}}")}) FROM grouped, overall_fills),
centres AS (
    SELECT brand_group, {format_per_column("if(min({0}) = max({0}), min({0}), avg({0})) AS {0}_centre", NUMBERS)}
    FROM filled WHERE is_train GROUP BY brand_group
),
deviations AS (
    SELECT * REPLACE ({format_per_column("{0} - {0}_centre AS {0}", NUMBERS)}), price AS asked
    FROM filled LEFT JOIN centres USING (brand_group)
),
{build_model_ctes("deviations WHERE is_train")}
SELECT laptop_id, asked AS price, price_centre + {PREDICTION} AS prediction FROM deviations, model WHERE NOT is_train
"""

LOG_MODEL_REPORT = f"""
WITH {OFFERS}, {build_model_ctes("(SELECT * REPLACE (ln(1 + price) AS price) FROM offers WHERE is_train AND price > 0)")}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test, {METRICS}
FROM (SELECT price, exp({PREDICTION}) - 1 AS prediction FROM offers, model WHERE NOT is_train)
"""
