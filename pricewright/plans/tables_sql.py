"""Shared DuckDB SQL fragments for the reference queries in the ``_sql`` modules.

The queries read each table through a view of the same name. They share no logic with the Spark jobs and
favour simplicity over speed, so that they provide an independent check of the Spark results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pricewright.schema import LAPTOP

FEATURES = LAPTOP.features
NUMBERS = LAPTOP.numbers
SPACE = r"[ \t\n\v\f\r]*"


def format_per_column(
    template: str, columns: Iterable[str] = FEATURES, sep: str = ", "
) -> str:
    """Format the template with each column name as ``{0}`` and join the results with ``sep``."""
    return sep.join(template.format(name) for name in columns)


def number(column: str, text_expr: str) -> str:
    """Build an expression that casts a string to the given column's numeric type, or null if it is invalid."""
    if LAPTOP.is_integer(column):
        return f"TRY_CAST(regexp_extract({text_expr}, '^{SPACE}([+-]?[0-9]+)([.][0-9]*)?{SPACE}$', 1) AS INTEGER)"
    double_pattern = (
        "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?"
    )
    return f"TRY_CAST(regexp_extract({text_expr}, '(?i)^{SPACE}({double_pattern}){SPACE}$', 1) AS DOUBLE)"


def cast_numeric_fields(fields_expr: str) -> str:
    """Build a select list that casts the six numeric columns from a list of a record's string fields."""
    return ", ".join(
        f"{number(name, f'{fields_expr}[{LAPTOP.names.index(name) + 1}]')} AS {name}"
        for name in NUMBERS
    )


def concat_fields(null_value: str) -> str:
    """Build an expression that joins a record's seven fields with commas, replacing nulls with ``null_value``."""
    return format_per_column(
        f"coalesce({{0}}, '{null_value}')", LAPTOP.names, " || ',' || "
    )


def bucket(key: str) -> str:
    """Build an expression for the key's hash bucket, from 0 to 99."""
    return (
        f"CAST(CAST('0x' || left(md5('42:' || {key}), 8) AS BIGINT) % 100 AS INTEGER)"
    )


CAST_NUMBERS = ", ".join(f"{number(name, name)} AS {name}" for name in NUMBERS)
IS_MISSING = "coalesce(isnan({0}::DOUBLE), true)"
FILLED = f"if({IS_MISSING}, {{0}}_fill, {{0}})"
STANDARDIZED = f"if({{0}}_std = 0, 0, ({FILLED} - {{0}}_mean) / {{0}}_std)"
EFFECT = f"if({{0}}_std = 0, 0, {{0}}_coef * ({FILLED} - {{0}}_mean) / {{0}}_std)"
PREDICTION = f"intercept + {format_per_column(EFFECT, sep=' + ')}"
NO_INFINITE_FEATURE = format_per_column(
    "NOT coalesce(isinf({0}::DOUBLE), false)", sep=" AND "
)
USABLE = f"isfinite(price) AND {NO_INFINITE_FEATURE}"

BIAS = "avg(prediction - price)"
MAE = "avg(abs(price - prediction))"
RMSE = "sqrt(avg((price - prediction) ^ 2))"
PERCENT_ERROR = "if(price = 0, 0, 100 * abs((price - prediction) / price))"
LOG_ERROR = "CASE WHEN price > 0 AND prediction > 0 THEN (ln(1 + price) - ln(1 + prediction)) ^ 2 END"
METRICS = f"""{MAE} AS mae, {RMSE} AS rmse,
    CASE WHEN min(price) < max(price) THEN 1 - avg((price - prediction) ^ 2) / var_pop(price) END AS r2,
    avg({PERCENT_ERROR}) AS mape, avg({LOG_ERROR}) AS msle"""

# Common table expressions (CTEs).
CSV_TEXTS = f"""
csv_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        [regexp_replace(field, '^"([^"]*)"$', '\\1')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM history_csv WHERE NOT regexp_full_match(line_text, '{SPACE}')
),
csv_texts AS (
    SELECT {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(LAPTOP.names, 1))}
    FROM csv_lines WHERE NOT is_header
)"""
CSV_RECORDS = f"""{CSV_TEXTS},
csv_records AS (SELECT * REPLACE ({CAST_NUMBERS}), {bucket(concat_fields(""))} < 80 AS is_train FROM csv_texts)"""
RECORDS = f"records AS (SELECT * REPLACE ({CAST_NUMBERS}), {bucket('record_id')} < 80 AS is_train FROM history_records)"
OFFERS = f"offers AS (SELECT *, {bucket('laptop_id')} AS bucket, bucket < 80 AS is_train FROM laptops WHERE {USABLE})"
FEED = f"""
feed AS (
    SELECT *, fields[1] AS brand, {cast_numeric_fields("fields")}, len(fields) = 7 AS is_whole
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM feed_lines)
)"""
LATEST_MODEL = "model AS (FROM price_models ORDER BY model_id DESC LIMIT 1)"
SCORED_OFFERS = f"{OFFERS}, {LATEST_MODEL}, scored AS (SELECT *, {PREDICTION} AS prediction FROM offers, model)"
SCORED_FEED = f"{FEED}, {LATEST_MODEL}, scored AS (SELECT *, {PREDICTION} AS prediction FROM feed, model)"
SERVED_FEED = f"""{FEED},
serving AS (FROM price_models QUALIFY row_number() OVER (PARTITION BY deployed_at ORDER BY model_id DESC) = 1),
scored AS (SELECT *, {PREDICTION} AS prediction FROM feed ASOF LEFT JOIN serving ON received_at >= deployed_at)"""

MEAN_FILLS = ", ".join(
    f"{'trunc' if LAPTOP.is_integer(name) else ''}(avg({name}) FILTER (NOT {IS_MISSING.format(name)})) AS {name}_fill"
    for name in FEATURES
)


def preparation(
    train_query: str, fills: str = f"SELECT fit, {MEAN_FILLS} FROM train GROUP BY fit"
) -> str:
    """Build CTEs ending in ``preparation``: the training fill values, means and standard deviations per ``fit``."""
    return f"""
train AS MATERIALIZED ({train_query}),
fills AS MATERIALIZED ({fills}),
preparation AS MATERIALIZED (
    SELECT fills.*, count(*) AS n_train, avg(price) AS intercept, {format_per_column(f"avg({FILLED}) AS {{0}}_mean")},
        {format_per_column(f"if(stddev_samp({FILLED}) > 1e-13 * abs({{0}}_mean), stddev_samp({FILLED}), 0) AS {{0}}_std")}
    FROM train JOIN fills USING (fit) GROUP BY ALL
)"""


def least_squares(preparation_ctes: str, penalty: str = "0") -> str:
    """Extend the ``preparation`` CTEs to ``model``, solving the normal equations by Gauss-Jordan elimination."""
    n_features = len(FEATURES)
    matrix_indices = [
        (row, column) for row in range(n_features) for column in range(n_features + 1)
    ]
    centred_exprs = [*map(STANDARDIZED.format, FEATURES), "price - intercept"]
    centred_columns = ", ".join(
        f"{expr} AS z{index}" for index, expr in enumerate(centred_exprs)
    )
    cross_products = ", ".join(
        f"avg(z{i} * z{j}) + {penalty if i == j else 0} AS a{i}_{j}"
        for i, j in matrix_indices
    )
    ctes = [
        f"centred AS MATERIALIZED (SELECT fit, {centred_columns} FROM train JOIN preparation USING (fit))",
        f"step0 AS MATERIALIZED (SELECT fit, {cross_products} FROM centred GROUP BY fit)",
    ]
    for k in range(n_features):
        pivot_row = [
            f"if(s.a{k}_{k} > 1e-9, s.a{k}_{j} / s.a{k}_{k}, 0)"
            for j in range(n_features + 1)
        ]
        reduced_exprs = [
            pivot_row[j] if i == k else f"s.a{i}_{j} - s.a{i}_{k} * {pivot_row[j]}"
            for i, j in matrix_indices
        ]
        columns = ", ".join(
            f"{expr} AS a{i}_{j}" for expr, (i, j) in zip(reduced_exprs, matrix_indices)
        )
        ctes.append(
            f"step{k + 1} AS MATERIALIZED (SELECT fit, {columns} FROM step{k} s)"
        )
    coefs = ", ".join(
        f"a{row}_{n_features} AS {name}_coef" for row, name in enumerate(FEATURES)
    )
    ctes.append(
        f"model AS MATERIALIZED (SELECT preparation.*, {coefs} FROM preparation JOIN step{n_features} USING (fit))"
    )
    return ",\n".join([preparation_ctes, *ctes])


def build_model_ctes(from_clause: str) -> str:
    """Build CTEs that fit a single ``model`` on the rows of ``from_clause``, given without the FROM keyword."""
    return least_squares(preparation(f"SELECT 0 AS fit, * FROM {from_clause}"))
