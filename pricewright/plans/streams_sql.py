"""DuckDB SQL reference queries for the output of the ``plans.streams`` jobs once the feed is drained."""

from pricewright.plans.tables_sql import (
    BIAS,
    CSV_RECORDS,
    FEED,
    MAE,
    METRICS,
    LATEST_MODEL,
    NUMBERS,
    PREDICTION,
    RMSE,
    SCORED_FEED,
    SERVED_FEED,
    SPACE,
    USABLE,
    format_per_column,
    build_model_ctes,
    concat_fields,
    cast_numeric_fields,
)

FEED_PRICED_FROM_CSV = f"""
WITH {CSV_RECORDS}, {FEED}, {build_model_ctes(f"csv_records WHERE is_train AND {USABLE}")}
SELECT message_id, price, {PREDICTION} AS prediction FROM feed, model
"""

FEED_PREDICTIONS = (
    f"WITH {SCORED_FEED} SELECT message_id, price, prediction FROM scored"
)

EXPORTED_LINE_PREDICTIONS = f"""
WITH {LATEST_MODEL},
sent AS (SELECT {cast_numeric_fields("fields")} FROM (SELECT string_split({concat_fields("nan")}, ',') AS fields FROM history_records))
SELECT price, {PREDICTION} AS prediction FROM sent, model
"""

PREDICTIONS_WITH_DUPLICATES = f"""
WITH {SCORED_FEED} SELECT message_id, price, prediction, count(*) AS n_written FROM scored GROUP BY ALL
"""

DEDUPLICATED_PREDICTIONS = (
    f"WITH {SCORED_FEED} SELECT DISTINCT message_id, price, prediction FROM scored"
)

ARCHIVED_LINES = """
SELECT message_id, sent_at, received_at, make_timestamp(epoch_us(received_at))::DATE AS received_day, line_text
FROM feed_lines
"""

_UNREADABLE = " OR ".join(
    f"{name} IS NULL AND NOT regexp_full_match(fields[{index}], '(?i){SPACE}(nan)?{SPACE}')"
    for index, name in enumerate(NUMBERS, 2)
)
LINE_STATUSES = f"""
WITH {SCORED_FEED}
SELECT message_id,
    CASE WHEN regexp_full_match(line_text, '{SPACE}') THEN 'blank' WHEN len(fields) < 7 THEN 'short'
        WHEN len(fields) > 7 THEN 'long' WHEN {_UNREADABLE} THEN 'unreadable' ELSE 'ok' END AS status,
    if(status = 'ok', prediction, NULL) AS prediction
FROM scored
"""

DEPLOYED_MODEL_PREDICTIONS = (
    f"WITH {SERVED_FEED} SELECT message_id, model_id, price, prediction FROM scored"
)

LATEST_OFFERS = f"""
WITH {SCORED_FEED}
SELECT message_id, brand, {format_per_column("{0}")}, sent_at, price, prediction
FROM scored WHERE is_whole AND {format_per_column("isfinite({0}::DOUBLE)", NUMBERS, " AND ")}
QUALIFY row_number() OVER (PARTITION BY brand, {format_per_column("{0}")} ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
"""

FEED_METRICS = f"""
WITH {SCORED_FEED}
SELECT (SELECT count(*) FROM feed_lines) AS n_lines, count(*) AS n_used, {METRICS}
FROM scored WHERE is_whole AND {USABLE}
"""

_FEATURE_SHIFT = """
    SELECT window_start, '{0}' AS feature, count(*) AS n_lines, count(*) FILTER (isfinite({0}::DOUBLE)) AS n_finite,
        avg({0}) FILTER (isfinite({0}::DOUBLE)) AS mean_value, (mean_value - {0}_mean) / nullif({0}_std, 0) AS shift
    FROM windowed, model GROUP BY window_start, {0}_mean, {0}_std
"""
FEATURE_SHIFT_BY_WINDOW = f"""
WITH {FEED}, {LATEST_MODEL},
windowed AS (
    SELECT *, to_timestamp((floor(epoch(sent_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM feed WHERE is_whole AND sent_at IS NOT NULL
)
{format_per_column(_FEATURE_SHIFT, sep=" UNION ALL ")}
"""

HOURLY_ERROR = f"""
WITH {SCORED_FEED},
messages AS (
    SELECT DISTINCT message_id, sent_at, price, prediction
    FROM scored WHERE is_whole AND {USABLE} AND epoch_us(received_at) - epoch_us(sent_at) <= 3600000000
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, count(*) AS n_lines,
    {BIAS} AS bias, {MAE} AS mae, {RMSE} AS rmse
FROM messages GROUP BY window_start
"""

_UNIT_COEF = "if({0}_std = 0, 0, {0}_coef / {0}_std)"
FEED_MODEL_TERMS = f"""
WITH {FEED}, {build_model_ctes(f"feed WHERE is_whole AND {USABLE}")}
{format_per_column(f"SELECT '{{0}}' AS term, {_UNIT_COEF} AS coef, n_train FROM model", sep=" UNION ALL ")}
UNION ALL SELECT 'intercept', intercept - {format_per_column(f"{_UNIT_COEF} * {{0}}_mean", sep=" - ")}, n_train FROM model
"""

PREDICTIONS_WITH_LATER_PRICES = f"""
WITH {SCORED_FEED},
complete AS (SELECT DISTINCT ON (message_id) * FROM scored WHERE is_whole AND {format_per_column("isfinite({0})", sep=" AND ")})
SELECT a.message_id, a.prediction, b.message_id AS match_id, b.price AS later_price, b.price - a.prediction AS residual
FROM complete a LEFT JOIN complete b ON a.brand = b.brand AND {format_per_column("a.{0} = b.{0}", sep=" AND ")}
    AND isfinite(b.price) AND epoch_us(b.received_at) - epoch_us(a.received_at) BETWEEN 1 AND 604800000000
WHERE coalesce(isnan(a.price), true)
QUALIFY row_number() OVER (PARTITION BY a.message_id ORDER BY b.received_at, b.message_id) = 1
"""
