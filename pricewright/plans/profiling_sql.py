"""DuckDB reference queries for ``plans.profiling``."""

from itertools import combinations

from pricewright.plans.tables_sql import FEED, NUMBERS, format_per_column, number

_PARSED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS text, {number(name, name)}::DOUBLE AS value FROM history_records"
    for name in NUMBERS
)
COLUMN_PROFILE = f"""
SELECT column_name, count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text IS NOT NULL AND value IS NULL) AS n_unreadable, count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite, count(finite) AS n_finite,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM ({_PARSED_VALUES}))
GROUP BY column_name
"""

PAIRWISE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM laptops WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    """ for a, b in combinations(NUMBERS, 2))

_VALUES = """
    SELECT '{0}' AS column_name, false AS in_feed, {0}::DOUBLE AS value FROM laptops
    UNION ALL SELECT '{0}', true, {0} FROM feed WHERE is_whole
"""
STABILITY_INDEX = f"""
WITH {FEED}, numbers AS ({format_per_column(_VALUES, NUMBERS, " UNION ALL ")}),
ranked AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name ORDER BY value) AS at_or_below,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM numbers WHERE NOT in_feed AND isfinite(value)
),
cuts AS (
    SELECT column_name, [{", ".join(f"min(value) FILTER (10 * at_or_below >= {k} * n)" for k in range(1, 10))}] AS cuts
    FROM ranked GROUP BY column_name
),
bins AS (
    SELECT column_name, if(isfinite(value), coalesce(len([cut FOR cut IN cuts IF cut < value]), 0), -1) AS bin,
        count(*) FILTER (NOT in_feed) AS offers, count(*) FILTER (in_feed) AS lines
    FROM numbers LEFT JOIN cuts USING (column_name) GROUP BY ALL
),
shares AS (
    SELECT column_name, greatest(offers / sum(offers) OVER whole, 0.0001) AS p,
        greatest(lines / sum(lines) OVER whole, 0.0001) AS q
    FROM bins WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, nullif(sum((q - p) * ln(q / p)), 'nan') AS psi FROM shares GROUP BY column_name
"""

FEED_OUTAGES = """
WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until FROM feed_lines
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 900000000
)
SELECT silent_from, silent_until, count(DISTINCT message_id) AS n_held,
    max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM gaps LEFT JOIN feed_lines ON silent_from < sent_at AND sent_at < silent_until AND received_at >= silent_until
GROUP BY ALL
"""
