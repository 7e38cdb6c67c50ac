"""DuckDB reference queries for ``plans.ingestion``."""

from pricewright.plans.tables_sql import (
    CAST_NUMBERS,
    CSV_RECORDS,
    CSV_TEXTS,
    FEED,
    NUMBERS,
    RECORDS,
    format_per_column,
    concat_fields,
    number,
    cast_numeric_fields,
)
from pricewright.schema import LAPTOP

CSV_RECORD_TEXTS = f"WITH {CSV_TEXTS} FROM csv_texts"

_HEADER = r"(?i)\x{FEFF}?" + format_per_column('( *{0} *|" *{0} *")', LAPTOP.names, ",")
CSV_FILE_AUDIT = f"""
WITH {CSV_TEXTS}
SELECT file_id,
    count(*) FILTER (
        is_header AND regexp_full_match(line_text, '{_HEADER}') AND regexp_full_match(line_text[2:], '[[:ascii:]]*')
    ) > 0 AS header_ok,
    count(*) FILTER (NOT is_header) AS n_records,
    count(*) FILTER (is_header IS NULL) AS n_blank,
    count(*) FILTER (NOT is_header AND len(fields) < 7) AS n_short,
    count(*) FILTER (NOT is_header AND len(fields) > 7) AS n_long
FROM history_csv LEFT JOIN csv_lines USING (file_id, line_no, line_text)
GROUP BY file_id
"""

TYPED_CSV_RECORDS = f"WITH {CSV_RECORDS} SELECT * EXCLUDE (is_train) FROM csv_records"

TYPED_RECORDS = f"WITH {RECORDS} SELECT * EXCLUDE (is_train) FROM records"

REJECTED_VALUES = " UNION ALL ".join(f"""
    SELECT record_id, '{name}' AS column_name, {name} AS raw_text, {number(name, name)}::INTEGER AS lenient_value
    FROM history_records
    WHERE {name} IS NOT NULL AND ({number(name, name)} IS NULL OR {LAPTOP.is_integer(name)} AND '.' IN {name})
    """ for name in NUMBERS)

FEED_NUMBERS = (
    f"WITH {FEED} SELECT message_id, {format_per_column('{0}', NUMBERS)} FROM feed"
)

RECORD_LINES = (
    f"SELECT record_id, {concat_fields('nan')} AS line_text FROM history_records"
)

_PARSED_VALUES = """
    SELECT record_id, '{0}' AS column_name,
        nullif(direct.{0}::DOUBLE, 'nan') AS batch_value, nullif(sent.{0}::DOUBLE, 'nan') AS stream_value
    FROM direct JOIN sent USING (record_id)
"""
ROUNDTRIP_MISMATCHES = f"""
WITH direct AS (SELECT record_id, {CAST_NUMBERS} FROM history_records),
sent AS (
    SELECT record_id, {cast_numeric_fields("fields")}
    FROM (SELECT record_id, string_split({concat_fields("nan")}, ',') AS fields FROM history_records)
)
FROM ({format_per_column(_PARSED_VALUES, NUMBERS, " UNION ALL ")}) WHERE batch_value IS DISTINCT FROM stream_value
"""
