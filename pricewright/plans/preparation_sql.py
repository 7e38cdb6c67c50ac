"""DuckDB reference queries for ``plans.preparation``."""

from pricewright.plans.tables_sql import (
    FEATURES,
    FILLED,
    IS_MISSING,
    OFFERS,
    RECORDS,
    STANDARDIZED,
    USABLE,
    bucket,
    format_per_column,
    preparation,
)
from pricewright.schema import LAPTOP

PRICED_OFFERS = "SELECT * EXCLUDE (brand) FROM laptops WHERE NOT isnan(price)"

KEYED_SPLIT = f"""
SELECT laptop_id, {bucket("laptop_id")} AS split_bucket, split_bucket < 80 AS is_train
FROM laptops WHERE NOT isnan(price)
"""

TRAINING_READINESS = f"""
WITH {RECORDS}
SELECT count(*) AS n_read, count(*) FILTER (NOT isnan(price)) AS n_priced, count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (kept AND is_train) AS n_train, count(*) FILTER (kept AND NOT is_train) AS n_test,
    n_train > 0 AND n_test > 0
        AND {format_per_column("count(*) FILTER (kept AND is_train AND isfinite({0}::DOUBLE)) > 0", sep=" AND ")} AS can_train
FROM (SELECT *, {USABLE} AS kept FROM records)
"""

_IMPUTED = ", ".join(
    f"{FILLED.format(name)}::{LAPTOP.fields[name].dataType.simpleString()} AS {name}_imputed"
    for name in FEATURES
)
MEAN_IMPUTED_OFFERS = f"""
WITH {OFFERS}, {preparation("SELECT 0 AS fit, * FROM offers WHERE is_train")}
SELECT laptop_id, is_train, {_IMPUTED} FROM offers, fills
"""

FEATURE_ARRAYS = f"""
SELECT laptop_id, [{format_per_column("{0}::DOUBLE")}] AS features FROM laptops WHERE NOT ({format_per_column(IS_MISSING, sep=" OR ")})
"""

_Z_SCORES = format_per_column(f"{STANDARDIZED} AS {{0}}_z")
STANDARDIZED_OFFERS = f"""
WITH complete AS (
    SELECT *, {bucket("laptop_id")} < 80 AS is_train FROM laptops WHERE {format_per_column("isfinite({0}::DOUBLE)", sep=" AND ")}
),
{preparation("SELECT 0 AS fit, * FROM complete WHERE is_train")}
SELECT laptop_id, is_train, {_Z_SCORES} FROM complete, preparation
"""

PREPARED_RECORDS = f"""
WITH {RECORDS}, kept AS (FROM records WHERE {USABLE}), {preparation("SELECT 0 AS fit, * FROM kept WHERE is_train")}
SELECT record_id, is_train, {_Z_SCORES}, price FROM kept, preparation
"""
