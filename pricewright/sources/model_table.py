"""Read and write the model table, which stores one Parquet row per fitted linear model.

Each row contains ``model_id``, ``deployed_at``, ``intercept`` and, for each feature in order,
``<feature>_fill``, ``_mean``, ``_std`` and ``_coef``. The latest model has the highest id.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import InvalidInput
from pricewright.functions.columns import count_at_most
from pricewright.functions.periods import from_micros, to_micros
from pricewright.models.linear import LinearModel
from pricewright.models.scoring import MAX_MODELS, MODEL_ID, StoredModel, predict_as_of
from pricewright.schema import require_columns
from pricewright.sources.tables import read_parquet
from pricewright.support.folders import Folder
from pricewright.support.frames import collect_bounded, create_small_dataframe

DEPLOYED_AT = "deployed_at"


def newest_model(spark: SparkSession, path: str) -> StoredModel:
    """Load the model with the highest id."""
    row = _read_model_table(spark, path).orderBy(F.desc(MODEL_ID)).first()
    if row is None:
        raise InvalidInput(f"there is no model in {path}")
    return _to_stored_model(row)


def load_models(spark: SparkSession, path: str) -> list[StoredModel]:
    """Load all models in ascending id order."""
    rows = collect_bounded(
        _read_model_table(spark, path).orderBy(MODEL_ID), MAX_MODELS, "models"
    )
    return [_to_stored_model(row) for row in rows]


def predict_with_deployed_models(
    df: DataFrame, path: str, time_col: str, models_at_once: int = MAX_MODELS
) -> DataFrame:
    """Apply ``predict_as_of`` using a model table of any size.

    Only models that were active during the input's time range are loaded. If there are too many for
    one broadcast, the input is split into time ranges that are scored separately.
    """
    min_micros, max_micros = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    pages = (
        []
        if min_micros is None
        else _iter_deployed_model_batches(
            _read_model_table(df.sparkSession, path),
            min_micros,
            max_micros,
            models_at_once,
        )
    )
    model_batches = [[_to_stored_model(row) for row in page] for page in pages] or [[]]
    batch_index = count_at_most(
        [to_micros(models[0].deployed_at) for models in model_batches[1:]],
        "long",
        F.unix_micros(time_col),
    )
    scored_dfs = (
        predict_as_of(df.filter(batch_index == i), models, time_col)
        for i, models in enumerate(model_batches)
    )
    return functools.reduce(DataFrame.union, scored_dfs)


def has_models(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has written a model to ``path``."""
    return any(name.endswith(".parquet") for name in Folder(spark, path).names())


def save_model(
    spark: SparkSession,
    model: LinearModel,
    path: str,
    deployed_at: datetime | None = None,
) -> int:
    """Append a model to the table at ``path`` with the next id, and return that id."""
    model_id = newest_model(spark, path).model_id + 1 if has_models(spark, path) else 1
    build_model_row(spark, model, model_id, deployed_at).write.mode("append").parquet(
        path
    )
    return model_id


def build_model_row(
    spark: SparkSession,
    model: LinearModel,
    model_id: int,
    deployed_at: datetime | None = None,
) -> DataFrame:
    """Convert a model to a single-row DataFrame for the model table. ``deployed_at`` defaults to now."""
    parameters = model.parameters()
    columns = [
        f"`{name}` {'long' if isinstance(value, int) else 'double'}"
        for name, value in parameters.items()
    ]
    values = (model_id, deployed_at or datetime.now(UTC), *parameters.values())
    return create_small_dataframe(
        spark,
        [values],
        ", ".join([f"{MODEL_ID} long", f"{DEPLOYED_AT} timestamp", *columns]),
    )


def _read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with ``deployed_at`` as epoch microseconds, to avoid time zone conversion on collect."""
    df = read_parquet(spark, path)
    require_columns(df, [MODEL_ID, DEPLOYED_AT])
    return df.withColumn(DEPLOYED_AT, F.unix_micros(DEPLOYED_AT))


def _to_stored_model(row: Row) -> StoredModel:
    return StoredModel(
        row[MODEL_ID],
        from_micros(row[DEPLOYED_AT]),
        LinearModel.from_parameters(row.asDict()),
    )


def _iter_deployed_model_batches(
    models_df: DataFrame, min_micros: int, max_micros: int, page_size: int
) -> Iterator[list[Row]]:
    """Yield pages of the models active between ``min_micros`` and ``max_micros``, in deployment order."""
    deployed_at = F.col(DEPLOYED_AT)
    cursor = (
        models_df.filter(deployed_at <= min_micros)
        .agg(F.coalesce(F.max(deployed_at), F.lit(min_micros)))
        .first()[0]
    )
    while True:
        page = (
            models_df.filter(deployed_at.between(cursor, max_micros))
            .orderBy(deployed_at, F.desc(MODEL_ID))
            .take(page_size)
        )
        if page:
            yield page
        if len(page) < page_size:
            return
        cursor = page[-1][DEPLOYED_AT] + 1
