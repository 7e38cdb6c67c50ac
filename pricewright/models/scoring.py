"""Batch and streaming scoring with fitted models. No label is required and no rows are dropped."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricewright.errors import InvalidInput
from pricewright.functions.columns import constant_array, count_at_most, count_true
from pricewright.functions.numbers import is_missing
from pricewright.functions.periods import to_micros
from pricewright.models.linear import (
    LinearModel,
    parameter_names,
    prediction_from_columns,
)
from pricewright.schema import require_columns
from pricewright.support.frames import create_small_dataframe

PREDICTION = "prediction"
MODEL_ID = "model_id"

# Maximum number of models to broadcast at once. Each holds a few parameters per feature.
MAX_MODELS = 20_000


@dataclass(frozen=True)
class StoredModel:
    """A model with its id and deployment timestamp."""

    model_id: int
    deployed_at: datetime
    model: LinearModel


def predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``prediction`` column. An infinite feature value produces an infinite or NaN prediction."""
    require_columns(df, model.features)
    return df.withColumn(PREDICTION, model.prediction())


def predict_by_key(
    df: DataFrame, key: str, models: Mapping[Hashable, LinearModel]
) -> DataFrame:
    """Add a ``prediction`` column using the model for each row's key. Unmatched keys get null."""
    if not models:
        return df.withColumn(PREDICTION, F.lit(None).cast("double"))
    features = next(iter(models.values())).features
    if len(models) > MAX_MODELS or any(
        model.features != features for model in models.values()
    ):
        raise InvalidInput(
            f"expected at most {MAX_MODELS} models, all with the same features"
        )
    require_columns(df, features)

    param_names = parameter_names(features)
    param_schema = StructType(
        [df.schema[key], *[StructField(name, DoubleType()) for name in param_names]]
    )
    param_rows = [
        (key_value, *map(float, model.parameters().values()))
        for key_value, model in models.items()
    ]
    joined_df = df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, param_rows, param_schema)),
        key,
        "left",
    )
    return joined_df.select(
        *df.columns, prediction_from_columns(features).alias(PREDICTION)
    )


def predict_with_all_models(df: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Return one row per input row and model, with ``model_id`` and ``prediction`` added.

    The query plan is the same for any number of models.
    """
    features = list(
        dict.fromkeys(name for stored in models for name in stored.model.features)
    )
    if not 0 < len(models) <= MAX_MODELS:
        raise InvalidInput(f"there is no model, or more than {MAX_MODELS}")
    require_columns(df, features)

    # Features that a model does not use have null parameters and contribute nothing.
    fields = ", ".join(
        [
            f"{MODEL_ID} long",
            *(f"`{name}` double" for name in parameter_names(features)),
        ]
    )
    parameters = [
        {MODEL_ID: stored.model_id, **stored.model.parameters()} for stored in models
    ]
    exploded_df = df.select(
        "*", F.inline(constant_array(parameters, f"struct<{fields}>"))
    )
    return exploded_df.select(
        *df.columns, MODEL_ID, prediction_from_columns(features).alias(PREDICTION)
    )


def predict_as_of(
    df: DataFrame, models: Sequence[StoredModel], timestamp_col: str
) -> DataFrame:
    """Add ``model_id`` and ``prediction`` using the latest model deployed as of each row's timestamp.

    Ties on deployment time are broken by the highest model id. Rows that predate the first deployment
    get nulls.
    """
    deployments = sorted(
        (to_micros(stored.deployed_at), stored.model_id) for stored in models
    )
    n_deployed = count_at_most(
        [micros for micros, _ in deployments], "long", F.unix_micros(timestamp_col)
    )
    model_ids = constant_array([model_id for _, model_id in deployments], "long")
    assigned_df = df.withColumn(MODEL_ID, F.get(model_ids, n_deployed - 1))
    return predict_by_key(
        assigned_df, MODEL_ID, {stored.model_id: stored.model for stored in models}
    )


def count_missing_features(features: Sequence[str]) -> Column:
    """Count the features that need imputation in each row. A higher count means a less reliable prediction."""
    return count_true(is_missing(F.col(name)) for name in features)


def explain(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``<feature>_effect`` column per feature, the resulting ``prediction``, and ``top_feature``.

    The top feature has the largest absolute effect. Ties go to the first one in input column order.
    """
    require_columns(df, model.features)
    abs_effects = {
        name: F.abs(f"{name}_effect") for name in df.columns if name in model.features
    }
    max_abs_effect = F.greatest(F.lit(0.0), *abs_effects.values())
    effects_df = df.withColumns(
        {f"{name}_effect": effect for name, effect in model.effects().items()}
    )
    return effects_df.withColumns(
        {
            PREDICTION: sum(
                (F.col(f"{name}_effect") for name in model.features),
                F.lit(model.intercept),
            ),
            "top_feature": F.coalesce(
                *[
                    F.when(abs_effect == max_abs_effect, name)
                    for name, abs_effect in abs_effects.items()
                ]
            ),
        }
    )
