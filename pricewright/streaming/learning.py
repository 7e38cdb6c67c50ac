"""Incrementally train a linear model on the labeled lines of a feed.

After each batch, the model equals a full refit on all usable lines so far, including imputation values.
No lines need to be retained, because each batch's moments are added to the cumulative moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.models.least_squares import can_fit, fit_moments
from pricewright.operators.lines import parse_usable_lines
from pricewright.operators.moments import MOMENT_SCHEMA, Moments, compute_moments
from pricewright.schema import RecordSchema
from pricewright.sources.model_table import build_model_row
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.runner import StreamRun
from pricewright.support.frames import create_small_dataframe


class IncrementalLearner:
    """Updates the cumulative moments and model after each batch and persists them under ``path``.

    ``models_path`` is a model table that uses batch ids as model ids, so scoring jobs can pick up new models.
    """

    def __init__(self, spark: SparkSession, path: str, schema: RecordSchema) -> None:
        self.spark = spark
        self.schema = schema
        self.models_path = f"{path}/models"
        self._models = NumberedFolders(spark, self.models_path)
        self._moments = NumberedFolders(spark, f"{path}/moments")

    def moments(self, before: int | None = None) -> Moments:
        """Return the cumulative moments of all training rows, or only of batches with an id below ``before``."""
        batch_id = (
            self._moments.last()
            if before is None
            else self._moments.last_before(before)
        )
        if batch_id is None:
            return Moments.empty(self.schema)
        return Moments.from_row(
            self.schema, self._moments.read(batch_id, MOMENT_SCHEMA).first()
        )

    def learn(self, usable_df: DataFrame, batch_id: int) -> None:
        """Train on a micro-batch of usable rows. Models are published once every feature has an observed value."""
        previous = self.moments(before=batch_id)
        updated = previous + compute_moments(usable_df, self.schema, like=previous)
        if updated.count > previous.count:
            self._moments.publish(
                create_small_dataframe(self.spark, [updated.to_row()], MOMENT_SCHEMA),
                batch_id,
            )
            if can_fit(updated):
                self._models.publish(
                    build_model_row(self.spark, fit_moments(updated), batch_id),
                    batch_id,
                )


def start_learning(
    lines: DataFrame, learner: IncrementalLearner, run: StreamRun
) -> StreamingQuery:
    """Publish an updated model after each batch that contains usable lines."""
    return run.feed(
        parse_usable_lines(lines, learner.schema).select(*learner.schema.numbers),
        learner.learn,
    )
