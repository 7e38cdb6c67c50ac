"""Progressive validation: score each period with a model fitted on all earlier periods, then train on it.

Errors are therefore always out-of-sample, without a holdout set. Periods are based on arrival time
rather than micro-batches, whose boundaries depend on the input files and the cluster.
"""

from __future__ import annotations

import itertools
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.errors import InvalidInput
from pricewright.evaluation.reports import error_report
from pricewright.functions.periods import from_micros, period_start
from pricewright.models.least_squares import can_fit, fit_moments
from pricewright.models.scoring import MODEL_ID, PREDICTION, StoredModel, predict_as_of
from pricewright.operators.cleaning import filter_usable_rows
from pricewright.operators.lines import FIELD_COUNT, LINE, has_all_fields, parse_lines
from pricewright.operators.moments import (
    MAX_GROUPS,
    MOMENT_SCHEMA,
    Moments,
    compute_moments_by_key,
)
from pricewright.schema import RecordSchema, require_columns
from pricewright.sources.streams import RECEIVED_AT
from pricewright.sources.tables import NumberedFolders
from pricewright.streaming.runner import StreamRun
from pricewright.support.frames import collect_bounded, create_small_dataframe

PERIOD_START = "period_start"
N_LEARNED = "n_learned"

_PERIOD_MOMENTS_SCHEMA = f"{PERIOD_START} long, {MOMENT_SCHEMA}"


class ProgressiveScoringJob:
    """Runs progressive validation on a line stream and persists the results under ``path``.

    Each batch is scored using the data seen so far for earlier periods, and published to ``predictions``
    immediately. These predictions are final if lines are processed in arrival order. With an out-of-order
    backlog, later batches can add lines to earlier periods; ``settled`` rescores to account for them.
    """

    def __init__(
        self,
        lines: DataFrame,
        schema: RecordSchema,
        path: str,
        period: timedelta = timedelta(days=1),
    ):
        require_columns(lines, [RECEIVED_AT])
        if period <= timedelta(0):
            raise InvalidInput("a period must have a positive length")
        passthrough_cols = [name for name in lines.columns if name != LINE]
        period_col = period_start(F.col(RECEIVED_AT), period).alias(PERIOD_START)
        self._records = parse_lines(lines, schema).select(
            *passthrough_cols, period_col, FIELD_COUNT, *schema.numbers
        )
        self._schema = schema
        self._period = period
        self._moments = NumberedFolders(lines.sparkSession, f"{path}/moments")
        self.predictions = NumberedFolders(lines.sparkSession, f"{path}/predictions")

    def start(self, run: StreamRun) -> StreamingQuery:
        return run.feed(self._records, self._take_in)

    def settled(self) -> DataFrame:
        """Rescore all lines, adding ``prediction`` (null before the first model) and the model's ``n_learned``."""
        records_df = self.predictions.read_all(self._records.schema).select(
            *self._records.columns
        )
        return self._priced(records_df, self._known(self._moments.last()))

    def errors(self) -> DataFrame:
        """Return ``n_learned``, ``n_tested``, bias, MAE and RMSE of ``settled`` for each period with usable lines."""
        usable_df = self._usable(self.settled())
        label = self._schema.label
        report_df = error_report(
            usable_df, label, PERIOD_START, N_LEARNED, names=("bias", "mae", "rmse")
        )
        return report_df.withColumnRenamed("n_rows", "n_tested")

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        moments_by_period = self._known(self._moments.last_before(batch_id))
        usable_df = self._usable(batch_df).withColumn(
            PERIOD_START, F.unix_micros(PERIOD_START)
        )
        for (start,), moments in compute_moments_by_key(
            usable_df.dropna(subset=PERIOD_START), self._schema, PERIOD_START
        ).items():
            moments_by_period[start] = (
                moments_by_period.get(start, Moments.empty(self._schema)) + moments
            )
        self.predictions.publish(self._priced(batch_df, moments_by_period), batch_id)
        rows = [
            (start, *moments.to_row()) for start, moments in moments_by_period.items()
        ]
        self._moments.publish(
            create_small_dataframe(
                batch_df.sparkSession, rows, _PERIOD_MOMENTS_SCHEMA
            ).coalesce(1),
            batch_id,
        )

    def _known(self, batch_id: int | None) -> dict[int, Moments]:
        """Load each period's moments as of a batch, keyed by period start in epoch microseconds."""
        rows = collect_bounded(
            self._moments.read(batch_id, _PERIOD_MOMENTS_SCHEMA), MAX_GROUPS, "periods"
        )
        return {
            start: Moments.from_row(self._schema, moments) for start, *moments in rows
        }

    def _priced(
        self, df: DataFrame, moments_by_period: dict[int, Moments]
    ) -> DataFrame:
        """Score each row with a model fitted on earlier periods.

        A model takes effect when its last training period ends. Its id is its training row count.
        """
        starts = sorted(moments_by_period)
        models = [
            StoredModel(
                cumulative.count,
                from_micros(start) + self._period,
                fit_moments(cumulative),
            )
            for start, cumulative in zip(
                starts,
                itertools.accumulate(map(moments_by_period.get, starts)),
                strict=True,
            )
            if can_fit(cumulative)
        ]
        scored_df = predict_as_of(df, models, RECEIVED_AT)
        return scored_df.select(
            *df.columns, F.coalesce(MODEL_ID, F.lit(0)).alias(N_LEARNED), PREDICTION
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        return filter_usable_rows(df.filter(has_all_fields(self._schema)), self._schema)
