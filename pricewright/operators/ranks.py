"""Exact quantiles without sorting the data.

The first pass builds a histogram to locate the cell containing each target rank. Only those cells are
subdivided, until each holds a single value. Every pass shuffles and collects only per-cell aggregates,
regardless of the row count or the number of duplicate values.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricewright.functions.numbers import is_missing
from pricewright.support.frames import cached, create_small_dataframe

# The initial cells are log-scale bands, which need no known value range. Fewer than 730,000 cover all doubles.
BANDS_PER_LOG_UNIT = 512
LOG_OF_INFINITY = 710.0

PARTS_PER_CELL = 4096


class RankedValue(NamedTuple):
    """The value at a given rank, its tie-breaker ID, and the number of rows that sort at or before it."""

    value: float
    tie: int
    n_up_to: int


class Ranking(NamedTuple):
    """A column's count of non-missing values and its value at each target rank."""

    size: int
    found: list[RankedValue]


class _Cell(NamedTuple):
    """A histogram cell of consecutively ranked values, with its value and tie-breaker bounds and its last rank."""

    column: int
    band: int
    low: float
    high: float
    tie_low: int
    tie_high: int
    size: int
    last_rank: int

    @property
    def width(self) -> float:
        """The value range, or the tie-breaker range if all values are equal. A cell of width 0 is fully resolved."""
        return (
            self.high - self.low
            if self.low < self.high
            else float(self.tie_high - self.tie_low)
        )


_CELL_SCHEMA = "column int, band int, low double, high double, tie_low long, tie_high long, size long, last_rank long"


def quantile_rank(count: int, numerator: int, denominator: int) -> int:
    """Return the rank ``ceil(count * numerator / denominator)``. Integer arithmetic keeps it exact at any size."""
    return (count * numerator + denominator - 1) // denominator


def equal_frequency_ranks(num_bins: int) -> Callable[[int], list[int]]:
    """Return a rank function for ``values_at_ranks`` that selects the edges between equal-frequency bins."""
    return lambda count: [quantile_rank(count, i, num_bins) for i in range(1, num_bins)]


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    rank_fn: Callable[[int], Iterable[int]],
    tie: str | None = None,
) -> dict[str, Ranking]:
    """Return the exact values at the target ranks of each column.

    ``rank_fn`` maps a column's value count to 1-based target ranks. Ties are broken by the integer
    column ``tie``. Null and NaN are ignored, and a column with no values yields an empty ranking.
    All columns are processed in the same passes, and only the first two scan the full input.
    """
    values_df = _unpivot_with_bands(df, columns, tie)
    histograms = {
        col_idx: _build_cells(counts, 0)
        for col_idx, counts in _count_cells(values_df, per="column").items()
    }
    targets = [
        (rank, _find_cell(rank, cells))
        for cells in histograms.values()
        for rank in rank_fn(cells[-1].last_rank)
    ]

    if splittable_cells := _get_splittable_cells(targets):
        with cached(
            _join_to_cells(values_df, splittable_cells).select(*values_df.columns)
        ) as candidates_df:
            while splittable_cells:
                subcells = _split_cells(candidates_df, splittable_cells)
                targets = [
                    (rank, _find_cell(rank, subcells.get(cell, [cell])))
                    for rank, cell in targets
                ]
                splittable_cells = _get_splittable_cells(targets)

    def build_ranking(col_idx: int) -> Ranking:
        ranked_values = [
            RankedValue(cell.low, cell.tie_low, cell.last_rank)
            for _, cell in targets
            if cell.column == col_idx
        ]
        return Ranking(
            sum(cell.size for cell in histograms.get(col_idx, [])), ranked_values
        )

    return {name: build_ranking(col_idx) for col_idx, name in enumerate(columns)}


def _unpivot_with_bands(
    df: DataFrame, columns: Sequence[str], tie: str | None
) -> DataFrame:
    """Unpivot the columns into one (column, value, tie, band) row per non-missing value."""
    value = F.col("value")
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(LOG_OF_INFINITY))
    return (
        df.select(
            F.posexplode(
                F.array(*[F.col(name).cast("double") for name in columns])
            ).alias("column", "value"),
            (F.col(tie) if tie else F.lit(0)).cast("long").alias("tie"),
        )
        .filter(~is_missing(value))
        .withColumn(
            "band", (F.signum(value) * magnitude * BANDS_PER_LOG_UNIT).cast("int")
        )
    )


def _join_to_cells(values_df: DataFrame, cells: Sequence[_Cell]) -> DataFrame:
    """Inner-join values to the cells that contain them. The broadcast side has at most one row per target rank."""
    cell_rows = [(cell_id, cell.width, *cell) for cell_id, cell in enumerate(cells)]
    bounds_df = create_small_dataframe(
        values_df.sparkSession, cell_rows, f"cell int, width double, {_CELL_SCHEMA}"
    )
    return (
        values_df.filter(F.col("column").isin({cell.column for cell in cells}))
        .join(F.broadcast(bounds_df), ["column", "band"])
        .filter("value BETWEEN low AND high AND tie BETWEEN tie_low AND tie_high")
    )


def _split_cells(
    values_df: DataFrame, cells: Sequence[_Cell]
) -> dict[_Cell, list[_Cell]]:
    """Split each cell into equal-width subcells, or by (value, tie) if it has at most ``PARTS_PER_CELL`` rows."""
    offset = F.expr(
        "CASE WHEN low < high THEN value - low ELSE try_subtract(tie, tie_low) END"
    )
    is_small = F.col("size") <= PARTS_PER_CELL
    subcell_keys = {
        "step": F.floor(offset / F.col("width") * PARTS_PER_CELL),
        "own_value": F.when(is_small, F.col("value")),
        "own_tie": F.when(is_small, F.col("tie")),
    }
    counts = _count_cells(
        _join_to_cells(values_df, cells).withColumns(subcell_keys),
        per="cell",
        also_by=subcell_keys,
    )
    return {
        cell: _build_cells(counts[cell_id], cell.last_rank - cell.size)
        for cell_id, cell in enumerate(cells)
    }


def _count_cells(
    values_df: DataFrame, per: str, also_by: Iterable[str] = ()
) -> dict[int, list[Row]]:
    """Collect the row count and bounds of each group within a band, keyed by the value of the ``per`` column."""
    counts_df = values_df.groupBy(
        F.col(per).alias("owner"), "column", "band", *also_by
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.min("tie").alias("tie_low"),
        F.max("tie").alias("tie_high"),
        F.count("*").alias("size"),
    )
    counts_by_key = defaultdict(list)
    for row in counts_df.collect():
        counts_by_key[row.owner].append(row)
    return counts_by_key


def _build_cells(counts: Iterable[Row], rank: int) -> list[_Cell]:
    """Build sorted cells from group counts, with ranks starting after ``rank``."""
    cells = []
    for row in sorted(counts, key=lambda row: (row.low, row.tie_low)):
        rank += row.size
        cells.append(
            _Cell(
                row.column,
                row.band,
                row.low,
                row.high,
                row.tie_low,
                row.tie_high,
                row.size,
                rank,
            )
        )
    return cells


def _find_cell(rank: int, cells: Sequence[_Cell]) -> _Cell:
    return cells[bisect_left(cells, rank, key=lambda cell: cell.last_rank)]


def _get_splittable_cells(targets: Iterable[tuple[int, _Cell]]) -> list[_Cell]:
    return sorted({cell for _, cell in targets if cell.width > 0})
