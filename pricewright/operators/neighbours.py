"""Distributed exact k-nearest-neighbour search without a cross join.

Space is partitioned into cells with roughly equal numbers of candidates. Each target's own cell is
searched first, which bounds its search radius. Only the other cells within that radius are then searched.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.operators.boxes import (
    DECIMALS,
    TIE_MARGIN,
    SpatialPartitioner,
    NearestNeighbourIndex,
)
from pricewright.operators.features import fit_preparation
from pricewright.schema import RecordSchema
from pricewright.support.folders import Scratch, materialize
from pricewright.support.frames import create_small_dataframe
from pricewright.support.joins import join_lookup
from pricewright.support.shipping import ship_package

# Approximate number of candidates per task.
CELL_ROWS = 30_000

# The sample used to build the cells affects only load balancing, not the results.
_SAMPLE_PER_CELL, _MAX_CELLS = 64, 20_000

_LONG, _DOUBLE = pa.int64(), pa.float64()
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "point": pa.list_(_DOUBLE),
        "count": _LONG,
        "rounded": _DOUBLE,
        "id": _LONG,
        "label": _DOUBLE,
        "distance": _DOUBLE,
    }
)


def find_nearest_neighbours(
    targets: DataFrame,
    candidates: DataFrame,
    schema: RecordSchema,
    id_col: str,
    count: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each target's id with the rank (``place``), id, label and distance of its ``count`` nearest candidates.

    Candidates must have finite features. Distance is Euclidean, with no cutoff, over features standardised
    on the candidates. Missing target features are imputed with the candidate means. Distances that are
    equal to six decimals are tied, and ties are broken by lowest id.
    """
    spark = targets.sparkSession
    if candidates.isEmpty():
        output_schema = f"`{id_col}` long, place int, comparable_id long, comparable_label double, distance double"
        return create_small_dataframe(spark, [], output_schema)
    ship_package(spark)
    preparation = fit_preparation(candidates, schema.features)
    point = F.array(*schema.features).alias("point")
    targets = preparation.standardize(targets, suffix="").select(id_col, point)
    candidates = preparation.standardize(candidates, suffix="").select(
        point,
        F.col(id_col).cast("long").alias("id"),
        F.col(schema.label).cast("double").alias("label"),
    )

    # Among candidates at the same point, only the ``count`` lowest ids can be selected.
    # Targets at the same point have the same neighbours, so deduplicate them before searching.
    rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    with Scratch(spark, "neighbours") as scratch:
        eligible_df = scratch.table(
            candidates.withColumn("rank", rank)
            .where(F.col("rank") <= count)
            .drop("rank")
        )
        matches_df = _search_cells(
            targets.groupBy("point").count(), eligible_df, count, cell_rows, scratch
        )
        ranked = F.sort_array(
            F.collect_list(F.struct("rounded", "id", "label", "distance"))
        )
        nearest_df = materialize(
            matches_df.groupBy("point", "count").agg(
                F.slice(ranked, 1, count).alias("all")
            ),
            "nearest",
        )
    exploded_df = join_lookup(targets, nearest_df, "point", "count").select(
        id_col, F.posexplode("all")
    )
    comparable_cols = (
        F.col("col")[name].alias(f"comparable_{name}") for name in ("id", "label")
    )
    return exploded_df.select(
        id_col, (F.col("pos") + 1).alias("place"), *comparable_cols, "col.distance"
    )


def _search_cells(
    targets: DataFrame,
    candidates: DataFrame,
    count: int,
    cell_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each target's nearest candidates from every cell that could contain one of its neighbours."""
    n_candidates, width = candidates.agg(F.count("*"), F.max(F.size("point"))).first()
    sample_fraction = (
        _SAMPLE_PER_CELL
        * min(_MAX_CELLS, math.ceil(n_candidates / cell_rows))
        / n_candidates
    )
    sample = (
        candidates.select("point").sample(min(1.0, sample_fraction), seed=0).toArrow()
    )
    partitioner = targets.sparkSession.sparkContext.broadcast(
        SpatialPartitioner(_points(sample, width), _SAMPLE_PER_CELL, count)
    )

    def route_to_own_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "cell", pa.array(partitioner.value.home(_points(batch, width)))
            )
            for batch in batches
        )

    def route_to_nearby_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch, width)
            target_idx, cell_ids = partitioner.value.within(
                points, batch["reach"].to_numpy()
            )
            is_other_cell = cell_ids != partitioner.value.home(points)[target_idx]
            yield batch.take(target_idx[is_other_cell]).append_column(
                "cell", pa.array(cell_ids[is_other_cell])
            )

    def search(targets_df: DataFrame, route_targets: Callable) -> DataFrame:
        left, right = (
            df.mapInArrow(
                route, df.withColumn("cell", F.lit(None).cast("long")).schema
            ).groupBy("cell")
            for df, route in (
                (targets_df, route_targets),
                (candidates, route_to_own_cell),
            )
        )
        search_cell = functools.partial(_search_cell, count, width)
        return left.cogroup(right).applyInArrow(
            search_cell, from_arrow_schema(_NEIGHBOUR_SCHEMA)
        )

    first_pass_df = scratch.table(search(targets, route_to_own_cell))
    radii_df = first_pass_df.groupBy("point", "count").agg(
        (F.max("distance") + TIE_MARGIN).alias("reach")
    )
    return first_pass_df.union(search(radii_df, route_to_nearby_cells))


def _search_cell(
    count: int, width: int, targets: pa.Table, candidates: pa.Table
) -> pa.Table:
    queries = _points(targets, width)
    points = _points(candidates if len(targets) else candidates[:0], width)
    radii = (
        targets["reach"].to_numpy()
        if "reach" in targets.schema.names
        else np.full(len(queries), np.inf)
    )
    target_idx, point_idx, distances = NearestNeighbourIndex(
        points, candidates["id"].to_numpy(), count
    ).search(queries, radii)
    target_rows = targets.take(target_idx)
    neighbours = candidates.take(point_idx)
    columns = [
        target_rows["point"],
        target_rows["count"],
        distances.round(DECIMALS),
        neighbours["id"],
        neighbours["label"],
        distances,
    ]
    return pa.table(columns, _NEIGHBOUR_SCHEMA.names).cast(_NEIGHBOUR_SCHEMA)


def _points(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["point"])).reshape(-1, width)
