"""Tests comparing nearest-neighbour search with a brute-force search over all pairs."""

import numpy as np
import pytest

from pricewright.operators.neighbours import find_nearest_neighbours
from tests.fixtures import FLAT_SCHEMA, make_flats_df
from tests.helpers import assert_same_rows, to_tuples


def test_neighbours_across_many_cells_match_brute_force(spark):
    rng = np.random.default_rng(3)
    candidate_points = np.c_[
        rng.integers(1, 7, 3000), rng.integers(0, 300, 3000)
    ].astype(float)
    candidate_points[:1000] = 3, 150
    target_points = [
        *zip(rng.integers(0, 9, 200).tolist(), rng.integers(-40, 700, 200) / 2),
        (None, 1e6),
        (3, 150.0),
    ]
    candidates_df = make_flats_df(
        spark, [(int(rooms), area, 1.0) for rooms, area in candidate_points]
    )
    targets_df = make_flats_df(spark, [(*point, None) for point in target_points])

    expected = []
    for target_id, (rooms, area) in enumerate(target_points):
        point = int(candidate_points[:, 0].mean()) if rooms is None else rooms, area
        distances = np.linalg.norm(
            (candidate_points - point) / candidate_points.std(axis=0, ddof=1), axis=1
        )
        nearest_ids = np.argsort(distances.round(6), kind="stable")[:3].tolist()
        expected += [
            (target_id, rank, neighbour_id, 1.0, float(distances[neighbour_id]))
            for rank, neighbour_id in enumerate(nearest_ids, 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(
            targets_df, candidates_df, FLAT_SCHEMA, "id", 3, cell_rows=40
        ),
        expected,
    )


@pytest.mark.parametrize(("targets", "candidates"), [(0, 2), (1, 0), (1, 1), (2, 2)])
def test_returns_all_candidates_when_fewer_than_k(spark, targets, candidates):
    targets_df, candidates_df = (
        make_flats_df(spark, [(2, 50.0, 1.0)] * n_rows)
        for n_rows in (targets, candidates)
    )
    assert to_tuples(
        find_nearest_neighbours(targets_df, candidates_df, FLAT_SCHEMA, "id", 5).select(
            "distance"
        )
    ) == [(0.0,)] * (targets * candidates)
