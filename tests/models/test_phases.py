"""Test that k-means clustering of flight phases converges."""

import numpy as np
import pytest

from flightlake.models.phases import MEASURES, cluster_flight_phases
from flightlake.queries.models import flight_phase_clusters
from tests.comparison import assert_rows_equal, run_sql
from tests.made_up import NAN, state, create_states_df

AIRBORNE_SQL = """
    SELECT velocity, baro_altitude, vertical_rate FROM state_vectors
    WHERE NOT on_ground AND isfinite(velocity + baro_altitude + vertical_rate)
"""


def create_airborne_states_df(spark, points):
    return create_states_df(
        spark,
        [state(on_ground=False, **dict(zip(MEASURES, point))) for point in points],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_each_centroid_is_mean_of_assigned_points(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = run_sql(AIRBORNE_SQL, data_dir).to_pandas().to_numpy()
    clusters_pdf = (
        flight_phase_clusters(spark, data_dir)
        .orderBy("cluster_no")
        .toArrow()
        .to_pandas()
    )
    assert list(clusters_pdf.cluster_no) == [1, 2, 3, 4, 5]
    assert clusters_pdf.baro_altitude.is_monotonic_increasing

    centroids = clusters_pdf[list(MEASURES)].to_numpy() / points.std(0)
    points = points / points.std(0)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert list(clusters_pdf.n_rows) == list(np.bincount(assignments))
    for index, centroid in enumerate(centroids):
        assert np.linalg.norm(points[assignments == index].mean(0) - centroid) <= 0.05
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(0)) ** 2).sum()
    )


def test_each_distinct_point_is_a_centroid_when_fewer_than_k(spark):
    points = [(0.1, 900.0, 0.0)] * 30 + [
        (0.1, 900.001, 0.0),
        (0.1, 9_000.0, 0.0),
        (NAN, 1.0, 0.0),
    ]
    assert_rows_equal(
        cluster_flight_phases(create_airborne_states_df(spark, points)),
        [
            (1, 0.1, 900.0, 0.0, 30),
            (2, 0.1, 900.001, 0.0, 1),
            (3, 0.1, 9_000.0, 0.0, 1),
        ],
    )


def test_converges_when_squared_values_would_overflow(spark):
    points = (
        [(100.0, 900.0, 0.0)] * 3
        + [(1.7e308, 1_000.0, 0.0)] * 2
        + [(100.0, 1e300, -1e300)]
    )
    assert_rows_equal(
        cluster_flight_phases(create_airborne_states_df(spark, points)),
        [(1, *points[0], 3), (2, *points[3], 2), (3, *points[5], 1)],
    )
