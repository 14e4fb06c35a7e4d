"""Tests for stratified map sampling and airfield detection."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from flightlake.analytics import places
from flightlake.queries.movement import position_map_sample
from tests.comparison import assert_rows_equal, run_sql
from tests.made_up import state, create_states_df

POSITIONS_SQL = """
    SELECT least(floor(latitude / 10) * 10, 80) AS cell_lat,
           least(floor(longitude / 10) * 10, 170) AS cell_lon, latitude, longitude
    FROM state_vectors WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""
CELL = ["cell_lat", "cell_lon"]
POSITION = ["latitude", "longitude"]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_samples_up_to_100_rows_from_each_cell(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_cells = run_sql(POSITIONS_SQL, data_dir).to_pandas().groupby(CELL)
    sampled_cells = (
        position_map_sample(spark, data_dir).toArrow().to_pandas().groupby(CELL)
    )
    assert set(sampled_cells.groups) == set(source_cells.groups)

    for cell, sample in sampled_cells:
        rows = source_cells.get_group(cell)
        assert sorted(sample.draw_no) == list(range(1, min(len(rows), 100) + 1))
        assert set(sample.cell_rows) == {len(rows)}
        sample_counts, source_counts = (
            Counter(zip(pdf.latitude, pdf.longitude)) for pdf in (sample, rows)
        )
        assert sample_counts <= source_counts
        assert (sample[POSITION].mean() - rows[POSITION].mean()).abs().max() <= 3


def test_samples_duplicate_positions_proportionally(spark):
    """A third of the rows share one position, so about a third of the sample should too."""
    latitude_expr = "if(id % 3 = 0, 0D, id / 4e3) AS latitude"
    positions = spark.range(30_000).selectExpr("id", latitude_expr, "1D AS longitude")
    sample = places.map_sample(positions, col("id"), per_cell=1_000)
    assert 270 < sample.where("latitude = 0").count() < 400
    assert_rows_equal(
        places.map_sample(positions.repartition(5), col("id"), per_cell=1_000), sample
    )


def test_cells_connect_diagonally_but_not_across_antimeridian_or_sparse_cell(spark):
    def make_ground_states(y: int, x: int, num_rows: int = 2) -> list[dict]:
        cell_centre = {"latitude": (y + 0.5) / 100, "longitude": (x + 0.5) / 100}
        return [state(f"{y}", on_ground=True, **cell_centre)] * num_rows

    runway = [
        row for step in range(40) for row in make_ground_states(step - 20, 20 - step)
    ]
    beyond_sparse_cell = make_ground_states(20, -20, num_rows=1) + make_ground_states(
        21, -21
    )
    at_antimeridian = (
        make_ground_states(0, 17_999)
        + make_ground_states(0, -18_000)
        + make_ground_states(1, -18_000)
    )
    sites = places.ground_sites(
        create_states_df(spark, runway + beyond_sparse_cell + at_antimeridian)
    )
    assert_rows_equal(
        sites.select("site_y", "site_x", "n_cells", "n_rows", "n_aircraft"),
        [
            (-20, 20, 40, 80, 40),
            (21, -21, 1, 2, 1),
            (0, 17_999, 1, 2, 1),
            (0, -18_000, 2, 4, 2),
        ],
    )
