"""Test that each model beats a naive baseline on held-out data, without data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from flightlake.models.aircraft_type import infer_typecodes
from flightlake.models.altitude import GeoAltitudeModel
from flightlake.models.forecast import forecast_last_day
from flightlake.models.ground_status import GroundStatusModel
from flightlake.queries import models
from tests.comparison import assert_rows_equal, run_sql
from tests.made_up import (
    DAY,
    HOUR,
    INF,
    NAN,
    create_df,
    state,
    create_states_df,
    write_tables,
)

PREVIOUS_DAY_COUNTS_SQL = """
    SELECT origin_country, count(DISTINCT icao24) AS day_before,
           strftime(time + INTERVAL 1 DAY, '%Y-%m-%d-%H') AS snapshot_hour
    FROM (SELECT *, coalesce(server_timestamp, extraction_timestamp) AS time FROM state_vectors)
    GROUP BY ALL
"""


def run_query_to_pandas(query, spark, data_dir) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def test_altitude_imputation_beats_barometric_baseline(spark, sample_dir):
    pdf = run_query_to_pandas(models.geo_altitude_imputation, spark, sample_dir)
    held_out_pdf = pdf[pdf.held_out].dropna(subset="geo_altitude")
    mae = (held_out_pdf.predicted_geo_altitude - held_out_pdf.geo_altitude).abs().mean()
    assert len(held_out_pdf) > 1_000 and np.isfinite(pdf.predicted_geo_altitude).all()
    assert (
        mae
        <= 0.7 * (held_out_pdf.baro_altitude - held_out_pdf.geo_altitude).abs().mean()
    )


def test_altitude_model_is_robust_to_outliers_and_invalid_values(spark):
    valid_rows = [
        state(baro_altitude=100.0 * n, geo_altitude=103.0 * n + 20) for n in range(100)
    ]
    invalid_rows = [
        state(baro_altitude=500.0, geo_altitude=value)
        for value in (1e6, NAN, INF, None)
    ]
    model = GeoAltitudeModel.fit(create_states_df(spark, valid_rows + invalid_rows))
    test_rows = [
        state(baro_altitude=value, latitude=NAN) for value in (5_000.0, 1.79e308, NAN)
    ]
    (typical,), (extreme,), (missing,) = (
        create_states_df(spark, test_rows).select(model.prediction()).collect()
    )
    assert (
        typical == pytest.approx(5_170, abs=1)
        and np.isfinite(extreme)
        and missing is None
    )


def test_ground_status_model_halves_majority_class_baseline_errors(spark, sample_dir):
    pdf = run_query_to_pandas(models.ground_status_classifier, spark, sample_dir)
    labeled_pdf = pdf.dropna(subset="on_ground")
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    majority_class = labeled_pdf[~labeled_pdf.held_out].on_ground.mode()[0]
    assert len(held_out_pdf) > 1_000 and pdf.predicted_on_ground.notna().all()
    error_count = (held_out_pdf.predicted_on_ground != held_out_pdf.on_ground).sum()
    assert error_count <= (held_out_pdf.on_ground != majority_class).sum() / 2


def test_null_and_non_finite_features_predict_same_ground_status(spark):
    train_rows = [state(on_ground=True), state(on_ground=False, baro_altitude=0.0)] * 20
    test_rows = [
        state(str(value), baro_altitude=value) for value in (None, NAN, INF, -INF, 0.0)
    ]
    predictions_df = GroundStatusModel.fit(
        create_states_df(spark, train_rows)
    ).transform(create_states_df(spark, test_rows))
    assert_rows_equal(
        predictions_df.where("NOT predicted_on_ground").select("icao24"), [("0.0",)]
    )


@pytest.mark.parametrize("flag", [True, False, None])
def test_ground_status_model_handles_single_class_or_unlabeled_data(spark, flag):
    states_df = create_states_df(spark, [state(on_ground=flag, velocity=1.0)])
    predictions_df = GroundStatusModel.fit(states_df).transform(states_df)
    assert_rows_equal(predictions_df.select("predicted_on_ground"), [(bool(flag),)])


def test_last_day_is_excluded_from_training(spark, tmp_path):
    """The held-out rows outnumber and contradict the training rows, exposing any leakage."""
    rows = [
        state(
            seconds=day * DAY,
            baro_altitude=altitude,
            geo_altitude=altitude + offset,
            on_ground=on_ground,
        )
        for day, count, offset, on_ground in [(0, 5, 50, False), (1, 100, -400, True)]
        for altitude in range(0, 100 * count, 100)
    ]
    data_dir = write_tables(tmp_path, state_vectors=rows)
    altitudes_pdf = run_query_to_pandas(models.geo_altitude_imputation, spark, data_dir)
    assert altitudes_pdf.held_out.sum() == 100
    assert np.allclose(
        altitudes_pdf.predicted_geo_altitude, altitudes_pdf.baro_altitude + 50
    )
    assert not run_query_to_pandas(
        models.ground_status_classifier, spark, data_dir
    ).predicted_on_ground.any()


def test_typecode_inference_beats_majority_class_baseline(spark, sample_dir):
    pdf = run_query_to_pandas(models.typecode_inference, spark, sample_dir)
    held_out_pdf = pdf[pdf.held_out]
    train_labels = pdf[~pdf.held_out].known_typecode.dropna()
    assert len(held_out_pdf) >= 30 and set(pdf.predicted_typecode) <= set(train_labels)
    has_held_out_suffix = pdf.icao24.str.endswith(tuple("0123"))
    assert pdf.held_out.equals(pdf.known_typecode.notna() & has_held_out_suffix)
    correct_count = (
        held_out_pdf.predicted_typecode == held_out_pdf.known_typecode
    ).sum()
    assert correct_count > (held_out_pdf.known_typecode == train_labels.mode()[0]).sum()


@pytest.mark.parametrize(
    ("taught", "expected"),
    [
        (["a", "b"], ["slow", "fast", "fast", "slow"]),
        (["a"], ["slow"] * 4),
        ([], [None] * 4),
    ],
)
def test_typecode_inference_handles_few_or_no_training_examples(
    spark, taught, expected
):
    speeds = {"a": 50.0, "b": 250.0, "c": 240.0, "d": 60.0}
    airborne_rows = [
        state(a, on_ground=False, velocity=v, baro_altitude=900.0)
        for a, v in speeds.items()
    ]
    types_df = create_df(
        spark, "icao24 string, typecode string", zip("abc", ["slow", "fast", "unseen"])
    )
    predictions_df = infer_typecodes(
        create_states_df(spark, airborne_rows), types_df, ~col("icao24").isin(taught)
    )
    assert_rows_equal(
        predictions_df.select("icao24", "predicted_typecode"), zip(speeds, expected)
    )


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    pdf = run_query_to_pandas(models.hourly_traffic_forecast, spark, sample_dir)
    pdf = pdf.merge(
        run_sql(PREVIOUS_DAY_COUNTS_SQL, sample_dir).to_pandas(), how="left"
    )
    assert (pdf.groupby("origin_country").snapshot_hour.nunique() == 24).all()
    assert (
        np.isfinite(pdf.predicted_aircraft).all()
        and (pdf.predicted_aircraft >= 0).all()
    )
    mse = ((pdf.predicted_aircraft - pdf.actual_aircraft) ** 2).mean()
    assert mse < ((pdf.day_before.fillna(0) - pdf.actual_aircraft) ** 2).mean()


def test_constant_traffic_forecast_ignores_outage_and_held_out_day(spark):
    outage_hour = 24 + 5
    train_rows = [
        state(address, hour * HOUR, origin_country="Aland")
        for hour in range(48)
        for address in ("a", "b", "b", None)
        if hour != outage_hour
    ]
    held_out_rows = [state(f"{n}", 2 * DAY, origin_country="Aland") for n in range(50)]
    unknown_country_rows = [state("c", 2 * DAY, origin_country="Borea"), state(None, 0)]
    assert_rows_equal(
        forecast_last_day(
            create_states_df(spark, train_rows + held_out_rows + unknown_country_rows)
        ),
        [
            ("Aland", f"2024-03-02-{hour:02}", 0 if hour else 50, 2.0)
            for hour in range(24)
        ],
    )
