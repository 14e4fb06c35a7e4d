"""Linear regressions of geometric altitude and of speed on barometric altitude."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    hypot,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from flightlake.analytics.measures import filter_joinable_states, n_rows
from flightlake.analytics.traffic import speed_altitude_points
from flightlake.functions.numbers import finite_or_null
from flightlake.operators.joins import lookup
from flightlake.schemas import ADDRESS

# A row's weight is halved when its absolute residual or altitude is this multiple of the median.
# Outliers are down-weighted smoothly, so no hard cutoff is needed.
HALF_WEIGHT_THRESHOLD = 4.0


@dataclass(frozen=True)
class GeoAltitudeModel:
    """Estimate geometric altitude as barometric altitude plus a learned correction.

    Altimeters assume a standard temperature. Warmer air raises each pressure level by an amount
    that grows with altitude, so the correction is linear in altitude, latitude and their product.
    """

    intercept: float = 0.0
    coefficients: Sequence[float] = ()

    @classmethod
    def fit(cls, states: DataFrame, iterations: int = 3) -> Self:
        """Fit on all states that have both altitudes. If there are none, the correction is zero.

        Uses iteratively reweighted least squares, based on the residuals of the previous fit.
        """
        model = cls()
        columns = ["baro_altitude", "geo_altitude"]
        training = states.select(
            "latitude", *[finite_or_null(name).alias(name) for name in columns]
        )
        training = training.dropna(subset=columns)
        for _ in range(iterations):
            magnitudes = [
                F.abs(col("geo_altitude") - model.prediction()),
                F.abs("baro_altitude"),
            ]
            medians = training.agg(
                *[percentile_approx(value, 0.5) for value in magnitudes]
            ).first()
            if medians[0] is None:
                break
            residual_penalty, alt_penalty = (
                hypot(1.0, value / (HALF_WEIGHT_THRESHOLD * max(median, 1.0)))
                for value, median in zip(magnitudes, medians)
            )
            model = cls._least_squares(
                training.withColumn("scale", 1 / residual_penalty / alt_penalty)
            )
        return model

    @classmethod
    def _least_squares(cls, training: DataFrame) -> Self:
        """Solve weighted least squares, scaling rows by sqrt(weight) first to avoid overflow."""
        scale = col("scale")
        label = scale * col("geo_altitude") - scale * col("baro_altitude")
        terms = [scale, *_correction_terms(scale)]
        products = [F.sum(term * other) for term in terms for other in (*terms, label)]
        sums = np.reshape(training.agg(*products).first(), (len(terms), -1))
        # The terms differ widely in magnitude, so normalize them before solving.
        norms = np.sqrt(np.where(sums.diagonal() > 0, sums.diagonal(), 1))
        equations = sums / norms[:, None]
        solution = np.linalg.lstsq(
            equations[:, :-1] / norms, equations[:, -1], rcond=1e-10
        )[0]
        intercept, *coefficients = (solution / norms).tolist()
        return cls(intercept, tuple(coefficients))

    def prediction(self) -> Column:
        """Return the estimated geometric altitude, finite wherever barometric altitude is."""
        barometric = finite_or_null("baro_altitude")
        unscaled = _correction_terms(lit(1.0))
        terms = [term * weight for term, weight in zip(unscaled, self.coefficients)]
        return coalesce(
            finite_or_null(sum(terms, barometric + self.intercept)), barometric
        )


def _correction_terms(scale: Column) -> list[Column]:
    altitude = scale * col("baro_altitude")
    abs_latitude = when(F.abs("latitude") <= 90, F.abs("latitude"))
    latitude_terms = [
        coalesce(abs_latitude, lit(0.0)),
        abs_latitude.isNull().cast("double"),
    ]
    return [
        altitude,
        *[factor * term for factor in (scale, altitude) for term in latitude_terms],
    ]


def fit_speed_altitude(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on barometric altitude for each aircraft type."""
    y, x = "velocity", "baro_altitude"
    points = speed_altitude_points(filter_joinable_states(states)).select(ADDRESS, y, x)
    types = aircraft.select(ADDRESS, "typecode").dropna()
    # Compare min and max, as rounding error can give a constant column a non-zero variance.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    r_squared = try_divide(F.pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y))
    return (
        lookup(points, types, ADDRESS, "inner")
        .groupBy("typecode")
        .agg(
            n_rows(),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies & y_varies, r_squared).alias("r_squared"),
        )
    )
