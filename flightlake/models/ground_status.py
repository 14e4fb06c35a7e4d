"""Classify states as on the ground or airborne when the transponder's flag is missing."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, log1p, rint, signum, when

from flightlake.functions.numbers import is_finite
from flightlake.sources.storage import materialize

MEASURES = ("velocity", "baro_altitude", "geo_altitude", "vertical_rate")

# Measures are binned on a signed log scale for finer resolution near zero, where the decision
# boundary lies. Missing values get their own bin, as transponders on the ground often omit altitude.
_BINS_PER_LOG_UNIT = 4
_MAX_BIN = 44
_MISSING_BIN = -_MAX_BIN - 1


@dataclass(frozen=True)
class GroundStatusModel:
    """A decision tree over binned ``MEASURES``, with a separate bin for missing values."""

    tree: DecisionTreeClassificationModel | None = None

    @classmethod
    def fit(cls, states: DataFrame, max_depth: int = 5) -> Self:
        """Fit on states with a non-null ``on_ground``. If there are none, always predict airborne.

        The history is scanned once to count the states per combination of bins. The tree's repeated
        training passes then run on those counts.
        """
        counts = materialize(
            states.filter(col("on_ground").isNotNull())
            .groupBy(
                *_binned_features(), col("on_ground").cast("double").alias("label")
            )
            .count()
        )
        if counts.isEmpty():
            return cls()
        estimator = DecisionTreeClassifier(
            weightCol="count", maxDepth=max_depth, maxBins=2 * _MAX_BIN + 2, seed=0
        )
        return cls(
            estimator.fit(
                counts.withColumn("features", array_to_vector(array(*MEASURES)))
            )
        )

    def transform(self, states: DataFrame) -> DataFrame:
        """Add ``predicted_on_ground``, which is never null."""
        if self.tree is None:
            return states.withColumn("predicted_on_ground", lit(False))
        binned = states.withColumn(
            "features", array_to_vector(array(*_binned_features()))
        )
        predicted = (col("prediction") == 1).alias("predicted_on_ground")
        return self.tree.transform(binned).select(*states.columns, predicted)


def _binned_features() -> list[Column]:
    def to_bin(measure: str) -> Column:
        abs_bin = least(rint(log1p(F.abs(measure)) * _BINS_PER_LOG_UNIT), lit(_MAX_BIN))
        return when(is_finite(measure), signum(measure) * abs_bin).otherwise(
            _MISSING_BIN
        )

    return [to_bin(measure).alias(measure) for measure in MEASURES]
