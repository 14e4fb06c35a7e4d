"""Classify aircraft types from their flight envelopes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from flightlake.analytics.measures import filter_joinable_states
from flightlake.functions.numbers import finite_or_null, is_finite
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

FEATURES = ("cruise_speed", "cruise_altitude", "climb_rate", "descent_rate")
_QUANTILE_ACCURACY = 500


def compute_flight_envelopes(states: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each aircraft seen in flight, using outlier-robust quantiles."""

    def quantile(measure: str, probability: float | list[float]) -> Column:
        return percentile_approx(
            finite_or_null(measure), probability, _QUANTILE_ACCURACY
        )

    rates = quantile("vertical_rate", [0.01, 0.99])
    return (
        filter_joinable_states(states)
        .filter(~col("on_ground") & is_finite("velocity") & is_finite("baro_altitude"))
        .groupBy(ADDRESS)
        .agg(
            quantile("velocity", 0.7).alias("cruise_speed"),
            quantile("baro_altitude", 0.8).alias("cruise_altitude"),
            rates[1].alias("climb_rate"),
            rates[0].alias("descent_rate"),
        )
        .fillna(0.0)
    )


def infer_typecodes(
    states: DataFrame, aircraft: DataFrame, hold_out: Column
) -> DataFrame:
    """Predict a type for every aircraft seen in flight, using a Gaussian naive Bayes model.

    The model is trained on aircraft of known type. Those matching ``hold_out`` are reserved for
    evaluation. Predictions are null if the training set is empty.
    """
    is_labelled = col("known_typecode").isNotNull()
    envelopes = materialize(
        compute_flight_envelopes(states)
        .join(
            aircraft.selectExpr(ADDRESS, "typecode AS known_typecode"), ADDRESS, "left"
        )
        .withColumn("held_out", is_labelled & hold_out)
    )
    training = envelopes.filter(is_labelled & ~col("held_out"))
    columns = [ADDRESS, "known_typecode", "held_out", "predicted_typecode"]
    if training.isEmpty():
        return envelopes.withColumn("predicted_typecode", lit(None).cast("string"))[
            columns
        ]

    stages = [
        StringIndexer(inputCol="known_typecode", outputCol="label"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
    ]
    indexer, assembler, classifier = Pipeline(stages=stages).fit(training).stages
    decoder = IndexToString(
        inputCol="prediction", outputCol=columns[-1], labels=indexer.labels
    )
    return decoder.transform(
        classifier.transform(assembler.transform(envelopes))
    ).select(*columns)
