"""A quality classifier: gradient-boosted trees trained on text statistics.

Neither training nor scoring shuffles the text column. The model is a few kilobytes of arrays.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    make_valid_utf8,
    xxhash64,
)

from flightlake.llm.arrays import (
    byte_lengths,
    chunk_batches,
    chunks,
    from_lists,
    to_lists,
)
from flightlake.llm.boosting import BoostingParams, Forest, fit_forest
from flightlake.llm.documents import or_empty
from flightlake.llm.text_statistics import text_statistics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their id. This
    bounds both the label broadcast and the features collected to the driver.

    Labels with a null id or quality are ignored; multiple labels for an id are averaged. With only
    one class, the model always predicts that class. With no labels, every score is 0.5.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", _sanitise_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "label", "text")
        .mapInArrow(
            _featurise_batches, "draw long, label double, statistics array<double>"
        )
        # Limit again: duplicate document ids can make the join return more rows than labels.
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    values, _ = from_lists(examples["statistics"])
    features = values.to_numpy().reshape(-1, _feature_matrix(pa.array([""])).shape[1])
    return fit_forest(features, examples["label"].to_numpy(), boosting)


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in chunks(byte_lengths(texts)):
            scores[row_slice] = model.probability(_feature_matrix(texts[row_slice]))
        return pa.array(scores)

    return score(_sanitise_text(text))


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Identical texts get the same score."""
    return docs.filter(quality_score(model) >= threshold)


def _sanitise_text(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        features = _feature_matrix(chunk["text"])
        statistics = to_lists(features.ravel(), np.full(*features.shape))
        yield chunk.drop_columns("text").append_column("statistics", statistics)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))
