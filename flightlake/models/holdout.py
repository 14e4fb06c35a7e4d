"""Time-based train/test split for evaluating models on an unseen day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.times import DAY, period_number


def hold_out_last_day(states: DataFrame) -> DataFrame:
    """Add ``held_out``, which is true on the latest UTC date of ``snapshot_time``."""
    day = period_number("snapshot_time", DAY)
    (last_day,) = states.agg(F.max(day)).first()
    return states.withColumn("held_out", day.eqNullSafe(last_day))
