"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from flightlake.schemas import RESPONSES
from flightlake.session import default_settings
from flightlake.sources.snapshots import is_table, texts_as_responses

# Cap the batch size so that a failure while processing a backlog requires retrying only one batch.
MAX_BATCH_BYTES = 64 * 1024**3
# By default, Spark ignores late-arriving files that are over a week older than the newest file.
MAX_FILE_AGE = "36500d"
# State never expires, so use RocksDB to keep it off the executor heap.
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet table as a file stream. ``options`` are passed to Spark's file source."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # Spark can stream from a single file only if its path is a glob pattern.
    glob_pattern = f"{parent_dir or '.'}/{{{name}}}"
    return (
        _create_file_stream_reader(spark, options).schema(schema).parquet(glob_pattern)
    )


def read_response_stream(
    spark: SparkSession, path: str, *, one_per_line: bool = False, **options: str
) -> DataFrame:
    """Stream responses from a table or directory; see ``snapshots.scan_responses``."""
    if is_table(path):
        return read_table_stream(spark, path, RESPONSES, **options)
    reader = _create_file_stream_reader(spark, options)
    text_df = reader.text(path, wholetext=not one_per_line, recursiveFileLookup=True)
    return texts_as_responses(text_df, one_per_line=one_per_line)


def _create_file_stream_reader(
    spark: SparkSession, options: dict[str, str]
) -> DataStreamReader:
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": str(MAX_BATCH_BYTES)}
    )
    return spark.readStream.option("maxFileAge", MAX_FILE_AGE).options(
        **rate_limit | options
    )


@dataclass(frozen=True)
class StreamRunner:
    """Checkpoint, trigger and shuffle settings for starting a streaming query.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes all
    available data and stops. ``partitions`` is the shuffle partition count. It is fixed for the
    life of the checkpoint, so size it for the largest cluster the job may use. It defaults to the
    session's setting, or to the number of cores if that is unset.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its batch id."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        # AQE does not resize streaming shuffle partitions, so the default of 200 rarely fits.
        num_cores = stream.sparkSession.sparkContext.defaultParallelism
        settings = {
            _SHUFFLE_PARTITIONS_KEY: str(num_cores),
            "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
        }
        with default_settings(
            stream.sparkSession, settings
        ), _override_shuffle_partitions(stream, self.partitions):
            return writer.trigger(**trigger).foreachBatch(write_batch).start()


@contextmanager
def _override_shuffle_partitions(
    stream: DataFrame, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A streaming query copies the session config at startup, so the override is only needed then.
    """
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, partitions or original_partitions)
    try:
        yield
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
