"""Tests for table write modes, failed writes, and file layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flightlake.errors import MissingTableError
from flightlake.sources.layout import is_clustered, spread
from flightlake.sources.tables import AtomicSwapTable, Table, read_table
from flightlake.streaming.runner import StreamRunner, read_table_stream
from tests.comparison import assert_rows_equal, get_data_file_mtimes
from tests.made_up import at, create_df

SCHEMA = "n bigint, part string"
ROWS = [(1, "01"), (2, "01"), (3, "a/b: c"), (4, None)]


@pytest.fixture
def partitioned(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), ("part",))
    table.append(create_df(spark, SCHEMA, ROWS))
    return table


def fail_on_last_row(df):
    """Return a DataFrame that raises an error when a task evaluates the last row (n = 4)."""
    return df.withColumn("n", expr("if(n = 4, raise_error('made-up failure'), n)"))


def test_read_raises_for_missing_table_but_not_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ("part",))
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingTableError):
        table.read()
    table.append(create_df(spark, SCHEMA))
    assert_rows_equal(table.read(), [])


def test_append_keeps_duplicates_and_replace_overwrites_all_rows(spark, partitioned):
    partitioned.append(create_df(spark, SCHEMA, ROWS))
    assert_rows_equal(partitioned.read(), ROWS + ROWS)
    partitioned.replace(create_df(spark, SCHEMA, [(5, "02")]))
    assert_rows_equal(partitioned.read(), [(5, "02")])


def test_write_conforms_rows_to_declared_schema(spark, partitioned):
    partitioned.replace(
        create_df(spark, "surplus int, part string, n int", [(0, "01", 5)])
    )
    assert partitioned.read().dtypes == [("n", "bigint"), ("part", "string")]
    assert_rows_equal(partitioned.read(), [(5, "01")])


def test_read_partitions_handles_special_characters_nulls_and_missing_partitions(
    spark, partitioned
):
    incoming_df = create_df(spark, SCHEMA, [(0, "a/b: c"), (0, None), (0, "new")])
    partition_values = partitioned.partitions_of(incoming_df)
    assert_rows_equal(partitioned.read_partitions(partition_values), ROWS[2:])
    assert_rows_equal(partitioned.read_partitions(["new"]), [])


def test_replace_partitions_leaves_other_partitions_unchanged(partitioned):
    other_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(partitioned.path).items()
        if "=01" not in path
    }
    partitioned.replace_partitions(partitioned.read().filter("n = 1"))
    assert_rows_equal(partitioned.read(), [ROWS[0], *ROWS[2:]])
    assert other_mtimes.items() <= get_data_file_mtimes(partitioned.path).items()


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace_partitions, Table.rewrite]
)
def test_failed_write_leaves_table_unchanged(partitioned, write):
    with pytest.raises(Exception, match="made-up failure"):
        write(partitioned, fail_on_last_row(partitioned.read()))
    assert_rows_equal(partitioned.read(), ROWS)


def test_atomic_swap_table_keeps_existing_rows_until_write_succeeds(spark, tmp_path):
    table = AtomicSwapTable.at(spark, str(tmp_path))
    table.replace(create_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(fail_on_last_row(table.read()))
    assert_rows_equal(table.read(), ROWS)

    table.replace(table.read().filter("n > 2").select("n"))
    assert_rows_equal(table.read(), [(3,), (4,)])
    assert_rows_equal(
        read_table(spark, str(tmp_path)), [(3, "current"), (4, "current")]
    )


def test_timestamps_are_written_with_parquet_statistics_in_any_session(spark, tmp_path):
    Table(spark, str(tmp_path)).append(
        create_df(spark, "time timestamp", [(at(0),)]).coalesce(1)
    )
    (file,) = get_data_file_mtimes(str(tmp_path))
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == at(0)


def test_unclustered_input_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(1_000, numPartitions=8).selectExpr(
        "id AS n", "string(id % 5) AS part"
    )
    Table(spark, str(tmp_path), partition_by=("part",)).append(df)
    assert len(get_data_file_mtimes(str(tmp_path))) == 5


@pytest.fixture
def many_files(spark, tmp_path: Path):
    """Return ascending IDs stored in more files than there are cores, with one read task per file."""
    num_files = spark.sparkContext.defaultParallelism + 16
    spark.range(num_files * 100, numPartitions=num_files).write.parquet(
        str(tmp_path / "numbers")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", str(num_files))
    return session.read.parquet(str(tmp_path / "numbers"))


def test_is_clustered_only_for_ordered_input(many_files):
    assert is_clustered(many_files.selectExpr("id DIV 70 AS part"), ["part"])
    assert not is_clustered(many_files.selectExpr("id % 70 AS part"), ["part"])


def test_repartitions_only_with_fewer_splits_than_cores(spark, many_files):
    single_file_df = spark.read.parquet(many_files.inputFiles()[0])
    assert (
        spread(single_file_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(many_files, "id") is many_files


def test_file_with_many_splits_is_not_repartitioned_in_batch_or_streaming(
    spark, tmp_path
):
    spark.range(50_000, numPartitions=1).write.parquet(str(tmp_path / "numbers"))
    session, shuffle_skipped = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    df = session.read.parquet(str(tmp_path / "numbers"))
    assert spread(df, "id") is df

    def process_batch(batch_df, _) -> None:
        shuffle_skipped.append(spread(batch_df, "id") is batch_df)

    stream_df = read_table_stream(session, str(tmp_path / "numbers"), df.schema)
    StreamRunner(str(tmp_path / "checkpoint")).start(
        stream_df, process_batch
    ).awaitTermination()
    assert shuffle_skipped == [True]
