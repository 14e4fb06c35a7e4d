"""Tests that large writes avoid unnecessary shuffles, sorts and I/O."""

import csv
import gzip

import pyarrow.parquet as pq
import pytest

from flightlake import schemas
from flightlake.operators import merge
from flightlake.plans import loads, maintenance, runs
from flightlake.plans.lake import Lake
from flightlake.sources import tables
from tests import made_up
from tests.comparison import assert_rows_equal


@pytest.fixture
def tight_spark(spark):
    """Return a session with a broadcast limit low enough that a few dozen rows exceed it."""
    session = spark.newSession()
    session.conf.set("spark.flightlake.broadcastLimitBytes", "4000")
    return session


def test_upsert_shuffles_few_unmatched_target_rows(tight_spark, tmp_path, monkeypatch):
    schema = "id int, text string, part string"
    shuffled_counts = []
    original_join = merge.salted_join
    ids = [*range(2000), None, 40]
    updated_ids = [None, *range(0, 2000, 40)]
    target = tables.Table(tight_spark, str(tmp_path / "target"), partition_by=("part",))
    target.append(
        made_up.create_df(tight_spark, schema, [(n, "old", "p") for n in ids])
    )
    source_df = made_up.create_df(
        tight_spark, schema, [(n, "new", "p") for n in [*updated_ids, -1]]
    )

    def counting_join(facts_df, *args):
        shuffled_counts.append(facts_df.count())
        return original_join(facts_df, *args)

    monkeypatch.setattr(merge, "salted_join", counting_join)
    merge.merge_upsert(
        source_df, target, merge.null_safe_match_predicate("id"), same_partition=True
    )
    expected = [(n, "new" if n in updated_ids else "old", "p") for n in ids]
    assert_rows_equal(target.read(), [*expected, (-1, "new", "p")])
    assert 52 <= sum(shuffled_counts) < 200


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the last DataFrame written to each path."""
    plans_by_path, original_write = {}, tables._write

    def capture_plan_and_write(df, path, *args, **kwargs):
        plans_by_path[path] = df._jdf.queryExecution().executedPlan().toString()
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(tables, "_write", capture_plan_and_write)
    return plans_by_path


def create_large_registry_df(spark):
    return made_up.registry(
        spark, *[{"icao24": f"a{n}", "model": f"M{n}"} for n in range(100)]
    )


def create_lake_with_gold(spark, root_dir) -> Lake:
    lake = Lake.at(spark, str(root_dir))
    loads.load_silver_registry(lake, create_large_registry_df(spark))
    loads.load_silver_states(
        lake, made_up.create_bronze_df(spark, map(made_up.state, ["a1", "b", None]))
    )
    loads.rebuild_gold(lake)
    gold_df = lake.gold_states.read().select("icao24", "model")
    assert_rows_equal(gold_df, [("a1", "M1"), ("b", None), (None, None)])
    return lake


def test_unmatched_registry_rows_do_not_cause_gold_shuffle(
    tight_spark, tmp_path, written
):
    lake = create_lake_with_gold(tight_spark, tmp_path)
    assert "Exchange hashpartitioning" not in written[lake.gold_states.path]


def test_corrected_partitions_are_written_to_silver_without_shuffle(
    spark, lake, written
):
    loads.load_bronze_history(
        lake, made_up.create_bronze_df(spark, [made_up.state("a", velocity=1.0)])
    )
    loads.refine_pending(lake)
    maintenance.apply_corrections(
        lake, made_up.create_bronze_df(spark, [made_up.state("a", velocity=2.0)])
    )
    loads.refine_pending(lake)
    assert_rows_equal(lake.read_hours().select("icao24", "velocity"), [("a", 2.0)])
    assert "Exchange" not in written[lake.silver_states.path]


def test_gold_with_short_date_range_is_not_rebalanced_after_join(
    large_spark, tmp_path, written
):
    plan = written[create_lake_with_gold(large_spark, tmp_path).gold_states.path]
    assert "SortMergeJoin" in plan and "REBALANCE" not in plan


def test_rows_are_not_sorted_before_partitioned_write(spark):
    spark.sql(
        "CREATE TABLE by_hour (id long, hour long) USING parquet PARTITIONED BY (hour)"
    )
    with tables._table_settings(spark):
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO by_hour SELECT id, id % 3 FROM range(9)"
        ).first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_task_writes_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr("id", "int(id % 40) AS part")
    tables.write_append(df, str(tmp_path / "table"), ["part"])
    stored_df = tables.read_table(spark, str(tmp_path / "table"))
    assert_rows_equal(stored_df, [(n, n % 40) for n in range(200)])
    assert len(stored_df.inputFiles()) == 40


def test_bulk_run_with_large_registry_does_not_shuffle_history(
    tight_spark, tmp_path, written
):
    lake = Lake.at(tight_spark, str(tmp_path))
    responses_df = made_up.create_df(
        tight_spark, schemas.RESPONSES, [made_up.make_response(1, 0, "a1", "b")]
    )
    runs.run_compact(lake, responses_df, create_large_registry_df(tight_spark))
    assert_rows_equal(
        lake.read_export("csv").select("icao24", "model"), [("a1", "M1"), ("b", None)]
    )
    for path in (
        lake.silver_states.path,
        lake.gold_states.path,
        lake.export_path("parquet"),
    ):
        assert "Exchange hashpartitioning" not in written[path]


def test_bulk_run_compresses_csv_and_parquet_outputs(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    addresses = [f"a{n}" for n in range(100)]
    responses_df = made_up.create_df(
        spark, schemas.RESPONSES, [made_up.make_response(1, 0, *addresses)]
    )
    runs.run_compact(lake, responses_df, create_large_registry_df(spark))

    compressed_parts = [
        path.read_bytes() for path in tmp_path.glob("gold/exports/csv/part-*")
    ]
    decompressed_parts = [
        gzip.decompress(content).decode() for content in compressed_parts
    ]
    rows = [
        row for text in decompressed_parts for row in csv.DictReader(text.splitlines())
    ]
    expected = [(f"a{n}", f"M{n}") for n in range(100)]
    assert sorted((row["icao24"], row["model"]) for row in rows) == sorted(expected)
    assert sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts)) / 2
    parquet_metadata = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in parquet_metadata
        if metadata.num_rows
    } == {"ZSTD"}
