"""Tests for insert-only merges and upserts into stored tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error
from pyspark.sql.types import StructType

from flightlake.errors import AmbiguousMergeError
from flightlake.operators.merge import (
    merge_insert_new,
    merge_upsert,
    null_safe_match_predicate,
)
from flightlake.sources import tables
from flightlake.sources.tables import Table
from tests.comparison import assert_rows_equal, get_data_file_mtimes
from tests.made_up import create_df

SCHEMA = "id int, text string, part string"
TARGET_ROWS = [
    (1, "a", "p"),
    (2, "b", "p"),
    (2, "c", "p"),
    (None, "d", "p"),
    (9, "e", "q"),
]
MERGE_CONDITION = "source.id = target.id"


def create_merge_df(spark, *rows):
    return create_df(spark, SCHEMA, rows)


@pytest.fixture
def target(any_spark, tmp_path) -> Table:
    table = Table(
        any_spark, str(tmp_path / "target"), StructType.fromDDL(SCHEMA), ("part",)
    )
    table.append(create_merge_df(any_spark, *TARGET_ROWS))
    return table


def test_insert_adds_all_unmatched_rows_idempotently(target):
    new_rows = [(3, "y", "r"), (3, "y", "r"), (3, "z", "p")]
    source_df = create_merge_df(
        target.spark, (2, "x", "p"), (None, "x", "p"), *new_rows
    )
    for _ in range(2):
        merge_insert_new(source_df, target, null_safe_match_predicate("id"))
        assert_rows_equal(target.read(), TARGET_ROWS + new_rows)


def test_insert_handles_skew_in_existing_new_and_null_keys(target):
    new_rows = [(3, "y", "p")] * 300 + [(None, "z", "p")] * 300
    merge_insert_new(
        create_merge_df(target.spark, *[(2, "x", "p")] * 300, *new_rows),
        target,
        MERGE_CONDITION,
    )
    assert_rows_equal(target.read(), TARGET_ROWS + new_rows)


@pytest.mark.parametrize("merge", [merge_insert_new, merge_upsert])
def test_merge_rejects_predicate_without_equi_join_key(target, merge):
    mtimes_before = get_data_file_mtimes(target.path)
    for predicate in (
        "source.id < target.id",
        f"{MERGE_CONDITION} OR source.text = target.text",
    ):
        with pytest.raises(ValueError, match="must equate"):
            merge(create_merge_df(target.spark, (3, "y", "p")), target, predicate)
    assert get_data_file_mtimes(target.path) == mtimes_before


def test_upsert_replaces_each_matched_row_even_with_nulls(target):
    source_df = create_merge_df(
        target.spark, (2, None, "p"), (9, "moved", "p"), (None, "x", "p"), (3, "y", "r")
    )
    merge_upsert(source_df, target, MERGE_CONDITION)
    unchanged_rows = [TARGET_ROWS[0], TARGET_ROWS[3]]
    updated_rows = [(2, None, "p"), (2, None, "p"), (9, "moved", "p")]
    assert_rows_equal(
        target.read(), [*unchanged_rows, *updated_rows, (None, "x", "p"), (3, "y", "r")]
    )


def test_same_partition_upsert_does_not_rewrite_other_partitions(target):
    mtimes_before = get_data_file_mtimes(f"{target.path}/part=q")
    source_df = create_merge_df(target.spark, (None, "x", "p"), (3, "y", "r"))
    for _ in range(2):
        merge_upsert(
            source_df,
            target,
            null_safe_match_predicate("id", "part"),
            same_partition=True,
        )
        assert_rows_equal(
            target.read(),
            [*TARGET_ROWS[:3], (None, "x", "p"), TARGET_ROWS[4], (3, "y", "r")],
        )
    assert get_data_file_mtimes(f"{target.path}/part=q") == mtimes_before


def test_upsert_rejects_multiple_source_rows_matching_one_target_row(target):
    mtimes_before = get_data_file_mtimes(target.path)
    source_df = create_merge_df(
        target.spark, (1, "x", "p"), (1, "x", "p"), (3, "y", "p")
    )
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(source_df, target, MERGE_CONDITION)
    assert get_data_file_mtimes(target.path) == mtimes_before


def test_quarantined_source_row_updates_no_target_rows(target, tmp_path):
    """Source ids 0 and 1 both match target id 1, so source id 1 must not update target id 2 either."""
    quarantine_table = Table(target.spark, str(tmp_path / "side"))
    ambiguous_rows = [(0, "x", "p"), (1, "y", "p")]
    range_predicate = (
        "source.part = target.part AND target.id BETWEEN source.id AND source.id + 1"
    )
    for _ in range(2):
        merge_upsert(
            create_merge_df(target.spark, *ambiguous_rows, (8, "z", "q")),
            target,
            range_predicate,
            ambiguous=quarantine_table,
        )
        assert_rows_equal(target.read(), [*TARGET_ROWS[:4], (8, "z", "q")])
        assert_rows_equal(quarantine_table.read(), ambiguous_rows)


def test_failed_upsert_leaves_target_intact(target):
    source_df = (
        target.read()
        .filter("id = 1")
        .withColumn("text", raise_error("made-up failure"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        merge_upsert(source_df, target, MERGE_CONDITION)
    assert_rows_equal(target.read(), TARGET_ROWS)


def test_task_failure_in_final_write_leaves_target_intact(target, monkeypatch):
    def write_with_failing_task(df, *args, original_write=tables._write, **kwargs):
        failing_expr = expr("if(id = 9, raise_error('made-up failure'), text)")
        original_write(df.withColumn("text", failing_expr), *args, **kwargs)

    monkeypatch.setattr(tables, "_write", write_with_failing_task)
    mtimes_before = get_data_file_mtimes(str(Path(target.path).parent))
    with pytest.raises(Exception, match="made-up failure"):
        merge_upsert(
            create_merge_df(target.spark, (1, "x", "p")), target, MERGE_CONDITION
        )
    assert_rows_equal(target.read(), TARGET_ROWS)
    assert get_data_file_mtimes(str(Path(target.path).parent)) == mtimes_before


@pytest.mark.parametrize("merge", [merge_insert_new, merge_upsert])
def test_merge_creates_missing_target(spark, tmp_path, merge):
    table = Table(spark, str(tmp_path / "new"), partition_by=("part",))
    merge(create_merge_df(spark, *TARGET_ROWS), table, MERGE_CONDITION)
    assert table.partitions() == ["p", "q"]
    assert_rows_equal(table.read(), TARGET_ROWS)


@pytest.mark.parametrize("merge", [merge_insert_new, merge_upsert])
def test_merge_does_not_treat_unreadable_target_as_missing(
    spark, tmp_path: Path, merge
):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("not Parquet")
    mtimes_before = get_data_file_mtimes(str(tmp_path))
    with pytest.raises(Exception, match="(?i)parquet"):
        merge(
            create_merge_df(spark, *TARGET_ROWS),
            Table(spark, str(tmp_path)),
            MERGE_CONDITION,
        )
    assert get_data_file_mtimes(str(tmp_path)) == mtimes_before
