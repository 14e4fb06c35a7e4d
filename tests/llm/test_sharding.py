"""Test that shards are balanced, have contiguous slots and preserve the source distribution."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from flightlake.llm import queries
from flightlake.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, load_sample_texts
from tests.made_up import create_df

SOURCE_ROW_COUNTS = {"hot": 1_003, "web": 500, None: 240, "": 50, "rare": 7}


@pytest.fixture
def docs(large_spark):
    return create_df(
        large_spark,
        "doc_id long, source string",
        enumerate(Counter(SOURCE_ROW_COUNTS).elements()),
    )


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert {
        len(slots_by_shard[shard]) - len(assignments) // num_shards
        for shard in range(num_shards)
    } <= {0, 1}


def test_each_shard_and_its_prefix_preserve_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    assert_shards_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 7)
    for shard in range(7):
        for prefix_length in (40, len(rows)):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            fraction = source_counts.total() / len(rows)
            assert all(
                abs(source_counts[source] - fraction * size) < 3
                for source, size in SOURCE_ROW_COUNTS.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(spark, docs):
    assignments = collect_sorted_rows(assign_shards(docs, 4, seed=1))
    repartitioned_df = spark.createDataFrame(docs.toArrow()).repartition(5)
    assert (
        collect_sorted_rows(assign_shards(repartitioned_df, 4, seed=1)) == assignments
    )
    assert (
        len(
            set(collect_sorted_rows(assign_shards(repartitioned_df, 4, seed=2)))
            & set(assignments)
        )
        < 50
    )


def test_preserves_edge_case_columns_with_more_shards_than_rows(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "slot", lit("replaced")
    )
    sharded = assign_shards(docs_df, 20, stratum="a.b").toArrow()
    assert_rows_equal(sharded.drop_columns(["shard", "slot"]), docs_df.drop("slot"))
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(sharded.select(["shard", "slot"])), 20
    )
    assert_rows_equal(assign_shards(create_documents_df(spark), 3, stratum="group"), [])


def test_shard_files_are_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=500)
    (file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(500, 900))


def test_query_returns_metadata_and_shard_for_every_document(spark, sample_dir):
    result = queries.mixed_shards(spark, sample_dir).toArrow()
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(result.select(["shard", "slot"])), queries.SHARDS
    )
    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(sample_dir).items()
    }
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_rows_equal(result.drop_columns(["shard", "slot"]), expected)
