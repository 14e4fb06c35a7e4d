"""Tests for storage helpers. Data that must survive executor loss goes in the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from flightlake.sources import storage


def test_shared_dir_uses_session_config():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "hdfs:///work"})
    assert storage.get_shared_dir(cluster_session) == "hdfs:///work"


def test_shared_dir_falls_back_to_context_checkpoint_dir_in_local_mode():
    local_session = Mock(conf={}, **{"sparkContext.master": "local[2]"})
    local_session.sparkContext.getCheckpointDir.return_value = "file:/chosen"
    assert storage.get_shared_dir(local_session) == "file:/chosen"


def test_temp_dirs_and_checkpoints_are_created_under_shared_dir(spark):
    shared_dir = Path(storage.get_shared_dir(spark).removeprefix("file:"))
    assert Path(storage.create_temp_dir(spark).removeprefix("file:")).is_relative_to(
        shared_dir
    )

    checkpoints_before = set(shared_dir.rglob("rdd-*"))
    df = storage.materialize(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - checkpoints_before
    assert df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises(master):
    cluster_session = Mock(conf={}, **{"sparkContext.master": master})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_directory_is_swapped_only_on_success_and_keeps_backup(spark, tmp_path):
    def create_dir_with_file(directory: str | Path, text: str) -> None:
        Path(directory).mkdir()
        Path(directory, "file").write_text(text)

    create_dir_with_file(tmp_path / "table", "old")
    with pytest.raises(OSError), storage.swapped_in(
        spark, str(tmp_path / "table")
    ) as staging_dir:
        create_dir_with_file(staging_dir, "failed")
        raise OSError
    assert [file.read_text() for file in tmp_path.rglob("file")] == ["old"]

    with storage.swapped_in(spark, str(tmp_path / "table")) as staging_dir:
        create_dir_with_file(staging_dir, "new")
    assert (tmp_path / "table" / "file").read_text() == "new"
    assert [file.read_text() for file in tmp_path.glob("table.replaced/*/file")] == [
        "old"
    ]


def test_dataframe_stays_cached_until_outermost_context_exits(spark):
    df = spark.range(3)
    with storage.cached(df):
        with storage.cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached
