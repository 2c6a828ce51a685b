import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from starcast.sources.versioned import VersionedTable
from starcast.workspace import IterationCheckpoint, scratch_scope, shared_folder, store
from tests.support import collect_sorted_rows, table


def get_storage_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def entries(spark, **values):
    return table(spark, list(values.items()), "key string, value int")


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = store(spark.range(3), "outside")
    with scratch_scope(spark):
        inner_dir = get_storage_dir(store(outer_df, "inside"))
        assert inner_dir.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("loop")
    first_df = checkpoint.advance(spark.range(3))
    first_dir = get_storage_dir(first_df)
    assert collect_sorted_rows(
        checkpoint.advance(first_df.selectExpr("id + 1 AS id"))
    ) == [(1,), (2,), (3,)]
    assert not first_dir.exists()


@pytest.mark.parametrize("n_base_rows", [1, 20_000], ids=["into-base", "among-changes"])
def test_upserts_keep_latest_row_after_compaction(spark, tmp_path, n_base_rows):
    versioned_table = VersionedTable(spark, str(tmp_path), keys=["key"], max_changes=2)
    expected = {f"k{i}": -i for i in range(n_base_rows)}
    first_commit = versioned_table.replace(entries(spark, **expected))
    for step in range(4):
        updates = {"k0": step, f"new{step}": step}
        last_commit = versioned_table.upsert(entries(spark, **updates))
        expected |= updates
    assert dict(collect_sorted_rows(versioned_table.read())) == expected
    assert versioned_table.read().count() == len(expected)
    assert len(last_commit.changes) <= 2
    assert (last_commit.base == first_commit.base) == (n_base_rows > 1)
    assert versioned_table.read(first_commit).count() == n_base_rows


def test_upsert_without_keys_appends_rows_and_merges_commit_metadata(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.upsert(entries(spark, a=1), origin="test", batch_id=0)
    versioned_table.upsert(entries(spark, a=1), batch_id=1)
    assert collect_sorted_rows(versioned_table.read()) == [("a", 1), ("a", 1)]
    assert versioned_table.latest().notes == {"origin": "test", "batch_id": 1}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), keys=["key"])
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(entries(spark, a=1))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "int(if(id < 99, id, raise_error('stopped'))) AS value"
    )
    for write in (versioned_table.upsert, versioned_table.replace):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
    assert collect_sorted_rows(versioned_table.read()) == [("a", 1)]
    versioned_table.replace(entries(spark, b=2))
    assert collect_sorted_rows(versioned_table.read()) == [("b", 2)]


def test_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "earlier")).replace(entries(spark, a=0))
    shutil.copytree(tmp_path / "earlier", tmp_path / "table")
    versioned_table = VersionedTable(spark, str(tmp_path / "table"), keys=["key"])
    commits = [
        versioned_table.latest(),
        *(versioned_table.replace(entries(spark, a=value)) for value in (1, 2, 3)),
    ]
    versioned_table.upsert(entries(spark, b=4))
    for keep_versions, expected in (
        (3, [True, False, True, True]),
        (1, [True, False, False, True]),
    ):
        versioned_table.remove_superseded(keep_versions)
        assert [
            (tmp_path / "table" / commit.base).exists() for commit in commits
        ] == expected
    assert collect_sorted_rows(versioned_table.read()) == [("a", 3), ("b", 4)]
