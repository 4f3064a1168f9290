"""Test versioned table storage and the shared workspace folder."""

from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tillbook.errors import StoreError
from tillbook.session import create_literal_df
from tillbook.storage import retention, versions, workspace
from tillbook.storage.versions import Change, Version


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "id long, text string")


@pytest.fixture
def root(spark, pairs, tmp_path):
    """Create a store with one table partitioned by ID parity, at a path that needs glob escaping."""
    store_path = str(tmp_path / "a [set] of {tables}")
    with Change(spark, store_path) as change:
        change.create(
            "notes",
            pairs((1, "one"), (2, "two"), (3, "three")),
            partitioning="pmod(id, 2)",
        )
    return store_path


def test_upsert_rewrites_only_affected_partitions(spark, pairs, root):
    before = Version(spark, root)
    with Change(spark, root) as change:
        change.upsert("notes", pairs((1, "uno"), (5, None)), ["id"])
        assert Version(spark, root).number == before.number
    after = Version(spark, root)
    assert_same_rows(
        after.read("notes"), [(1, "uno"), (2, "two"), (3, "three"), (5, None)]
    )
    assert after.folders("notes", ["0"]) == before.folders("notes", ["0"])
    assert_same_rows(before.read("notes", ["1"]), [(1, "one"), (3, "three")])
    assert retention.find_unreferenced_folders(spark, root) == before.folders(
        "notes", ["1"]
    )


def test_append_returns_only_appended_rows(spark, pairs, root):
    with Change(spark, root) as change:
        assert_same_rows(change.append("notes", pairs((2, "two"))), [(2, "two")])
        assert change.append("notes", pairs()).isEmpty()
    assert change.read("notes").count() == 4


def test_append_compacts_partition_at_folder_limit(spark, pairs, root, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 3)
    (base_folder,) = Version(spark, root).folders("notes", ["0"])
    with Change(spark, root) as change:
        for row_id, folder_count in ((4, 2), (6, 3), (8, 3), (10, 3)):
            assert_same_rows(
                change.append("notes", pairs((row_id, None))), [(row_id, None)]
            )
            folders = change.folders("notes", ["0"])
            assert (folders[0], len(folders)) == (base_folder, folder_count)
    assert_same_rows(
        change.read("notes").select("id"), [(1,), (2,), (3,), (4,), (6,), (8,), (10,)]
    )


def test_noop_change_does_not_create_version(spark, pairs, root):
    with Change(spark, root) as change:
        change.upsert("notes", pairs(), ["id"])
    assert Version(spark, root).number == 1


def test_concurrent_write_rejects_second_commit(spark, pairs, root):
    with pytest.raises(StoreError, match="Another writer"), Change(
        spark, root
    ) as slow_writer:
        slow_writer.create("notes", pairs((8, "slow")))
        with Change(spark, root) as fast_writer:
            fast_writer.create("notes", pairs((9, "quick")))
    assert_same_rows(Version(spark, root).read("notes"), [(9, "quick")])


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(StoreError, match="no table 'notes'"):
        Version(spark, str(tmp_path)).read("notes")


def test_missing_version_raises(spark, root):
    with pytest.raises(StoreError, match="no version 7"):
        Version(spark, root, 7)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder_path(
        spark, "test"
    )


def test_cluster_without_checkpoint_dir_raises():
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))
