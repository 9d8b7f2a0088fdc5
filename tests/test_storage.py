"""Tests for atomic snapshot commits and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sitemart.concurrency import for_each
from sitemart.frames import create_literal_df
from sitemart.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    create_scratch_dir,
    temporary_stages,
)
from sitemart.storage.snapshots import SnapshotStore
from tests.comparison import to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(
        spark, str(tmp_path / "it's a store"), {"a": "n int", "b": "n int"}
    )


@pytest.fixture
def numbers(spark):
    return lambda *values: create_literal_df(spark, zip(values), "n int")


def test_draft_is_visible_only_after_commit(store, numbers):
    uncommitted_draft = store.draft()
    uncommitted_draft.replace("b", numbers(9))
    draft = store.draft()
    draft.append("a", numbers(1), ["n"])
    assert store.latest().read("a").isEmpty()
    first_snapshot = draft.commit(note="first")

    draft = store.draft()
    draft.append("a", numbers(2), ["n"])
    assert to_sorted_tuples(draft.read("a")) == [(1,), (2,)]
    draft.commit()
    assert to_sorted_tuples(first_snapshot.read("a")) == [(1,)]
    assert store.latest().properties == {"note": "first", "partitions": 8}
    assert store.latest().read("b").isEmpty()
    assert store.unreferenced_folders() == uncommitted_draft.paths("b")


def test_conflicting_commit_is_rejected(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_draft.commit(writer=2)
    assert store.latest().properties == {"writer": 1}


def test_latest_version_is_found_after_any_number_of_commits(store):
    for version in range(10):
        assert store.latest().version == version
        store.draft().commit()


def test_materialize_writes_to_shared_checkpoint_dir(spark, numbers):
    files = materialize(numbers(1)).inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file for file in files
    )


def test_temporary_stages_deletes_only_its_own_intermediate_files(spark, numbers):
    existing_df = materialize(numbers(1))
    with temporary_stages() as retain:
        (intermediate_df,) = for_each(spark, [existing_df], materialize).values()
        result_df = retain(intermediate_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (existing_df, intermediate_df, result_df)
    ]
    assert [file.exists() for file in files] == [True, False, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "stage")
