from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyloft import storage
from tallyloft.session import defaults
from tests.support import assert_rows


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.work_folder(session, "rows").startswith("hdfs:///shared/")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(make_fake_cluster_session({}))


def test_discard_only_deletes_folders_owned_by_current_process(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    owned_folder = storage.new_folder(str(tmp_path), "own")
    storage.make_folder(spark, owned_folder)
    assert not storage.discard(spark, str(tmp_path))
    assert not storage.discard(spark, str(tmp_path / "precious"))
    assert storage.discard(spark, owned_folder)
    assert storage.entries(spark, str(tmp_path)) == ["precious"]


def test_discard_work_folders_preserves_tables_and_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_root", lambda session: str(tmp_path))
    version_folder = storage.new_folder(str(tmp_path / "table"), "v")
    for folder in (
        storage.work_folder(spark, "rows"),
        version_folder,
        f"{tmp_path}/tallyloft/theirs",
    ):
        storage.make_folder(spark, folder)
    storage.discard_work_folders(spark)
    assert storage.entries(spark, f"{tmp_path}/tallyloft") == ["theirs"]
    assert len(storage.entries(spark, f"{tmp_path}/table")) == 1


def test_materialized_files_are_deleted_on_context_exit(spark, frame):
    with storage.materialized(frame("id INT", [(1,)]), "rows") as df:
        assert_rows(df, [(1,)])
        folder = df.inputFiles()[0].rpartition("/")[0]
    assert storage.entries(spark, folder) == []


def test_local_copy_is_deleted_on_error_and_original_is_preserved(spark, tmp_path):
    original = tmp_path / "original"
    original.write_text("kept")
    with pytest.raises(KeyError), storage.local_copy(
        spark, str(original), str(tmp_path)
    ) as copy:
        assert Path(copy).read_text() == "kept"
        raise KeyError
    assert list(tmp_path.iterdir()) == [original]


def test_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with defaults(spark, {unset_key: "5", configured_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("5", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )
