"""Tests for shared storage directories, job outputs and resumable steps."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tastelab import cli, storage
from tastelab.frames import TooManyRowsError, collect_with_limit
from tastelab.session import run_in_parallel, temporary_settings


def test_outputs_default_to_configured_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {storage.CHECKPOINT_SETTING: str(tmp_path)}):
            first = storage.JobOutputs(spark, "job")
            second = storage.JobOutputs(spark, "job")
    assert first.folder.startswith(f"{tmp_path}/") and first.folder != second.folder


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_session_without_checkpoint_dir(master)[0])


def test_local_mode_falls_back_to_temp_dir():
    session, checkpoint_dirs = make_session_without_checkpoint_dir("local[2]")
    assert [storage.get_shared_root(session)] == checkpoint_dirs and Path(
        checkpoint_dirs[0]
    ).is_dir()


def test_outputs_are_never_overwritten(spark, tmp_path):
    outputs = storage.JobOutputs(spark, "job", tmp_path)
    original_df = outputs.write("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        outputs.write("numbers", spark.range(5))
    assert original_df.count() == 3


def test_run_once_reruns_interrupted_step_and_skips_completed_step(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        storage.run_once(spark, str(tmp_path), write_then_fail)
    assert storage.find_finished_attempt(spark, str(tmp_path)) is None

    completed_path = storage.run_once(
        spark, str(tmp_path), spark.range(4).write.parquet
    )
    assert storage.run_once(spark, str(tmp_path), write_then_fail) == completed_path
    assert spark.read.parquet(completed_path).count() == 4


def is_on_disk(table):
    return all(storage.exists(table.sparkSession, file) for file in table.inputFiles())


def test_cleanup_scope_deletes_only_its_own_materialized_tables(spark):
    def materialize_table():
        return storage.materialize(spark.range(3))

    retained_dfs = [materialize_table()]
    with pytest.raises(InterruptedError), storage.releasing_stored_tables(spark):
        scoped_dfs = [materialize_table(), *run_in_parallel(spark, materialize_table)]
        with storage.releasing_stored_tables(spark):
            inner_df = materialize_table()
        assert not is_on_disk(inner_df) and all(map(is_on_disk, scoped_dfs))
        retained_dfs.append(
            storage.JobOutputs(spark, "job").write("numbers", scoped_dfs[0])
        )
        with ThreadPoolExecutor(1) as other_job_pool:
            retained_dfs.append(other_job_pool.submit(materialize_table).result())
        raise InterruptedError
    assert not any(map(is_on_disk, scoped_dfs))
    assert [table.count() for table in retained_dfs] == [3, 3, 3]


def test_cli_saves_result_and_deletes_intermediate_tables(spark, tmp_path):
    materialized_dfs = []

    def materialize_numbers(spark):
        """Materialize a three-row DataFrame."""
        materialized_dfs.append(storage.materialize(spark.range(3)))
        return materialized_dfs[0]

    cli.main(
        ["numbers", "--save", str(tmp_path / "result")],
        {"numbers": materialize_numbers},
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3 and not is_on_disk(
        materialized_dfs[0]
    )


def test_encoded_folder_names_are_safe_and_distinct():
    names = ["mfcc", "MFCC", "", ".", "..", "_x", "a/b", "a*b", "a=b", "ä", "x" * 500]
    folders = [storage.encode_folder_name(name) for name in names]
    assert folders[0] == "mfcc" and len({folder.lower() for folder in folders}) == len(
        names
    )
    for folder in folders:
        assert (
            folder[0].isalnum() and len(folder) < 128 and not set(folder) & set("/*=. ")
        )


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyRowsError, match="at most 2 numbers"):
        collect_with_limit(spark.range(3), 2, "numbers")


def test_run_in_parallel_preserves_result_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)
