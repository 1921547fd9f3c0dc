"""Tests for the resumable end-to-end jobs and the CLI."""

import inspect
import re
from pathlib import Path

import pytest

from tastelab import cli
from tastelab.frames import create_local_dataframe
from tastelab.plans import listening_sql, study, study_sql
from tastelab.plans.inputs import read_labelled
from tastelab.session import temporary_settings
from tastelab.sources.tables import InputError
from tests import made_up
from tests.comparing import assert_matches_sql, collect_sorted_rows


def list_attempts(output_dir):
    return {path.relative_to(output_dir) for path in output_dir.glob("*/attempt-*")}


def test_prepare_study_tables_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_table = study.write_table

    def interrupt_genre_table_write(df, path):
        if "genre_table" in path:
            write_table(df.limit(5), path)
            raise InterruptedError
        write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_table", interrupt_genre_table_write)
        study.prepare_study_tables(spark, awkward_dir, tmp_path)
    with pytest.raises(FileNotFoundError):
        study.read_study_table(spark, tmp_path, "genre_table")

    prior_attempts = list_attempts(tmp_path)
    for _ in range(2):
        counts_df = study.prepare_study_tables(spark, awkward_dir, tmp_path)
        assert_matches_sql(counts_df, awkward_dir, study_sql.PREPARE_STUDY_TABLES)
        resumed_steps = sorted(
            path.parts[0] for path in list_attempts(tmp_path) - prior_attempts
        )
        assert resumed_steps == ["genre_table", "labelled_tracks"]
    labelled_df = study.read_study_table(spark, tmp_path, "labelled_tracks")
    assert collect_sorted_rows(labelled_df) == collect_sorted_rows(
        read_labelled(spark, awkward_dir)
    )


def test_input_schemas_are_validated_before_any_write(spark, tiny_dir, tmp_path):
    data_dir = tmp_path / "in"
    invalid_df = create_local_dataframe(spark, [], "track_id string, mood string")
    invalid_df.write.parquet(str(data_dir / "track_styles.parquet"))
    for table in set(study.SCHEMAS) - {"track_styles"}:
        (data_dir / f"{table}.parquet").symlink_to(f"{tiny_dir}/{table}.parquet")
    with pytest.raises(InputError, match="style string"):
        study.prepare_study_tables(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_full_study_reports_every_section_and_is_idempotent(
    spark, tiny_dir, small_dir, tmp_path
):
    report = collect_sorted_rows(study.full_study_run(spark, tiny_dir, tmp_path))
    metrics = {row[:3]: row[3] for row in report}
    assert len(metrics) == len(report)
    n_clean = metrics["cleaning", "clean_triplets", "n_rows"]
    assert metrics["inventory", "triplets", "n_rows"] > n_clean
    assert metrics["feature_loading", "moments", "n_records"] > 0
    assert -1 <= metrics["statistics", "sd1 ~ sd2", "r"] <= 1
    assert metrics["binary_classifiers", "majority", "auroc"] == 0.5
    for model in ("logistic", "forest", "tree"):
        assert metrics["binary_classifiers", model, "accuracy"] > 0.5
    assert metrics["genre_classifier", "one_vs_rest", "accuracy"] > 0.3
    baseline_rmse = metrics["recommender", "train", "baseline_rmse"]
    assert metrics["recommender", "train", "rmse"] < baseline_rmse

    prior_attempts = list_attempts(tmp_path)
    assert (
        collect_sorted_rows(study.full_study_run(spark, tiny_dir, tmp_path)) == report
    )
    assert (
        collect_sorted_rows(study.read_study_table(spark, tmp_path, "report")) == report
    )
    assert list_attempts(tmp_path) == prior_attempts
    with pytest.raises(ValueError, match="holds a run on"):
        study.full_study_run(spark, small_dir, tmp_path)


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_study_tables_use_zstd_unless_codec_is_configured(spark, tmp_path, chosen):
    config_key = "spark.sql.parquet.compression.codec"
    data_dir = made_up.write_tables(tmp_path / "in", triplets=[("u", "s", "9")])
    with temporary_settings(spark, {config_key: chosen} if chosen else {}):
        study.prepare_study_tables(spark, data_dir, tmp_path / "out")
        assert spark.conf.get(config_key, None) == chosen
    files = (tmp_path / "out").rglob("*.parquet")
    assert {file.suffixes[-2] for file in files} == {f".{chosen or 'zstd'}"}


BATCH_JOBS = {
    name: job
    for name, job in cli.discover_jobs().items()
    if "arrivals" not in inspect.signature(job).parameters
    and "inventory" not in job.__module__
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_handle_empty_tables(spark, empty_dir, tmp_path, name):
    options = (
        {"model_dir": str(tmp_path)}
        if name in ("save_classifiers", "score_delivery")
        else {}
    )
    if name == "score_delivery":
        BATCH_JOBS["save_classifiers"](spark, empty_dir, **options)
    BATCH_JOBS[name](spark, empty_dir, **options).collect()


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "top_songs_by_plays",
            "--data-dir",
            tiny_dir,
            "--n",
            "3",
            "--save",
            output_path,
        ]
    )
    expected_sql = f"FROM ({listening_sql.TOP_SONGS_BY_PLAYS}) WHERE rank_no <= 3"
    assert_matches_sql(spark.read.parquet(output_path), tiny_dir, expected_sql)
    assert "total_plays" in capsys.readouterr().out


def test_cli_accepts_lists_and_rejects_invalid_choices():
    parser = cli.build_parser(cli.discover_jobs())
    args = parser.parse_args(
        ["play_threshold_funnel", "--data-dir=x", "--thresholds", "1", "9"]
    )
    assert args.thresholds == [1, 9]
    with pytest.raises(SystemExit):
        parser.parse_args(
            ["assemble_feature_vectors", "--data-dir=x", "--on-null", "guess"]
        )


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_cli_prints_help_for_every_job(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out
