"""Test that every job reading the mismatch report supports custom ID field offsets."""

import pytest

from tastelab.operators.listening import ReportLayout
from tastelab.plans import listening, quality, study
from tastelab.streaming.arrivals import FileStreamSource
from tastelab.streaming.listening import stream_clean_triplets
from tests import made_up
from tests.comparing import assert_rows_equal
from tests.made_up import song, make_track_id

UNPREFIXED_LAYOUT = ReportLayout(song_start=1, track_start=20)
PLAYS = [("ann", song(1), "90"), ("ann", song(2), "20"), ("bob", song(3), "30")]
CORRECTLY_MATCHED_SONGS = [(song(2),), (song(3),)]


@pytest.fixture
def data_dir(tmp_path):
    report = [(f"{song(1)} {make_track_id(1)}",)]
    return made_up.write_tables(tmp_path / "in", triplets=PLAYS, mismatches=report)


@pytest.mark.parametrize("job", [listening.top_clean_songs])
def test_rankings_exclude_mismatched_song(spark, data_dir, job):
    assert_rows_equal(
        job(spark, data_dir, layout=UNPREFIXED_LAYOUT).select("song_id"),
        CORRECTLY_MATCHED_SONGS,
    )


def test_mismatch_report_ids_are_well_formed(spark, data_dir):
    report_df = quality.id_format_report(spark, data_dir, layout=UNPREFIXED_LAYOUT)
    assert_rows_equal(
        report_df.filter("source = 'mismatches'").select("verdict"),
        [("well_formed",)] * 2,
    )


def test_stream_drops_mismatched_song(spark, data_dir, tmp_path):
    (source_dir := tmp_path / "inbox").mkdir()
    (source_dir / "plays.tsv").write_text("\n".join(map("\t".join, PLAYS)))
    cleaned_df = stream_clean_triplets(
        spark, FileStreamSource(str(source_dir)), data_dir, layout=UNPREFIXED_LAYOUT
    )
    assert_rows_equal(cleaned_df.select("song_id"), CORRECTLY_MATCHED_SONGS)


def test_study_cannot_resume_with_different_layout(spark, data_dir, tmp_path):
    study.prepare_study_tables(
        spark, data_dir, tmp_path / "out", layout=UNPREFIXED_LAYOUT
    )
    cleaned_df = study.read_study_table(spark, tmp_path / "out", "clean_triplets")
    assert_rows_equal(cleaned_df.select("song_id"), CORRECTLY_MATCHED_SONGS)
    with pytest.raises(ValueError, match="song_start"):
        study.prepare_study_tables(spark, data_dir, tmp_path / "out")
