"""Tests for job output tables, reports and options."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tastelab.frames import create_local_dataframe
from tastelab.operators.encoding import apply_label_index, fit_label_index
from tastelab.plans import cleaning, feature_sets, genres, listening, moments, ratings
from tastelab.sources.catalogue import CatalogueError
from tests import made_up
from tests.comparing import assert_rows_equal, read_report, collect_sorted_rows


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_cleaning_reports_row_counts_and_malformed_lines(
    spark, awkward_dir, tmp_path, written
):
    cleaned_df = cleaning.clean_listening_data(spark, awkward_dir, tmp_path)
    profile_df = listening.listening_profile(spark, awkward_dir).select(
        "n_rows", "n_users", "n_songs"
    )
    assert read_report(tmp_path) == {
        "before": profile_df.first().asDict(),
        "after": {"n_rows": cleaned_df.count()},
        "n_lines_without_song": 2,
    }
    assert collect_sorted_rows(written("clean_triplets")) == collect_sorted_rows(
        cleaned_df
    )
    assert collect_sorted_rows(written("lines_without_song")) == [("",), ("ERROR:",)]


def test_every_triplet_is_either_typed_or_rejected(spark, tmp_path, written):
    rows = [("u", "s", " 7 "), ("u", "s", "5.5"), (None, None, " ")]
    data_dir = made_up.write_tables(tmp_path / "in", triplets=rows)
    cleaning.validate_triplets(spark, data_dir, tmp_path)
    assert_rows_equal(written("typed_triplets"), [(*rows[0], 7)])
    rejected_rows = [(*rows[1], "bad_count"), (*rows[2], "missing_count")]
    assert_rows_equal(written("rejected_triplets"), rejected_rows)


def test_lookup_tables_match_indexed_ratings(spark, awkward_dir, tmp_path, written):
    indexed_df = ratings.indexed_ratings(spark, awkward_dir, tmp_path)
    for key, index in (("user_id", "user_index"), ("song_id", "song_index")):
        assert collect_sorted_rows(written(index)) == collect_sorted_rows(
            indexed_df.select(key, index).distinct()
        )


def test_labelled_tracks_report_matches_class_counts(spark, awkward_dir, tmp_path):
    genres.build_labelled_tracks(spark, awkward_dir, tmp_path)
    counts_df = genres.class_imbalance(spark, awkward_dir).select(
        "n_rows", "n_positive"
    )
    assert read_report(tmp_path) == counts_df.first().asDict()


def test_typed_feature_sets_use_catalogue_schema_or_are_rejected(
    spark, awkward_dir, tmp_path, written
):
    typed_df = feature_sets.load_feature_sets_typed(spark, awkward_dir, tmp_path)
    tables = read_report(tmp_path)["tables"]
    assert set(tables) == {"moments", "Bands/ä *", "ids_only", "undelivered"}
    assert dict(written("refused_sets").collect()) == {
        "draft": "unknown attribute types ['Real', 'real ']",
        "stray": "not in the catalogue",
        "blank": "not in the catalogue",
    }
    assert written(tables["undelivered"]).isEmpty()

    bands_df = written(tables["Bands/ä *"])
    assert bands_df.dtypes == [
        ("line_id", "bigint"),
        ("band.1", "decimal(18,9)"),
        ("Band.1_2", "decimal(18,9)"),
        ("note, `x`", "string"),
        ("line_id_4", "decimal(18,9)"),
        (' "flat" ', "decimal(18,9)"),
        ("clip_name", "string"),
    ]
    expected = [
        (line_id, *values[:2], "mono", *values[2:], track_id)
        for line_id, _, track_id, values in typed_df.filter(
            "feature_set LIKE 'Bands%'"
        ).collect()
    ]
    assert_rows_equal(bands_df, expected)


def test_schema_inference_preserves_all_values(spark, awkward_dir, tmp_path, written):
    feature_sets.load_feature_sets_inferred(spark, awkward_dir, tmp_path)
    tables = read_report(tmp_path)["tables"]
    uncatalogued_df, draft_df = (
        written(tables[name]).drop("line_id") for name in ("stray", "draft")
    )
    assert uncatalogued_df.dtypes == [
        ("field_1", "decimal(38,0)"),
        ("field_2", "double"),
        ("field_4", "string"),
    ]
    assert_rows_equal(
        uncatalogued_df.fillna(-1.0), [(Decimal("9" * 25), -1.0, "x"), (-2, 3.0, None)]
    )
    assert collect_sorted_rows(draft_df)[0] == (
        20,
        1,
        "9" * 50,
        made_up.make_track_id(20),
    )


def test_merged_columns_map_vector_positions_to_attributes(
    spark, awkward_dir, tmp_path, written
):
    merged_df = feature_sets.merge_feature_sets(spark, awkward_dir, tmp_path)
    values = (
        merged_df.filter(merged_df.track_id == made_up.make_track_id(17))
        .first()
        .feature_values
    )
    columns = collect_sorted_rows(written("merged_columns"))
    assert len(columns) == len(values)
    assert columns[2] == (2, "Bands/ä *", 4, "line_id") and values[2] == 17


@pytest.mark.parametrize(
    ("attribute", "complaint"),
    [
        (("renamed", "real"), "lacks the attributes"),
        (("renamed", "float"), "unknown attribute"),
    ],
)
def test_load_moment_features_rejects_invalid_catalogue(
    spark, tmp_path, attribute, complaint
):
    catalogue = [("moments", 1, *attribute), *made_up.make_catalogue()[1:]]
    data_dir = made_up.write_tables(tmp_path, attribute_catalogue=catalogue)
    with pytest.raises(CatalogueError, match=complaint):
        feature_sets.load_moment_features(spark, data_dir)


def test_vector_assembly_skips_keeps_or_fails_on_nulls(spark, tmp_path):
    rows = [("'A'", *[0] * 10), ("'B'", None, *[1] * 9), (None, 1, None, *range(3, 11))]
    data_dir = made_up.write_tables(tmp_path / "in", moment_features=rows)
    complete_rows = [("A", [0.0] * 5), (None, [1.0, 5.0, 6.0, 7.0, 10.0])]
    assert_rows_equal(
        moments.assemble_feature_vectors(spark, data_dir, tmp_path), complete_rows
    )
    assert read_report(tmp_path) == {"n_rows": 3, "n_with_null": 1, "n_skipped": 1}
    with_nulls_df = moments.assemble_feature_vectors(spark, data_dir, on_null="keep")
    assert_rows_equal(
        with_nulls_df, [*complete_rows, ("B", [None, 1.0, 1.0, 1.0, 1.0])]
    )
    with pytest.raises(SparkRuntimeException, match="null among the features"):
        moments.assemble_feature_vectors(spark, data_dir, on_null="fail").collect()


def test_label_index_skips_keeps_or_fails_on_unseen_categories(spark):
    train_df = create_local_dataframe(
        spark, [(name,) for name in ("c", "b", "b", "a", None)], "genre string"
    )
    index_df = fit_label_index(train_df, "genre")
    assert_rows_equal(index_df, [("b", 0, 2), ("a", 1, 1), ("c", 2, 1)])
    df = create_local_dataframe(spark, [("c",), ("new",), (None,)], "genre string")
    assert_rows_equal(apply_label_index(df, index_df, "genre", "skip"), [("c", 2)])
    assert_rows_equal(
        apply_label_index(df, index_df, "genre", "keep"),
        [("c", 2), ("new", 3), (None, 3)],
    )
    assert_rows_equal(
        apply_label_index(df.filter("genre = 'c'"), index_df, "genre", "fail"),
        [("c", 2)],
    )
    with pytest.raises(SparkRuntimeException, match="no label for genre"):
        apply_label_index(df, index_df, "genre", "fail").collect()


def test_genre_index_is_saved_and_applied(spark, awkward_dir, tmp_path, written):
    index_df = genres.genre_label_index(spark, awkward_dir, tmp_path)
    counts_df = written("indexed_tracks").groupBy("top_genre", "label").count()
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(written("genre_index"))
        == collect_sorted_rows(index_df)
    )
