"""Test that held-out data does not leak into models and that row order does not affect them."""

import pytest

from tastelab.plans import electronic_models
from tastelab.plans.inputs_sql import PLAYS, bucket
from tests import made_up
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tampered_dir(tiny_dir, tmp_path_factory):
    """Write the sample tables in reverse row order, altering test-split genres and play counts."""
    queries = {
        "moment_features": "FROM moment_features",
        "track_genres": "FROM track_genres",
        "track_styles": "FROM track_styles",
        "track_top_genres": f"""
            SELECT track_id, IF({bucket(5, "track_id")} < 750, top_genre, 'Electronic')
            FROM track_top_genres""",
        "triplets": f"""
            SELECT user_id, song_id,
                   IF(plays > 8 AND {bucket(12345, "user_id", "song_id")} >= 800, '999', play_count)
            FROM {PLAYS}""",
    }
    tables = {
        name: run_sql(tiny_dir, sql).fetchall()[::-1] for name, sql in queries.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("tampered"), **tables)


@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (electronic_models.electronic_logistic_regression, "label"),
        (electronic_models.electronic_balanced_training, "label"),
        (electronic_models.electronic_random_forest, "label"),
        (electronic_models.electronic_decision_tree, "label"),
    ],
)
def test_predictions_ignore_held_out_labels(spark, tiny_dir, tampered_dir, job, truth):
    original_df = job(spark, tiny_dir)
    tampered_df = job(spark, tampered_dir)
    assert collect_sorted_rows(original_df.select(truth)) != collect_sorted_rows(
        tampered_df.select(truth)
    )
    assert_rows_equal(
        tampered_df.drop(truth), collect_sorted_rows(original_df.drop(truth))
    )
