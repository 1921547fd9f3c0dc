"""Test the physical plan properties that the jobs rely on to scale."""

import pytest

from tastelab.operators import activity
from tastelab.operators.correlation import compute_average_ranks
from tastelab.plans import (
    cleaning,
    feature_sets,
    genres,
    listening,
    moments,
    ratings,
    sampling,
)
from tastelab.sources.tables import read_table
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        listening.play_threshold_funnel,
        ratings.rating_baseline_rmse,
        moments.describe_moment_features,
        moments.moment_correlation_pearson,
        feature_sets.correlated_feature_pairs,
        feature_sets.feature_set_coverage,
    ],
)
def test_metrics_are_computed_in_single_scan(spark, tiny_dir, job):
    assert get_physical_plan(job(spark, tiny_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        listening.most_varied_listeners,
        listening.top_songs_by_plays,
        listening.least_active_users,
        listening.top_clean_songs,
        listening.extreme_play_counts,
    ],
)
def test_rankings_avoid_global_sort(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_listening_profile_scans_triplets_twice(spark, small_dir):
    triplets_df = read_table(spark, small_dir, "triplets")
    rows_read = spark.sparkContext.accumulator(0)

    def count_records(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    profile = activity.profile_triplets(
        triplets_df.mapInArrow(count_records, triplets_df.schema)
    ).first()
    assert rows_read.value == 2 * profile.n_rows


def test_ranking_shuffle_count_is_independent_of_column_count(spark, as_if_large):
    columns = [f"c{n}" for n in range(6)]
    df = spark.range(60).selectExpr(*(f"(id - 30) * 0D AS {c}" for c in columns))
    narrow_df, wide_df = (
        compute_average_ranks(df, rank_cols) for rank_cols in (columns[:2], columns)
    )
    assert (
        get_physical_plan(narrow_df).count("Exchange")
        == get_physical_plan(wide_df).count("Exchange")
        == 3
    )
    assert wide_df.collect() == [(30.5,) * 6] * 60


def test_user_filter_is_pushed_down_to_scan(spark, tiny_dir):
    plan = get_physical_plan(
        listening.user_distinct_songs(spark, tiny_dir, user_id="someone")
    )
    assert "EqualTo(user_id,someone)" in plan and "play_count" not in plan


@pytest.mark.parametrize("job", [genres.class_imbalance, sampling.hash_split_tracks])
def test_label_jobs_avoid_python_udfs_and_prune_feature_columns(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert "Python" not in plan and "method_of_moments" not in plan


def test_cleaning_does_not_shuffle_triplets(spark, tiny_dir):
    plan = get_physical_plan(cleaning.clean_triplets_keep_accepted(spark, tiny_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "LeftAnti" in plan
        and "SortMergeJoin" not in plan
    )


def test_extreme_play_counts_scans_ids_once_and_limits_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(listening.extreme_play_counts(spark, tiny_dir))
    assert (
        plan.count("FileScan parquet [user_id") == 1
        and "row_number(), 10, Partial" in plan
    )
