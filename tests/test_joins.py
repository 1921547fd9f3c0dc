"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tastelab.operators import joins
from tastelab.operators.joins import join_on_key, lookup_join, multi_lookup_join
from tastelab.storage import materialize
from tests.comparing import get_physical_plan, collect_sorted_rows


def table(spark, value_col, hot_key, keys=range(20)):
    """Build one row per key, plus 160 rows of ``hot_key`` (which may be null) in 16 partitions."""
    uniform_df = spark.range(keys.start, keys.stop).selectExpr(
        "id AS key", f"id AS {value_col}"
    )
    hot_key_df = spark.range(160, numPartitions=16).select(
        lit(hot_key).cast("bigint"), lit(-1)
    )
    return uniform_df.union(hot_key_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [3, 15, None])
def test_lookup_join_matches_unsalted_join(spark, as_if_large, how, hot_key):
    df = table(spark, "a", hot_key)
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS b")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "hot_keys", [(6, 7, 8), (None, 30, 2), (6, None, 6), (18, 1, 40)]
)
def test_join_handles_hot_keys_in_any_table(spark, as_if_large, hot_keys):
    base_df = table(spark, "a", hot_keys[0])
    first_df = table(spark, "b", hot_keys[1], range(3, 25))
    second_df = table(spark, "c", hot_keys[2], range(5, 15))
    assert collect_sorted_rows(
        join_on_key(base_df, "key", inner=[first_df], left=[second_df])
    ) == collect_sorted_rows(
        base_df.join(first_df, "key").join(second_df, "key", "left")
    )
    assert collect_sorted_rows(
        join_on_key(base_df, "key", left=[first_df, second_df])
    ) == collect_sorted_rows(
        base_df.join(first_df, "key", "left").join(second_df, "key", "left")
    )


@pytest.mark.parametrize("hot_side", ["base", "side"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, as_if_large, hot_side
):
    skewed_df = table(spark, "a", 3)
    uniform_df = spark.range(20).selectExpr("id AS key", "id AS b")
    base_df, side_df = (
        (skewed_df, uniform_df) if hot_side == "base" else (uniform_df, skewed_df)
    )
    joined_df = join_on_key(base_df, "key", left=[side_df]).filter("key = 3")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == skewed_df.filter("key = 3").count()
        and max(partition_sizes) <= 60
    )


def test_hot_key_in_single_file_is_spread_across_partitions(spark, as_if_large):
    df = materialize(spark.range(400, numPartitions=1).withColumn("key", lit(1)))
    joined_df = lookup_join(df, df.select("key").distinct(), "key")
    assert joined_df.select(spark_partition_id()).distinct().count() > 3


def test_small_tables_are_broadcast_without_salting(spark):
    plan = get_physical_plan(
        join_on_key(table(spark, "a", 3), "key", left=[table(spark, "b", 4)])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    ("room", "join"), [(1000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_hash_join_requires_lookup_within_size_limit(
    spark, as_if_large, monkeypatch, room, join
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_PARTITION", room)
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS b")
    assert join in get_physical_plan(
        lookup_join(table(spark, "a", 3), lookup_df, "key", "left")
    )


def test_each_table_is_shuffled_once(spark, as_if_large):
    base_df, *side_dfs = (
        table(spark, value_col, hot_key) for hot_key, value_col in enumerate("abcd")
    )
    plan = get_physical_plan(
        join_on_key(base_df, "key", inner=side_dfs[:1], left=side_dfs[1:])
    )
    assert plan.count("Exchange hashpartitioning") == 4


def test_hot_key_rows_stay_distributed_across_chained_lookups(spark, as_if_large):
    keys = [f"key_{n}" for n in range(8)]
    df = table(spark, "a", 3).selectExpr(
        *(f"key + {n} AS {key}" for n, key in enumerate(keys))
    )
    lookups = {
        key: spark.range(20).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        for key in keys
    }
    joined_df = multi_lookup_join(df, lookups, "left")
    expected_df = df
    for key, lookup_df in lookups.items():
        expected_df = expected_df.join(lookup_df, key, "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df.select(*joined_df.columns)
    )
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key_0 == 3}) >= 4
