"""Jobs that build the recommender's rating matrix and evaluation baselines.

A rating is a listening row with non-null user and song ids and more than ``above`` plays. Rows are
not deduplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, sqrt, when

from tastelab.frames import fill_missing_groups
from tastelab.functions.aggregates import sum_squared_deviations
from tastelab.functions.labels import is_test, is_train
from tastelab.functions.numbers import ratio
from tastelab.operators import listening
from tastelab.operators.joins import multi_lookup_join
from tastelab.operators.listening import RATING_PLAYS, RATING_SPLIT
from tastelab.operators.ordering import add_row_numbers
from tastelab.operators.sampling import random_split
from tastelab.operators.statistics import aggregate_by_each_key
from tastelab.session import run_in_parallel
from tastelab.sources.tables import read_table
from tastelab.storage import JobOutputs, materialize

__all__ = ["indexed_ratings", "random_split_ratings", "rating_baseline_rmse"]


def read_ratings(
    spark: SparkSession, data_dir: str, above: int = RATING_PLAYS
) -> DataFrame:
    """Read the ratings as ``user_id``, ``song_id`` and ``plays``."""
    return listening.ratings(read_table(spark, data_dir, "triplets"), above)


def indexed_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    above: int = RATING_PLAYS,
) -> DataFrame:
    """Assign zero-based indices to users and songs in id order, and join them to the ratings.

    Writes ``indexed_ratings`` and the lookup tables ``user_index`` and ``song_index``.
    """
    outputs = JobOutputs(spark, "indexed_ratings", output_dir)
    ratings = materialize(read_ratings(spark, data_dir, above))

    def write_index(id_column: str, index_name: str) -> DataFrame:
        index, _ = add_row_numbers(
            ratings.select(id_column).distinct(), [id_column], index_name
        )
        return outputs.write(index_name, index)

    user_index, song_index = run_in_parallel(
        spark,
        partial(write_index, "user_id", "user_index"),
        partial(write_index, "song_id", "song_index"),
    )
    indexed = multi_lookup_join(
        ratings, {"user_id": user_index, "song_id": song_index}, "left"
    )
    columns = ["user_id", "song_id", "user_index", "song_index", "plays"]
    return outputs.write("indexed_ratings", indexed.select(*columns))


def random_split_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = RATING_SPLIT.train_share,
    seed: int = RATING_SPLIT.seed,
) -> DataFrame:
    """Randomly assign each rating to the ``ratings/split=train`` or ``split=test`` partition.

    Both partitions are written in one pass, so task retries cannot drop or duplicate a rating.
    """
    split_ratings = random_split(read_ratings(spark, data_dir), train_share, seed)
    return JobOutputs(spark, "random_split_ratings", output_dir).write(
        "ratings", split_ratings, "split"
    )


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of baselines that predict the global, song or user mean plays.

    The error of a constant prediction can be derived from the test ratings' count, mean and
    variance, which avoids joining the means back to the ratings.
    """
    ratings = read_ratings(spark, data_dir).withColumn("split", RATING_SPLIT.column())
    plays_by_split = ratings.select(
        "user_id",
        "song_id",
        lit(0).alias("everything"),
        when(is_train(), col("plays")).alias("train"),
        when(is_test(), col("plays")).alias("test"),
    )
    predictors = {
        "global_mean": "everything",
        "song_mean": "song_id",
        "user_mean": "user_id",
    }
    group_errors = aggregate_by_each_key(
        plays_by_split,
        predictors,
        count("test").alias("n_test"),
        sum_squared_deviations(col("test"), avg("train")).alias("error"),
    )
    n_scored = F.sum(when(isnotnull("error"), col("n_test")))
    metrics = group_errors.groupBy(col("kind").alias("predictor")).agg(
        F.sum("n_test").alias("n_test"),
        n_scored.alias("n_scored"),
        sqrt(ratio(F.sum("error"), n_scored)).alias("rmse"),
    )
    return fill_missing_groups(
        metrics, "predictor", predictors, counts=["n_test", "n_scored"]
    )
