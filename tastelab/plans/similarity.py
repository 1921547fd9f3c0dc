"""Item-to-item song recommendations for cold-start users with too little data to fit factors."""

from pyspark.sql import DataFrame, SparkSession

from tastelab.operators.listening import RATING_PLAYS
from tastelab.operators.overlap import find_most_similar_songs
from tastelab.plans.ratings import read_ratings
from tastelab.storage import JobOutputs

__all__ = ["similar_songs"]


def similar_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = 10,
    above: int = RATING_PLAYS,
    min_shared: int = 2,
) -> DataFrame:
    """Find each song's ``n`` most similar songs by Jaccard similarity of their listener sets.

    A song's listeners are the users who have a row with more than ``above`` plays of it. Ties in
    ``similarity`` are broken by ascending id. Pairs with fewer than ``min_shared`` common listeners
    are excluded, so a song may have fewer than ``n`` results, or none. All users are included,
    regardless of how many songs they played. Writes ``similar_songs``.
    """
    neighbours = find_most_similar_songs(
        read_ratings(spark, data_dir, above), n, min_shared
    )
    return JobOutputs(spark, "similar_songs", output_dir).write(
        "similar_songs", neighbours
    )
