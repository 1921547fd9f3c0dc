"""Streaming jobs that clean and aggregate listening records. Late data is never dropped."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    isnull,
    size,
)

from tastelab.operators import activity, listening
from tastelab.operators.joins import lookup_join
from tastelab.operators.listening import ReportLayout
from tastelab.operators.ordering import add_row_numbers
from tastelab.sources.tables import read_table
from tastelab.storage import (
    JobOutputs,
    exists,
    find_finished_attempt,
    run_once,
    materialize,
)
from tastelab.streaming.arrivals import FileStreamSource
from tastelab.streaming.sinks import (
    KeyedTable,
    await_all_queries,
    start_appending,
    start_upserting,
)

__all__ = ["stream_clean_triplets", "stream_song_play_totals", "stream_songs_per_user"]

# Small enough to broadcast; a user who has played every popular song has a 1 MB state entry.
MAX_POPULAR_SONGS = 2**18


def stream_clean_triplets(
    spark: SparkSession,
    source: FileStreamSource,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: ReportLayout = ReportLayout(),
) -> DataFrame:
    """Drop mismatched songs from incoming triplets and append the rest to ``clean_triplets``.

    Rows with an unparseable play count go to ``rejected_triplets`` instead. The mismatch report in
    ``data_dir`` is read once, when the job starts.
    """
    outputs = JobOutputs(spark, "stream_clean_triplets", output_dir)
    mismatch_report = read_table(spark, data_dir, "mismatches")
    mismatched_df = materialize(
        listening.mismatched_songs(mismatch_report, None, layout)
    )
    # If the mismatch list is too large to broadcast, hot keys in the existing files are salted.
    # Later skew is handled by adaptive query execution, which stateless streams can use.
    existing_df = source.read_so_far(spark, "triplets")
    filtered_df = lookup_join(
        source.read(spark, "triplets"), mismatched_df, "song_id", "anti", existing_df
    )
    clean_df = listening.filter_valid_triplets(filtered_df).drop("play_count")
    await_all_queries(
        [
            start_appending(clean_df, "clean_triplets", source, outputs),
            start_appending(
                listening.get_rejected_triplets(filtered_df),
                "rejected_triplets",
                source,
                outputs,
            ),
        ]
    )
    return spark.read.schema(clean_df.schema).parquet(outputs.path("clean_triplets"))


def stream_song_play_totals(
    spark: SparkSession, source: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain each song's total play count in the keyed table ``song_totals``.

    The table always equals ``plays_per_song`` over the files processed so far. Use
    ``read_keyed_table`` to read it while the job runs.
    """
    outputs = JobOutputs(spark, "stream_song_play_totals", output_dir)
    totals = activity.compute_play_totals(
        listening.filter_valid_triplets(source.read(spark, "triplets")), "song_id"
    )
    table = KeyedTable(
        outputs.path("song_totals"), totals.schema, "song_id", version="n_rows"
    )
    await_all_queries([start_upserting(totals, table, source, outputs)])
    return table.read(spark)


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _get_popular_song_index(
    source: FileStreamSource, outputs: JobOutputs
) -> DataFrame | None:
    """Return a ``song_no`` index of the most frequent songs as of the stream's first run.

    The streaming state references this index, so it must never change. Returns None if the stream
    was already started without one.
    """
    spark = outputs.spark
    index_dir = outputs.path("popular_songs")
    has_checkpoint = exists(spark, outputs.path("progress/songs_per_user"))
    if has_checkpoint and not find_finished_attempt(spark, index_dir):
        return None

    def write_index(path: str) -> None:
        songs = source.read_so_far(spark, "triplets").select("song_id").dropna()
        row_counts = materialize(songs.groupBy("song_id").count())
        ranked_songs, _ = add_row_numbers(
            row_counts, [desc("count"), "song_id"], "song_no"
        )
        popular_songs = ranked_songs.filter(col("song_no") < MAX_POPULAR_SONGS)
        popular_songs.select("song_id", col("song_no").cast("int")).write.parquet(path)

    return spark.read.parquet(run_once(spark, index_dir, write_index))


def _count_distinct_songs(
    pairs: DataFrame, popular_songs: DataFrame | None
) -> DataFrame:
    """Count distinct songs per user as ``n_songs``, exactly for any choice of ``popular_songs``."""

    def deduplicate_locally(df: DataFrame) -> DataFrame:
        # Streams deduplicate only after the shuffle, which would send all duplicates to one task.
        return df.mapInArrow(_deduplicate_within_batches, df.schema)

    if popular_songs is None:
        return activity.count_songs(deduplicate_locally(pairs))
    popular_pairs = pairs.join(broadcast(popular_songs), "song_id")
    long_tail_pairs = deduplicate_locally(
        pairs.join(broadcast(popular_songs), "song_id", "anti")
    ).dropDuplicates()
    all_pairs = popular_pairs.unionByName(long_tail_pairs, allowMissingColumns=True)
    n_songs = size(collect_set("song_no")) + count_if(isnull("song_no"))
    return all_pairs.groupBy("user_id").agg(n_songs.alias("n_songs"))


def stream_songs_per_user(
    spark: SparkSession, source: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's exact distinct song count in ``songs_per_user``.

    Popular songs account for most rows. They are stored as a bounded set of indices in the user's
    state entry, so together they cost one state lookup per batch. Other songs get one entry per
    user-song pair, which spreads even the heaviest user's history across all tasks. Popularity is
    based on the files present at the first run. The resulting ``popular_songs`` table is part of
    the streaming state.
    """
    outputs = JobOutputs(spark, "stream_songs_per_user", output_dir)
    pairs = source.read(spark, "triplets").select("user_id", "song_id")
    counts = _count_distinct_songs(pairs, _get_popular_song_index(source, outputs))
    table = KeyedTable(
        outputs.path("songs_per_user"), counts.schema, "user_id", version="n_songs"
    )
    await_all_queries([start_upserting(counts, table, source, outputs)])
    return table.read(spark)
