"""Streaming sinks that append to a Parquet table or upsert into one by key."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tastelab.frames import create_local_dataframe
from tastelab.session import temporary_settings
from tastelab.storage import (
    JobOutputs,
    run_attempt,
    find_finished_attempt,
    list_names,
    read_metadata,
    write_metadata_once,
)
from tastelab.streaming.arrivals import FileStreamSource

# State grows with the number of keys, so it is kept on disk rather than in the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LAYOUT = "_layout"
# Batch directories are nested by millions and thousands of the batch ID to keep listings small.
_BATCH_GROUP_PREFIX = "shelf-"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that keeps the row with the highest ``version`` per ``key``.

    Each batch writes only its changed rows, so its cost does not grow with the table. Writes are
    idempotent and order-independent. Every ``batches_per_snapshot`` batches a full snapshot is
    written instead. Older directories are then no longer read and can safely expire.
    """

    folder: str
    schema: StructType
    key: str
    version: str
    batches_per_snapshot: int = 50

    def create(self, spark: SparkSession) -> None:
        """Write the table metadata that ``read_keyed_table`` needs."""
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "version": self.version,
        }
        write_metadata_once(spark, f"{self.folder}/{_LAYOUT}", metadata)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table."""
        spark = batch_df.sparkSession
        batch_type = (
            "changes" if (batch_id + 1) % self.batches_per_snapshot else "snapshot"
        )
        if batch_type == "snapshot":
            batch_df = self._newest(self._all_versions(spark).unionByName(batch_df))
        padded_id = f"{batch_id:012d}"
        group_dir = f"{self.folder}/{_BATCH_GROUP_PREFIX}{padded_id[:-6]}/{_BATCH_GROUP_PREFIX}{padded_id[:-3]}"
        run_attempt(
            spark, f"{group_dir}/{padded_id}-{batch_type}", batch_df.write.parquet
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._newest(self._all_versions(spark))

    def _all_versions(self, spark: SparkSession) -> DataFrame:
        paths = []
        for batch_dir in _iter_batches_newest_first(spark, self.folder):
            if path := find_finished_attempt(spark, batch_dir):
                paths.append(path)
                if batch_dir.endswith("snapshot"):
                    break
        if not paths:
            return create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), self.version).alias("newest")
        return df.groupBy(self.key).agg(latest_row).select("newest.*")


def _iter_batches_newest_first(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a table's batch directories, newest first, listing each batch group lazily."""
    for name in reversed(list_names(spark, directory)):
        if name.startswith(_BATCH_GROUP_PREFIX):
            yield from _iter_batches_newest_first(spark, f"{directory}/{name}")
        else:
            yield f"{directory}/{name}"


def read_keyed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a keyed table as of its last completed batch. Safe while its stream is running."""
    metadata = read_metadata(spark, f"{table_dir}/{_LAYOUT}")
    schema = StructType.fromJson(metadata["schema"])
    return KeyedTable(
        str(table_dir), schema, metadata["key"], metadata["version"]
    ).read(spark)


def _start_query(
    writer: DataStreamWriter,
    table_name: str,
    source: FileStreamSource,
    outputs: JobOutputs,
) -> StreamingQuery:
    writer = source.paced(writer).option(
        "checkpointLocation", outputs.path(f"progress/{table_name}")
    )
    with temporary_settings(outputs.spark, STATE_SETTINGS):
        return writer.start()


def start_appending(
    df: DataFrame, table_name: str, source: FileStreamSource, outputs: JobOutputs
) -> StreamingQuery:
    """Append a stream to the named table. Spark's file sink writes each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", outputs.path(table_name))
    return _start_query(writer, table_name, source, outputs)


def start_upserting(
    df: DataFrame, table: KeyedTable, source: FileStreamSource, outputs: JobOutputs
) -> StreamingQuery:
    """Upsert a stream's new and changed rows into a keyed table."""
    table.create(outputs.spark)
    writer = df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return _start_query(writer, table.folder.rpartition("/")[2], source, outputs)


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries. If one fails or the wait is interrupted, the others are stopped."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
