"""Streaming source that reads one input table from a directory of incoming files."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, struct, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tastelab.sources.files import parse_tsv_lines
from tastelab.sources.schemas import SCHEMAS

FileFormat = Literal["tsv", "csv", "parquet"]


@dataclass(frozen=True)
class FileStreamSource:
    """Input directory, file format and trigger settings for a file stream.

    ``file_format`` is 'tsv' for headerless tab-separated text, 'parquet', or 'csv' for raw feature
    set lines. Each micro-batch reads up to ``files_per_batch`` files or, if that is unset, about
    ``bytes_per_batch`` bytes. With an ``interval`` such as '1 minute' the job runs indefinitely;
    without one it processes the available files and stops.
    """

    folder: str
    file_format: FileFormat = "tsv"
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 * 2**30
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the schema of the named input table."""
        return self._rows(self._stream_reader(spark), table_name)

    def read_so_far(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the currently available files as a batch DataFrame."""
        return self._rows(spark.read, table_name)

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Stream each ``raw_line`` with a ``line_id`` of modification time, path and position."""
        text_df = self._stream_reader(spark).text(self.folder, recursiveFileLookup=True)
        lines = text_df.select(
            col("value").alias("raw_line"),
            unix_micros("_metadata.file_modification_time").alias("modified"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("place"),
        )
        line_id = struct("modified", "file", "place").alias("line_id")
        return lines.mapInArrow(_add_line_positions, lines.schema).select(
            line_id, "raw_line"
        )

    def _stream_reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores a file that is a week older than the newest it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch)

    def _rows(
        self, reader: DataFrameReader | DataStreamReader, table_name: str
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.file_format == "parquet":
            return reader.schema(SCHEMAS[table_name]).parquet(self.folder)
        if self.file_format == "tsv":
            return parse_tsv_lines(
                reader.text(self.folder).toDF("raw_line"), SCHEMAS[table_name]
            )
        raise ValueError(
            f"{table_name} can arrive as 'tsv' or 'parquet', not as {self.file_format!r}"
        )

    def paced(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Apply this source's trigger settings to a stream writer."""
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def _add_line_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's index in its block to the block offset; Spark cannot do this in a stream."""
    line_counts = Counter()
    for batch in batches:
        positions = []
        for block in zip(
            batch["file"].to_pylist(), batch["place"].to_pylist(), strict=True
        ):
            positions.append(block[1] + line_counts[block])
            line_counts[block] += 1
        yield batch.drop_columns("place").append_column(
            "place", pa.array(positions, pa.int64())
        )
