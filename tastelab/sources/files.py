"""I/O helpers for text, TSV and CSV files, optionally compressed.

A path may be a single file or a directory, which is read recursively.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    get,
    lit,
    octet_length,
    pmod,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import StructType

from tastelab.frames import create_local_dataframe, union_all
from tastelab.functions.text import empty_to_null
from tastelab.storage import resolve_arrow_path, exists

# RFC 4180 quoting with no whitespace trimming, so that every value round-trips unchanged.
CSV_DIALECT = {
    "header": False,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of records per file.
RECORDS_PER_CSV_FILE = 2_000_000
# Arrow codec for each compressed file extension.
COMPRESSION_BY_SUFFIX = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}
CHUNK_BYTES = 2**20

_COMPRESSED_FILE_PATTERN = rf"\.({'|'.join(COMPRESSION_BY_SUFFIX)})$"
_HADOOP_FRAMED_PATTERN = r"\.(snappy|lz4)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line into ``raw_line``, assuming no header and preserving blank lines."""
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "raw_line"
    )


def parse_tsv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse TSV lines into records. Quotes are literal; empty and missing fields become null.

    Spark's CSV reader would drop records whose fields are all empty, and strip the quotes.
    """
    fields = lines.filter(col("raw_line") != "").select(
        split("raw_line", "\t").alias("fields")
    )
    return fields.select(
        *(
            empty_to_null(get("fields", index))
            .try_cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless TSV files with an explicit schema."""
    return parse_tsv_lines(read_lines(spark, path), schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    line_breaks_in_values: bool = False,
) -> DataFrame:
    """Read headerless CSV files.

    Without a ``schema`` the columns are ``_c0``, ``_c1`` and so on, all strings unless
    ``infer_types`` is set, which costs an extra pass. With ``line_breaks_in_values`` only an
    unquoted line feed ends a record, and each file is read by a single task.
    """
    reader = spark.read.options(
        **CSV_DIALECT, recursiveFileLookup=True, inferSchema=infer_types
    )
    if line_breaks_in_values:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, schema=schema)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write headerless CSV files to a new directory, failing if it already exists.

    Every value is quoted so that readers preserve a leading BOM in a file's first value.
    """
    writer = df.write.options(**CSV_DIALECT, lineSep="\n", quoteAll=True).mode(
        "errorifexists"
    )
    writer.save(
        path, "csv", partitionBy=partition_by, maxRecordsPerFile=RECORDS_PER_CSV_FILE
    )


def count_lines(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Count the lines of each dataset in one job, returning ``dataset`` and ``n_lines``.

    Like ``wc -l``, this counts line feeds, so an unterminated last line is excluded. An empty or
    missing directory has a count of 0. Each task emits a single count per file.
    """
    uncompressed_dfs, compressed_files = [], []
    for name, directory in datasets.items():
        if not exists(spark, directory):
            continue
        lines = spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
        compressed_files += [
            (name, unquote(file))
            for file in lines.inputFiles()
            if re.search(_COMPRESSED_FILE_PATTERN, file)
        ]
        lines = lines.filter(
            ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
        )
        metadata_cols = "_metadata.file_path", "_metadata.file_size"
        uncompressed_dfs.append(
            lines.select(lit(name).alias("dataset"), *metadata_cols, "value")
        )
    zero_counts = create_local_dataframe(
        spark, [(name, 0) for name in datasets], "dataset string, n bigint"
    )
    count_dfs = (
        [zero_counts, _count_uncompressed_line_feeds(union_all(uncompressed_dfs))]
        if uncompressed_dfs
        else [zero_counts]
    )
    if compressed_files:
        paths_df = create_local_dataframe(
            spark, compressed_files, "dataset string, path string"
        )
        count_dfs.append(
            paths_df.mapInArrow(_count_compressed_line_feeds, zero_counts.schema)
        )
    return union_all(count_dfs).groupBy("dataset").agg(F.sum("n").alias("n_lines"))


def _count_uncompressed_line_feeds(lines: DataFrame) -> DataFrame:
    """Count line feeds per file, using the file size to detect an unterminated last line.

    In that case the line lengths, plus one line feed each, exceed the file size by one byte.
    """
    by_file = lines.groupBy("dataset", "file_path", "file_size")
    # Spark strips a leading BOM; modulo 3 cancels out those three missing bytes.
    excess_bytes = pmod(F.sum(octet_length("value") + 1) - col("file_size"), lit(3))
    codec_error = raise_error(
        format_string("cannot count the line feeds of %s", "file_path")
    )
    n = when(col("file_path").rlike(_HADOOP_FRAMED_PATTERN), codec_error).otherwise(
        count("*") - excess_bytes
    )
    return by_file.agg(n.alias("n")).select("dataset", "n")


def _count_compressed_line_feeds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count line feeds by streaming each file in chunks, as its uncompressed size is unknown."""
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, location = resolve_arrow_path(file["path"])
        codec = COMPRESSION_BY_SUFFIX[location.rpartition(".")[2]]
        with file_system.open_input_stream(location, codec) as stream:
            n = sum(
                chunk.count(b"\n")
                for chunk in iter(partial(stream.read, CHUNK_BYTES), b"")
            )
        yield pa.record_batch({"dataset": [file["dataset"]], "n": [n]})
