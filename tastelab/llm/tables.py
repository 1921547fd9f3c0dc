"""Shared helpers for document tables: reading, join keys and materialisation.

A document table has ``doc_id`` and ``text`` columns. Both are nullable and duplicate rows are
allowed. Reporting operators read only these two columns. Operators that filter or rewrite documents
pack each row into a struct, so additional columns cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tastelab.frames import will_broadcast
from tastelab.llm.batches import SLICE_BYTES
from tastelab.session import temporary_settings
from tastelab.storage import materialize, write_table

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_LOW_FOOTPRINT_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes suit narrow rows; with full documents they reach tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 9 // 10),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, preserving its name."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def document_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into ``key`` and ``row`` structs; select ``row.*`` to restore the table."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_annotations(
    keyed_docs: DataFrame, annotations: DataFrame, how: str
) -> DataFrame:
    """Join documents to their much smaller annotations on ``key``, avoiding a sort-merge join."""
    if not will_broadcast(annotations):
        annotations = annotations.hint("shuffle_hash")
    return keyed_docs.join(annotations, "key", how)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame and read it back, using low-memory settings and cleaning up shuffle files.

    If ``path`` is omitted, it is written as an intermediate table in the shared directory.
    """
    with temporary_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return write_table(df, path) if path else materialize(df)
