"""Storage helpers for job outputs and intermediate tables.

Paths go through the Hadoop FileSystem API, so they may point to HDFS, an object store or a local
disk. Nothing is overwritten, and only a run's own intermediate tables are ever deleted.
"""

import hashlib
import json
import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tastelab.frames import will_broadcast
from tastelab.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
FINISHED_MARKER = "_FINISHED"

log = logging.getLogger("tastelab")
_setup_lock = threading.RLock()
_materialized_paths: ContextVar[list[str]] = ContextVar("stored_in_block")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and location for streaming in a task."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory, in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List sorted entry names, skipping markers and hidden files; empty for a missing directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def encode_folder_name(name: str) -> str:
    """Encode a data value as a safe directory name; distinct values get distinct names."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^A-Za-z0-9]+", "_", name)[:60].strip("_") or "unnamed"
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    with _setup_lock:
        context = spark.sparkContext
        root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="tastelab-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/tastelab/{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so its rows and partitions survive executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table to a new directory and read it back."""
    frame.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with Zstandard within a ``with`` block, unless a codec is already configured.

    Spark's default, Snappy, only compresses repeated sequences, so it does not shrink hex IDs.
    """
    return temporary_settings(
        spark, {CODEC_SETTING: spark.conf.get(CODEC_SETTING, "zstd")}
    )


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize an intermediate table as Parquet in shared storage.

    Unlike a checkpoint, it supports column and partition pruning and has accurate size statistics.
    """
    path = new_shared_folder(frame.sparkSession, "table")
    table = write_table(frame, path, partition_by)
    _materialized_paths.get([]).append(path)
    return table


@contextmanager
def releasing_stored_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by ``materialize`` within the ``with`` block.

    Results must be written or collected inside the block. Tables created before the block, by jobs
    on other threads or at caller-specified paths are not deleted.
    """
    paths = []
    token = _materialized_paths.set(paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def with_size_estimate(aggregate_df: DataFrame) -> DataFrame:
    """Return the aggregate with a size estimate that Spark can use to choose a join strategy.

    Spark estimates an aggregate to be as large as its input. Materializing it reveals whether it
    is small enough to broadcast, which avoids shuffling the other side of the join.
    """
    return aggregate_df if will_broadcast(aggregate_df) else materialize(aggregate_df)


def find_finished_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Return the path of a completed attempt in ``stage_dir``, or None if there is none."""
    attempts = (f"{stage_dir}/{name}" for name in list_names(spark, stage_dir))
    return next(
        (path for path in attempts if exists(spark, f"{path}/{FINISHED_MARKER}")), None
    )


def run_attempt(
    spark: SparkSession, stage_dir: str, write: Callable[[str], Any]
) -> str:
    """Call ``write`` with a new attempt path under ``stage_dir``, then add a completion marker."""
    path = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
    write(path)
    write_json(spark, f"{path}/{FINISHED_MARKER}", {})
    return path


def run_once(spark: SparkSession, stage_dir: str, write: Callable[[str], Any]) -> str:
    """Return the path of a completed attempt in ``stage_dir``, running a new one if needed."""
    return find_finished_attempt(spark, stage_dir) or run_attempt(
        spark, stage_dir, write
    )


def write_metadata_once(spark: SparkSession, directory: str, content: Any) -> None:
    """Write JSON metadata to a directory, unless an earlier run already completed the write."""
    run_once(
        spark, directory, lambda path: write_json(spark, f"{path}/note.json", content)
    )


def read_metadata(spark: SparkSession, directory: str) -> Any:
    """Read the metadata that ``write_metadata_once`` wrote to a directory."""
    path = find_finished_attempt(spark, directory)
    if path is None:
        raise FileNotFoundError(f"nothing has been noted in {directory}")
    return read_json(spark, f"{path}/note.json")


class JobOutputs:
    """The output directory for the tables, models and report of one job run.

    If ``folder`` is omitted, a new directory under the shared root is used.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_folder(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, frame: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        return write_table(frame, self.path(name), partition_by)

    def bind_to(self, **inputs: Any) -> None:
        """Record the run's inputs; raise ``ValueError`` when resuming with different ones."""
        write_metadata_once(self.spark, self.path("input"), inputs)
        if (recorded := read_metadata(self.spark, self.path("input"))) != inputs:
            raise ValueError(
                f"{self.folder} holds a run on {recorded}, not on {inputs}"
            )

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log the run's metrics and write them to ``report.json``."""
        log.info("%s: %s", self.job, metrics)
        write_json(self.spark, self.path("report.json"), metrics)
