"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing ``labels`` and ``benchmark``. All stages except the
last preserve the document schema, including extra columns. Null text is treated as empty, rows
with a null id are processed normally, duplicate rows are removed in the second stage, and empty
input produces empty output.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tastelab.cli import main
from tastelab.llm.decontamination import drop_contaminated
from tastelab.llm.personal_data import mask_personal_data
from tastelab.llm.quality import drop_low_quality, fit_quality_model
from tastelab.llm.queries import build_packing_manifest, read_trusted_documents
from tastelab.llm.simhash import drop_near_duplicates
from tastelab.llm.tables import read_corpus_table, materialise
from tastelab.storage import JobOutputs, releasing_stored_tables, run_once

log = logging.getLogger("tastelab")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on trusted vs. unlabelled text."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_trusted_documents(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    masked = mask_personal_data(docs.withColumn("n_chars", n_chars - text_length))
    return masked.withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on a data directory, writing each stage as Parquet for the next to read.

    Each stage's output is kept in ``output_dir`` under the stage name, and its intermediate tables
    are released as soon as the output is written. Rerunning with the same ``output_dir`` resumes
    after the last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    outputs = JobOutputs(spark, "corpus_pipeline", output_dir)
    outputs.bind_to(
        data_dir=str(sf_dir).rstrip("/"), stages=[name for name, _ in STAGES]
    )

    def write(stage: Callable[..., DataFrame], input_df: DataFrame, path: str) -> None:
        with releasing_stored_tables(spark):
            materialise(stage(spark, input_df, sf_dir), path)

    for name, stage in STAGES:
        docs = spark.read.parquet(
            run_once(spark, outputs.path(name), partial(write, stage, docs))
        )
        log.info("%s leaves %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
