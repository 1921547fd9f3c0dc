"""Jobs that inventory a data directory and convert a raw delivery to Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    input_file_name,
    sort_array,
)

from tastelab.operators.statistics import count_rows
from tastelab.session import run_in_parallel
from tastelab.sources import delivery
from tastelab.sources.files import count_lines
from tastelab.sources.schemas import SCHEMAS
from tastelab.sources.tables import read_tables
from tastelab.storage import JobOutputs, list_names

__all__ = [
    "dataset_line_inventory",
    "distinct_attribute_names",
    "import_delivery",
    "table_row_counts",
]


def dataset_line_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of every dataset in a raw delivery, compressed or not, in one job.

    Expected datasets that are empty or missing get a count of 0, to expose incomplete deliveries.
    """
    return count_lines(spark, delivery.list_dataset_folders(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of all nine input tables, to reconcile a load with its raw delivery."""
    return count_rows(read_tables(spark, data_dir, SCHEMAS))


def distinct_attribute_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the distinct attribute names in a raw delivery, with their counts and declared types.

    The report gives the name and attribute count of the first feature set's file, read with the
    schema inferred for the whole directory.
    """
    catalogue_dir = delivery.resolve_table_path(spark, data_dir, "attribute_catalogue")
    attributes = delivery.read_attribute_folder(spark, catalogue_dir)
    if file_names := list_names(spark, catalogue_dir):
        first_file_df = delivery.read_attribute_file(
            spark, f"{catalogue_dir}/{file_names[0]}", attributes.schema
        )
        JobOutputs(spark, "distinct_attribute_names", output_dir).report(
            {"first_file": file_names[0], "n_attributes": first_file_df.count()}
        )
    return (
        attributes.withColumn("file", input_file_name())
        .fillna("")
        .groupBy("attr_name")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file").alias("n_sets"),
            sort_array(collect_set("attr_type")).alias("attr_types"),
        )
    )


def import_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a raw delivery to Parquet tables and return their row counts.

    Any job can then use the output directory as its ``data_dir`` to avoid reparsing the text files.
    """
    outputs = JobOutputs(spark, "import_delivery", output_dir)
    tables = read_tables(spark, data_dir, SCHEMAS)
    written_tables = run_in_parallel(
        spark,
        *(partial(outputs.write, f"{name}.parquet", df) for name, df in tables.items()),
    )
    return count_rows(dict(zip(tables, written_tables, strict=True)))
