"""Small test corpora. All texts, names and numbers are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastelab.frames import create_local_dataframe

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row row_no copy count spans marks rest rank score features fingerprint site prefix"
    " content payload original vector cell _salt _origin _range odd.name"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words that differ for each seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "tu",
        "sen",
        "var",
        "pol",
        "dri",
        "ne",
        "zu",
        "ço",
    ]
    words = []
    for position in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r "),
        (1004, "One"),
        (1005, "  two\u00a0WORDS É\u0301 \x1c 😀\x00 "),
        (1006, generate_prose(1006, 40_000)),
        (1007, "x" * 70_000),
        (1008, generate_prose(1008, 90)),
        (1008, generate_prose(1008, 90)),
        (1009, generate_prose(1009, 90)),
        (1009, generate_prose(1010, 90)),
        (None, generate_prose(1011, 90)),
        (None, generate_prose(1012, 90)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
