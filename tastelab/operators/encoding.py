"""Feature assembly and label encoding for model inputs."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc,
    assert_true,
    col,
    count,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    nullifzero,
)

from tastelab.frames import collect_with_limit
from tastelab.functions.text import quote_name
from tastelab.operators.joins import lookup_join
from tastelab.operators.ordering import add_row_numbers

MAX_CLASSES = 10_000

# How to handle a row that cannot be encoded.
InvalidValuePolicy = Literal["fail", "skip", "keep"]


def _check_policy(policy: str) -> None:
    if policy not in get_args(InvalidValuePolicy):
        raise ValueError(
            f"expected one of {get_args(InvalidValuePolicy)}, not {policy!r}"
        )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{quote_name(column)} IS NOT NULL" for column in columns))


def assemble_features(
    df: DataFrame, columns: Sequence[str], on_null: InvalidValuePolicy = "skip"
) -> DataFrame:
    """Combine the columns into a ``features`` array of doubles.

    ``on_null`` controls rows with a null feature: raise an error ('fail'), drop the row ('skip'),
    or keep the null in the array ('keep').
    """
    _check_policy(on_null)
    features = expr(f"array({', '.join(f'double({quote_name(c)})' for c in columns)})")
    if on_null == "skip":
        df = df.filter(is_complete(columns))
    elif on_null == "fail":
        message = f"a row has a null among the features {', '.join(columns)}"
        df = df.filter(assert_true(is_complete(columns), message).isNull())
    return df.withColumn("features", features)


def _count_categories(df: DataFrame, category: str) -> tuple[DataFrame, list[Column]]:
    counts = (
        df.dropna(subset=category).groupBy(category).agg(count("*").alias("n_rows"))
    )
    return counts, [desc("n_rows"), asc(category)]


def fit_label_index(df: DataFrame, category: str) -> DataFrame:
    """Assign each non-null category a zero-based ``label``, by descending ``n_rows``, then name."""
    index, _ = add_row_numbers(*_count_categories(df, category), "label")
    return index.select(category, col("label").cast("int"), "n_rows")


def get_class_names(df: DataFrame, category: str) -> list[str]:
    """Collect the categories in label order, for models that need the full class list."""
    counts, order = _count_categories(df, category)
    return [
        row[0]
        for row in collect_with_limit(counts.orderBy(*order), MAX_CLASSES, "classes")
    ]


def encode_label(category: str, class_names: Sequence[str]) -> Column:
    """Return a category's zero-based index in ``class_names``, or null if it is not present."""
    position = array_position(
        lit(list(class_names)).cast("array<string>"), col(category)
    )
    return (nullifzero(position) - 1).cast("int")


def apply_label_index(
    df: DataFrame,
    index: DataFrame,
    category: str,
    on_unseen: InvalidValuePolicy = "fail",
) -> DataFrame:
    """Add each row's ``label`` from a fitted label index.

    ``on_unseen`` controls null or unseen categories: raise an error ('fail'), drop the row
    ('skip'), or assign the next unused label ('keep').
    """
    _check_policy(on_unseen)
    how = "inner" if on_unseen == "skip" else "left"
    labelled = lookup_join(df, index.select(category, "label"), category, how)
    if on_unseen == "keep":
        return labelled.fillna(index.count(), "label")
    if on_unseen == "fail":
        message = format_string("no label for %s %s", lit(category), category)
        return labelled.filter(assert_true(isnotnull("label"), message).isNull())
    return labelled
