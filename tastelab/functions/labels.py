"""Column expressions for class labels, predictions and deterministic train/test splits."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

NUM_BUCKETS = 1000
TRAIN, TEST = "train", "test"


def binary_label(category: Column, positive_class: str) -> Column:
    """Return 1 if the category equals ``positive_class``, otherwise 0 (including for null)."""
    return category.eqNullSafe(positive_class).cast("int")


def binarize(score: Column, threshold: float) -> Column:
    """Return 1 if the score exceeds the threshold, otherwise 0. Null scores stay null."""
    return (score > threshold).cast("int")


def hash_bucket(seed: int, *keys: str) -> Column:
    """Return a key's bucket: the first eight hex digits of the MD5 of ``seed:key``, modulo 1000.

    The bucket depends only on the seed and key, so it is stable across runs, partitionings and
    engines.
    """
    digest = md5(concat_ws(":", lit(str(seed)), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS


def in_hash_sample(fraction: float, seed: int, *keys: str) -> Column:
    """Return whether a key is in a deterministic sample of ``fraction`` of all keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return hash_bucket(seed, *keys) < round(fraction * NUM_BUCKETS)


def split_name(train_condition: Column) -> Column:
    """Return 'train' if the condition is true, otherwise 'test'."""
    return when(train_condition, TRAIN).otherwise(TEST)


def is_train() -> Column:
    """Return whether ``split`` assigns the row to the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether ``split`` assigns the row to the test set."""
    return col("split") == TEST


@dataclass(frozen=True)
class HashSplit:
    """A deterministic train/test split that always assigns rows with one key to the same set."""

    keys: tuple[str, ...]
    train_share: float
    seed: int

    def column(self) -> Column:
        """Return each row's split, 'train' or 'test'."""
        return split_name(in_hash_sample(self.train_share, self.seed, *self.keys))
