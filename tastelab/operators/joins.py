"""Skew-aware equi-joins that keep partitions balanced when a table has hot keys.

Sides within Spark's broadcast threshold are left for Spark to broadcast without a shuffle. For
larger sides, hot keys are detected from a small sample. Each hot key is salted across all shuffle
partitions in the table where it is most frequent, and replicated to each partition in the others.
Milder skew is left to adaptive query execution. The result always matches the plain join.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tastelab.frames import estimated_bytes, will_broadcast
from tastelab.functions.text import quote_name
from tastelab.operators.skew import hot_keys, null_safe_isin, get_shuffle_partitions
from tastelab.session import run_in_parallel

# Maximum lookup table size per shuffle partition for an in-memory shuffle hash join.
HASHED_BYTES_PER_PARTITION = 8 * 2**20

_SALT_COL = "_salt"
_MATCHED_COL = "_matched"
_SOURCE_PARTITION_COL = "_origin"
_BLOCK_COL = "_block"

# A table with its join type; and each hot key mapped to the index of the table with most such rows.
JoinSide = tuple[DataFrame, str]
HotKeyOwners = Mapping[Any, int]


def join_on_key(
    base: DataFrame,
    key: str,
    *,
    inner: Sequence[DataFrame] = (),
    left: Sequence[DataFrame] = (),
    aggregated_sides: bool = False,
) -> DataFrame:
    """Join tables on a shared key column; duplicate keys multiply rows and null keys never match.

    The joins share one shuffle of each table. All tables are checked for hot keys, or only ``base``
    if ``aggregated_sides`` is set.
    """
    has_key = col(key).isNotNull()
    sides = [(table.filter(has_key), "inner") for table in inner]
    sides += [(table.filter(has_key), "left") for table in left]
    tables = [table for table, _ in sides]
    if inner:
        base = base.filter(has_key)
    tables_to_sample = [base] if aggregated_sides else [base, *tables]
    owners = {} if all(map(will_broadcast, tables)) else hot_keys(tables_to_sample, key)
    return _join(base, sides, key, owners)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table with unique keys; ``how`` is inner, left, semi or anti.

    If ``rows`` cannot be sampled, as with a stream, pass a table with a similar key distribution
    as ``keys_like`` to detect hot keys from it instead.
    """
    table, owners = _prepare_lookup(
        rows if keys_like is None else keys_like, key, table
    )
    return _join(rows, [(table, how)], key, owners)


def multi_lookup_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply a ``lookup_join`` per key in sequence; ``tables`` maps join keys to lookup tables.

    All joins salt hot keys using each row's original partition ID. Using the partition from the
    previous join would concentrate those rows in fewer tasks with every join.
    """
    jobs = (partial(_prepare_lookup, rows, key, table) for key, table in tables.items())
    lookups = run_in_parallel(rows.sparkSession, *jobs)
    if any(owners for _, owners in lookups):
        rows = rows.withColumn(_SOURCE_PARTITION_COL, spark_partition_id())
    for key, (table, owners) in zip(tables, lookups, strict=True):
        rows = _join(rows, [(table, how)], key, owners)
    return rows.drop(_SOURCE_PARTITION_COL)


def block_lookup_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], n_blocks: int
) -> DataFrame:
    """Left join two wide tables like ``multi_lookup_join``, shuffling the narrow rows only once.

    Rows are partitioned into blocks by their first key. Each block receives one copy of every
    lookup row it needs, and its task builds a hash table from them. ``rows`` is scanned several
    times, so it should be materialised.
    """
    (first_key, first_table), (second_key, second_table) = tables.items()
    # Align the key types, since equal numbers of different types have different hashes.
    first_table = first_table.withColumn(
        first_key, col(first_key).try_cast(rows.schema[first_key].dataType)
    )
    jobs = (partial(hot_keys, [rows], key, n_blocks) for key in tables)
    hot_values = run_in_parallel(rows.sparkSession, *jobs)
    is_hot = {
        key: null_safe_isin(key, hot)
        for key, hot in zip(tables, hot_values, strict=True)
    }

    def to_block_id(hash_value: Column) -> Column:
        return pmod(hash_value, lit(n_blocks)).cast("int")

    # A hot key's lookup row is replicated to every block, so partition its rows by the other key.
    partition_hash = (
        when(~is_hot[first_key], xxhash64(first_key))
        .when(~is_hot[second_key], xxhash64(second_key))
        .otherwise(F.hash(first_key, second_key).cast("long") + spark_partition_id())
    )
    block_rows = rows.withColumn(_BLOCK_COL, to_block_id(partition_hash))
    blocks_by_key = block_rows.groupBy(second_key).agg(
        collect_set(_BLOCK_COL).alias(_BLOCK_COL)
    )
    tables_with_blocks = {
        first_key: first_table.withColumn(
            _BLOCK_COL, array(to_block_id(xxhash64(first_key)))
        ),
        second_key: second_table.join(blocks_by_key, second_key),
    }
    joined = block_rows.repartitionById(n_blocks, _BLOCK_COL)
    for key, table in tables_with_blocks.items():
        hot_key_blocks = when(is_hot[key], sequence(lit(0), lit(n_blocks - 1)))
        replicated = table.withColumn(
            _BLOCK_COL, explode(coalesce(hot_key_blocks, _BLOCK_COL))
        )
        build_side = replicated.repartitionById(n_blocks, _BLOCK_COL).hint(
            "shuffle_hash"
        )
        joined = joined.join(build_side, [_BLOCK_COL, key], "left")
    lookup_columns = (
        name for name in joined.columns if name not in (_BLOCK_COL, *rows.columns)
    )
    return joined.select(*rows.columns, *lookup_columns)


def _prepare_lookup(
    rows: DataFrame, key: str, table: DataFrame
) -> tuple[DataFrame, HotKeyOwners]:
    """Return the lookup table with any join hint suited to its size, and the hot keys to salt."""
    if will_broadcast(table):
        return table, {}
    # Unique keys are evenly distributed across partitions, and a hash join avoids sorting the rows.
    if estimated_bytes(table) <= HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(
        table
    ):
        table = table.hint("shuffle_hash")
    return table, hot_keys([rows], key)


def _join(
    base: DataFrame, sides: Sequence[JoinSide], key: str, owners: HotKeyOwners
) -> DataFrame:
    if owners:
        joined = _join_salted(base, sides, key, owners)
    else:
        joined = base
        for table, how in sides:
            joined = joined.join(table, key, how)
    return joined.select(
        *base.columns, *(c for c in joined.columns if c not in base.columns)
    )


def _join_salted(
    base: DataFrame, sides: Sequence[JoinSide], key: str, owners: HotKeyOwners
) -> DataFrame:
    n_salts = get_shuffle_partitions(base)
    is_hot = null_safe_isin(key, owners)

    def is_owned_by(index: int) -> Column:
        return null_safe_isin(
            key, [value for value, owner in owners.items() if owner == index]
        )

    def add_salt(table: DataFrame, index: int) -> DataFrame:
        # The row hash distributes rows from one large file; the partition ID spreads duplicates.
        # Unlike a random salt, both are deterministic when a failed task is retried.
        partition_id = (
            col(_SOURCE_PARTITION_COL)
            if _SOURCE_PARTITION_COL in table.columns
            else spark_partition_id()
        )
        atomic_columns = (
            f.name for f in table.schema if isinstance(f.dataType, AtomicType)
        )
        row_hash = F.hash(
            *(
                quote_name(name)
                for name in atomic_columns
                if name != _SOURCE_PARTITION_COL
            )
        ).cast("long")
        salts = (
            when(
                is_owned_by(index),
                array(pmod(row_hash + partition_id, lit(n_salts)).cast("int")),
            )
            .when(is_hot, sequence(lit(0), lit(n_salts - 1)))
            .otherwise(array(lit(0)))
        )
        return table.withColumn(_SALT_COL, explode(salts))

    joined = add_salt(base, 0)
    for index, (table, how) in enumerate(sides, start=1):
        side = add_salt(table, index)
        if how == "left" and index in owners.values():
            # This side is known to contain the keys it owns, so drop their unmatched replicas.
            joined = joined.join(
                side.withColumn(_MATCHED_COL, lit(True)), [key, _SALT_COL], how
            )
            joined = joined.filter(
                col(_MATCHED_COL).isNotNull() | ~is_owned_by(index)
            ).drop(_MATCHED_COL)
        else:
            joined = joined.join(side, [key, _SALT_COL], how)
    return joined.drop(_SALT_COL)
