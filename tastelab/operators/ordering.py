"""Rankings, row numbers and running totals that avoid a single-partition sort.

The input is range-partitioned by its sort order and checkpointed, which keeps the partitions stable
even if an executor is lost. Only one row of totals per partition is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import LongType, StructField, StructType

from tastelab.frames import collect_with_limit, create_local_dataframe
from tastelab.functions.aggregates import total
from tastelab.storage import checkpoint

MAX_RANGES = 1_000_000

_RANGE_COL = "_range"

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_no``.

    Each task keeps only its local top ``n``, and the ranking window sees at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers and return the result with its row count.

    Rows that tie on ``order_by`` share a partition, so the sort key should be nearly unique.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        partitioned.withColumns(
            {
                _RANGE_COL: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    range_stats = partitioned.groupBy(_RANGE_COL).agg(F.min(output_col), count("*"))
    offsets, n_rows = {0: 0}, 0
    for range_id, first_id, size in sorted(
        collect_with_limit(range_stats, MAX_RANGES, "ranges")
    ):
        offsets[range_id] = n_rows - first_id
        n_rows += size
    offsets_sql = ", ".join(
        f"{offsets.get(range_id, 0)}L" for range_id in range(max(offsets) + 1)
    )
    offset = expr(f"array({offsets_sql})[{_RANGE_COL}]")
    return (
        partitioned.withColumn(output_col, col(output_col) + offset).drop(_RANGE_COL),
        n_rows,
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>`` and ``overall_<column>`` totals for integer columns.

    The running total includes the current row. Both totals are computed per ``within`` group.
    Groups may be of any size but must be few, and ``order_by`` must be unique within each group.
    """
    n_group_cols = len(within)
    partitioned = df.repartitionByRange(*within, *order_by)
    partitioned = checkpoint(partitioned.withColumn(_RANGE_COL, spark_partition_id()))
    sums = partitioned.groupBy(*within, _RANGE_COL).agg(
        *(total(column) for column in columns)
    )
    range_sums = sorted(
        collect_with_limit(sums, MAX_RANGES, "ranges"), key=lambda row: row[_RANGE_COL]
    )

    totals = defaultdict(lambda: [0] * len(columns))
    offset_rows = []
    for row in range_sums:
        group = row[:n_group_cols]
        offset_rows.append((*group, row[_RANGE_COL], *totals[group]))
        totals[group] = [
            a + b for a, b in zip(totals[group], row[n_group_cols + 1 :], strict=True)
        ]

    keys = [*within, _RANGE_COL]
    temp_fields = [
        StructField(f"_of_{key}", partitioned.schema[key].dataType) for key in keys
    ]
    temp_fields += [StructField(f"_before_{column}", LongType()) for column in columns]
    overall_fields = [
        StructField(f"overall_{column}", LongType()) for column in columns
    ]
    offsets = create_local_dataframe(
        df.sparkSession,
        [
            (*offset_row, *totals[offset_row[:n_group_cols]])
            for offset_row in offset_rows
        ],
        StructType(temp_fields + overall_fields),
    )
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{c}": col(f"_before_{c}") + F.sum(c).over(window) for c in columns
    }
    joined = partitioned.join(broadcast(offsets), join_condition)
    return joined.withColumns(running_totals).drop(
        _RANGE_COL, *(field.name for field in temp_fields)
    )
