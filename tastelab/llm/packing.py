"""Bin-pack document pieces into training sequences, using exact fits to reduce their number.

The corpus is packed globally. Spark computes a histogram of piece lengths (at most ``capacity``
rows), the plan is built from that histogram, and each piece is assigned to a slot by its rank in
length order. Ranking is spread across many tasks even when one length is very common.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from tastelab.frames import collect_with_limit, create_local_dataframe
from tastelab.llm.packing_plan import Layout, plan_layouts
from tastelab.operators.ordering import add_row_numbers
from tastelab.storage import materialize

_SLOT_SCHEMA = "length long, first_sequence long, first_offset long, each long, low long, high long"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Duplicate rows
    and rows with null ids are packed too; pieces of equal length are assigned in id order. A null
    or non-positive length gives nulls in both new columns, and a length above ``capacity`` raises
    an error. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are kept.
    """
    columns = [
        "length",
        "doc_id",
        "piece",
        monotonically_increasing_id().alias("row_no"),
    ]
    df = materialize(
        pieces.drop("sequence_id", "offset").select(*columns, struct("*").alias("row"))
    )
    has_tokens = coalesce(col("length") > 0, lit(False))
    histogram = df.filter(has_tokens).groupBy("length").count()
    counts = dict(
        map(tuple, collect_with_limit(histogram, capacity, "different lengths"))
    )
    if max(counts, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(counts)} tokens does not fit into {capacity}"
        )

    slots = create_local_dataframe(
        df.sparkSession, _iter_slots(plan_layouts(counts, capacity)), _SLOT_SCHEMA
    )
    ranked, _ = add_row_numbers(
        df, [~has_tokens, "length", "doc_id", "piece", "row_no"], "rank"
    )
    is_in_slot = (ranked.length == slots.length) & col("rank").between(
        slots.low, slots.high
    )
    position = col("rank") - slots.low
    return ranked.join(broadcast(slots), is_in_slot, "left").select(
        "row.*",
        (slots.first_sequence + call_function("div", position, slots.each)).alias(
            "sequence_id"
        ),
        (slots.first_offset + position % slots.each * slots.length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per layout and length, with its position and inclusive range of ranks."""
    slots, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, count in layout.lengths.items():
            slots.append(
                (length, first_sequence, offset, count, count * layout.repeats)
            )
            offset += length * count
        first_sequence += layout.repeats
    rank = 0
    for *slot, n_pieces in sorted(slots):
        yield *slot, rank, rank + n_pieces - 1
        rank += n_pieces
