"""Exact deduplication of long substrings across a corpus, using sparse suffix arrays.

Texts are indexed as excerpts around anchors (see ``excerpts``). Only excerpts with a repeated
anchor are extracted, and identical ones are shuffled once. Tasks sort each anchor's suffixes by
hash comparison and find shared windows from the longest common prefix (LCP) arrays. Skewed anchors
with too many distinct excerpts are split using progressively longer substrings of their windows.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tastelab.frames import union_all
from tastelab.llm.batches import Batches, slice_batches, find_run_starts, to_utf8_bytes
from tastelab.llm.excerpts import locate_excerpts, find_repeated_spans
from tastelab.llm.tables import (
    KEY_TYPE,
    document_key,
    join_annotations,
    materialise,
    text_or_empty,
)
from tastelab.operators.joins import lookup_join

# Anchors with more than MAX_VARIANTS distinct excerpts are split into blocks of offsets.
# OFFSETS_PER_SPLIT gives the block size for each round of splitting.
MAX_VARIANTS = 512
OFFSETS_PER_SPLIT = (32, 4, 1)

_POSITION_COLUMNS = ("anchor", "start", "offset", "length")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    For every row, returns ``doc_id``, the UTF-8 length ``n_bytes``, the merged ``removed`` spans
    (start, end) and the ``kept`` bytes, which may be cut mid-character. All occurrences are
    removed, including the first. Matches are found in the original input and may overlap, but
    never cross document boundaries.

    Null text is treated as empty. Duplicate rows match each other like any two documents. Rows
    with a null id are included, and other columns are ignored.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = to_utf8_bytes(batch["text"])
            removed_spans = [
                _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": list(map(len, texts)),
                    "removed": pa.array(removed_spans, _SPANS_TYPE),
                    "kept": list(map(_remove_spans, texts, removed_spans)),
                }
            )

    texts = docs.select(document_key(), text_or_empty())
    spans = collect_set(array("start", "end")).alias("spans")
    spans_by_doc = materialise(
        _find_duplicate_spans(texts, min_bytes).groupBy("key").agg(spans)
    )
    annotated = join_annotations(texts, spans_by_doc, "left").select(
        "key.doc_id", "text", "spans"
    )
    removed_field = "removed array<struct<start: long, end: long>>"
    return annotated.mapInArrow(
        deduplicate_batches, f"doc_id long, n_bytes long, {removed_field}, kept binary"
    )


def _find_duplicate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return overlapping spans (``key``, ``start``, ``end``) covering exactly the duplicate windows."""
    positions = materialise(_compute_excerpt_positions(texts, window_size))
    periodic_spans = positions.filter(col("end") > 0).select("key", "start", "end")
    repeated_anchors = (
        positions.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = lookup_join(positions, materialise(repeated_anchors), "anchor", "semi")
    candidates = materialise(
        candidates.groupBy("key").agg(
            collect_set(struct(*_POSITION_COLUMNS)).alias("places")
        )
    )
    excerpts = _split_skewed_anchors(
        _extract_excerpts(join_annotations(texts, candidates, "inner")), window_size
    )

    variants = excerpts.groupBy("anchor", "variant", "offset", "bytes").count()
    shared_spans = materialise(_find_shared_spans(variants, window_size))
    spans = lookup_join(
        excerpts.select("key", "start", "variant"), shared_spans, "variant"
    )
    bounds = (col("start") + col(col_name) for col_name in ("first", "last"))
    return periodic_spans.union(spans.select("key", *bounds))


def _compute_excerpt_positions(texts: DataFrame, window_size: int) -> DataFrame:
    def locate_in_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = enumerate(to_utf8_bytes(batch["text"]))
            if parts := [
                (i, part)
                for i, text in texts
                for part in locate_excerpts(text, window_size)
            ]:
                row_indices, positions = zip(*parts, strict=True)
                keys = batch["key"].take(
                    np.repeat(row_indices, list(map(len, positions)))
                )
                yield pa.record_batch(
                    [keys, *np.concatenate(positions).T],
                    ["key", *_POSITION_COLUMNS, "end"],
                )

    position_fields = ", ".join(f"{name} long" for name in (*_POSITION_COLUMNS, "end"))
    return texts.mapInArrow(locate_in_batches, f"key {KEY_TYPE}, {position_fields}")


def _extract_excerpts(texts_with_positions: DataFrame) -> DataFrame:
    def extract_from_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts, positions = to_utf8_bytes(batch["text"]), batch["places"]
            row_indices = np.repeat(np.arange(len(batch)), positions.value_lengths())
            anchors, starts, offsets, lengths = positions.flatten().flatten()
            extents = zip(
                row_indices.tolist(),
                starts.to_pylist(),
                lengths.to_pylist(),
                strict=True,
            )
            excerpts = [
                texts[i][start : start + length] for i, start, length in extents
            ]
            columns = [
                batch["key"].take(row_indices),
                anchors,
                starts,
                offsets,
                excerpts,
            ]
            yield pa.record_batch(
                columns, ["key", "anchor", "start", "offset", "bytes"]
            )

    schema = f"key {KEY_TYPE}, anchor long, start long, offset long, bytes binary"
    return texts_with_positions.mapInArrow(extract_from_batches, schema)


def _split_skewed_anchors(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Split skewed anchors, preserving all windows, and add a ``variant`` hash to each excerpt."""
    content = concat(
        format_string("%d:%d:", "anchor", "offset").cast("binary"), col("bytes")
    )
    variant = base64(unhex(sha2(content, 256)))
    parts = []
    excerpts = materialise(excerpts.withColumn("variant", variant))
    for n_offsets in OFFSETS_PER_SPLIT:
        variant_counts = excerpts.groupBy("anchor").agg(
            count_distinct("variant").alias("n_variants")
        )
        skewed = materialise(
            variant_counts.filter(col("n_variants") > MAX_VARIANTS).select("anchor")
        )
        if skewed.isEmpty():
            break
        parts.append(lookup_join(excerpts, skewed, "anchor", "anti"))
        splits = _split_excerpts(
            lookup_join(excerpts, skewed, "anchor", "semi"),
            min(n_offsets, window_size),
            window_size,
        )
        excerpts = materialise(splits.withColumn("variant", variant))
    return union_all([*parts, excerpts])


def _split_excerpts(excerpts: DataFrame, n_offsets: int, window_size: int) -> DataFrame:
    """Emit one excerpt per block of anchor offsets, rekeyed by the substring its windows share."""
    offset = col("offset")
    min_offset = window_size - (F.length("bytes") - offset)
    blocks = sequence(min_offset - min_offset % n_offsets, offset, lit(n_offsets))
    low = greatest("block", min_offset)
    high = least(col("block") + n_offsets - 1, offset)
    common_substring = substring(
        "bytes", offset - col("block") + 1, window_size - n_offsets + 1
    )
    return excerpts.withColumn("block", explode(blocks)).select(
        "key",
        xxhash64("anchor", "block", common_substring).alias("anchor"),
        (col("start") + offset - high).alias("start"),
        high.alias("offset"),
        substring("bytes", offset - high + 1, high - low + window_size).alias("bytes"),
    )


def _find_shared_spans(variants: DataFrame, window_size: int) -> DataFrame:
    """Return the duplicate byte range [``first``, ``last``) of each partly or fully repeated variant."""

    def compare_variants(batches: Batches) -> Batches:
        for batch in _rebatch_by_anchor(slice_batches(batches, "bytes")):
            excerpts = batch["bytes"].to_pylist()
            offsets = batch["offset"].to_numpy()
            group_sizes = np.diff(
                find_run_starts(batch["anchor"].to_numpy()), append=len(batch)
            )
            starts, ends = find_repeated_spans(
                excerpts, offsets, group_sizes, window_size
            )
            has_duplicates = batch["count"].to_numpy() > 1
            starts = np.where(has_duplicates, 0, starts)
            ends = np.where(has_duplicates, list(map(len, excerpts)), ends)
            spans = pa.record_batch(
                {"variant": batch["variant"], "first": starts, "last": ends}
            )
            yield spans.filter(starts < ends)

    partitioned = variants.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        compare_variants, "variant string, first long, last long"
    )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(batch["anchor"].to_numpy())[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    gaps = pairwise([(0, 0), *runs, (len(text), len(text))])
    return b"".join(text[end:start] for (_, end), (start, _) in gaps)
