"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints within
the maximum distance nearly match in at least one segment, so probing a small Hamming ball around
each segment finds every candidate pair. Candidates are then filtered by full Hamming distance.
Fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tastelab.frames import union_all
from tastelab.llm.batches import Batches, slice_batches, to_utf8_bytes
from tastelab.llm.components import connected_components
from tastelab.llm.tables import (
    KEY_TYPE,
    document_key,
    join_annotations,
    to_keyed_rows,
    materialise,
    text_or_empty,
)
from tastelab.operators.joins import lookup_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
# Buckets with more probes than this are split on additional fingerprint bits.
MAX_BUCKET = 1_024


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``key`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. Text shorter than ``shingle_words``
    forms a single shingle; null or blank text has fingerprint zero.
    """

    def hash_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes = b"".join(
                _compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": np.frombuffer(hashes, "i8")}
            )

    texts = docs.select(document_key(), text_or_empty())
    return texts.mapInArrow(hash_texts, f"key {KEY_TYPE}, fingerprint long")


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, n_segments: int = 2
) -> DataFrame:
    """Given distinct fingerprints, return all pairs ``a`` < ``b`` within ``max_distance`` bits.

    Each fingerprint has a bounded number of such neighbours. No probes are dropped: oversized
    buckets are split repeatedly until they are small enough.
    """
    probes = fingerprints.select(
        "fingerprint", inline(_build_hamming_balls(max_distance, n_segments))
    )
    # When two fingerprints differ within a segment, probing in one direction is enough.
    probes = probes.filter(
        col("fingerprint").bitwiseXOR(col("flip")) <= col("fingerprint")
    )
    pair_dfs = []
    while True:
        probe_key = col("fingerprint").bitwiseXOR(col("flip")).bitwiseAND(col("mask"))
        probes = probes.withColumn("bucket", xxhash64("mask", probe_key))
        bucket_sizes = (
            probes.filter(bit_count("mask") < FINGERPRINT_BITS - max_distance)
            .groupBy("bucket")
            .count()
        )
        hot_buckets = materialise(
            bucket_sizes.filter(col("count") > MAX_BUCKET).select("bucket")
        )
        if hot_buckets.isEmpty():
            return union_all(
                [*pair_dfs, _find_matches(probes, max_distance)]
            ).distinct()
        pair_dfs.append(
            _find_matches(
                lookup_join(probes, hot_buckets, "bucket", "anti"), max_distance
            )
        )
        probes = materialise(
            _refine_buckets(
                lookup_join(probes, hot_buckets, "bucket", "semi"), max_distance
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's lowest id).

    Produces one row per input row, including duplicates. Null and empty texts have fingerprint zero
    and are matched as usual. Rows with a null id are also matched; a group with only null ids has a
    null ``component_id``. Other columns are ignored.
    """
    assignments = _assign_representatives(docs, shingle_words, max_distance)
    return assignments.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate group, with all columns.

    Ties on id are broken by text hash, and only one copy of an exact duplicate is kept.
    """
    is_representative = (col("key") == col("leader")).alias("is_leader")
    key_counts = (
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy("key", is_representative)
        .count()
    )
    duplicate_keys = materialise(
        key_counts.filter(~col("is_leader") | (col("count") > 1))
    )
    deduplicated = join_annotations(to_keyed_rows(docs), duplicate_keys, "anti").select(
        "row"
    )
    if not (duplicate_representatives := duplicate_keys.filter("is_leader")).isEmpty():
        rows = join_annotations(
            to_keyed_rows(docs), materialise(duplicate_representatives), "semi"
        )
        # Partition by the key's fields so the join can still split a skewed key; each task then
        # shuffles only one copy of a row to this window.
        window = Window.partitionBy("key.doc_id", "key.text_hash")
        row_number = F.row_number().over(
            window.orderBy(xxhash64(col("row").cast("string")))
        )
        deduplicated = deduplicated.union(
            rows.withColumn("copy", row_number).filter(col("copy") == 1).select("row")
        )
    return deduplicated.select("row.*")


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the minimum key in its group)."""
    fingerprints = materialise(compute_fingerprints(docs, shingle_words))
    aggregations = _min_key("key").alias("first"), count("*").alias("n_rows")
    distinct = materialise(fingerprints.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(find_hamming_pairs(distinct, max_distance))

    with_components = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = with_components.filter(
        col("component").isNotNull() | (col("n_rows") > 1)
    )
    grouped = materialise(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = materialise(
        grouped.groupBy("component").agg(_min_key("first").alias("leader"))
    )
    lookup = materialise(
        lookup_join(grouped, representatives, "component").select(
            "fingerprint", "leader"
        )
    )
    assignments = lookup_join(fingerprints, lookup, "fingerprint", "left")
    return assignments.withColumn("leader", coalesce("leader", "key"))


def _min_key(key: str) -> Column:
    return F.min(struct(col(f"{key}.doc_id").isNull(), key))[key]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = max(1, min(shingle_words, len(words)))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + n : start + n + SHINGLE_BATCH_SIZE]
            for n in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_hamming_balls(max_distance: int, n_segments: int) -> Column:
    """Build an array pairing each segment's ``mask`` with every bit ``flip`` within its radius."""

    def generate_probes() -> Iterator[tuple[int, int]]:
        for segment, positions in enumerate(
            np.array_split(range(FINGERPRINT_BITS), n_segments)
        ):
            bits = [1 << int(position) for position in positions]
            # Exceeding the radius in every segment requires more than max_distance differing bits.
            for n_flipped in range((max_distance - segment) // n_segments + 1):
                yield from (
                    (sum(bits), sum(flipped))
                    for flipped in combinations(bits, n_flipped)
                )

    signed_probes = np.array(list(generate_probes()), np.uint64).view(np.int64)
    structs_sql = ", ".join(
        f"named_struct('mask', {mask}L, 'flip', {flip}L)"
        for mask, flip in signed_probes
    )
    return expr(f"array({structs_sql})")


def _find_matches(probes: DataFrame, max_distance: int) -> DataFrame:
    index = probes.filter(col("flip") == 0).select(
        "bucket", col("fingerprint").alias("found")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("found")))
    is_canonical_pair = (col("flip") != 0) | (col("found") < col("fingerprint"))
    matches = probes.join(index, "bucket").filter(
        distance.between(1, max_distance) & is_canonical_pair
    )
    pair_cols = "fingerprint", "found"
    return matches.select(least(*pair_cols).alias("a"), greatest(*pair_cols).alias("b"))


def _refine_buckets(probes: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by extending each mask with disjoint subsets of its unmasked bits.

    With ``max_distance + 1`` subsets, near-duplicate fingerprints must match on at least one.
    """
    n_parts = max_distance + 1
    unmasked = expr(
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), position -> getbit(mask, position) = 0)"
    )

    def extend_mask(part: int) -> Column:
        positions = F.filter(unmasked, lambda _, index: index % n_parts == part)
        bits = transform(positions, lambda n: call_function("shiftleft", expr("1L"), n))
        return aggregate(bits, "mask", lambda mask, bit: mask.bitwiseOR(bit))

    masks = explode(array(*map(extend_mask, range(n_parts))))
    return probes.select("fingerprint", "flip", masks.alias("mask"))
