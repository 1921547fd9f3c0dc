"""Benchmark contamination detection using size-partitioned MinHash (Zhu et al., 2016).

A short item and a long document containing it have near-zero Jaccard similarity. Items are
therefore partitioned by shingle count, and each size partition is compared with overlapping
document windows of twice its size. This converts the containment threshold into a lower bound on
similarity, which determines the partition's number of MinHash bands. Candidates are verified by
computing the exact fraction of the item's shingle strings that occur in the whole document.

Boilerplate would pair every document containing it with every item containing it. Frequent
shingles are therefore excluded from the bands, up to half the number an item needs to match, and
extra bands compensate for the lost recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from tastelab.llm.batches import Batches, slice_batches, to_utf8_bytes
from tastelab.llm.bloom import build_bloom_filter, may_contain
from tastelab.llm.tables import (
    KEY_TYPE,
    document_key,
    join_annotations,
    to_keyed_rows,
    materialise,
    text_or_empty,
)
from tastelab.operators.joins import join_on_key, lookup_join

SHINGLE_BATCH_SIZE = 8_192
# Shingles that occur in more items than this are treated as boilerplate.
MAX_ITEMS_PER_SHINGLE = 8

_ITEM_SCHEMA = "item_id long, size long, hashes array<long>, shingles array<string>"
_CANDIDATE_SCHEMA = f"key {KEY_TYPE}, shingles array<string>, bands array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SEPARATORS_TO_SPACES = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for matching benchmark items by shingle containment.

    A document matches an item if it contains at least ``threshold`` of the item's distinct word
    shingles. ``miss_rate`` bounds the probability that MinHash misses a matching passage.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9

    def n_bands(self, size: int) -> int:
        """Return the number of single-hash bands for items with over ``size / 2`` shingles."""
        min_size = size // 2 + 1
        min_overlap = self.threshold * min_size
        min_similarity = min_overlap / 2 / (2 * size + min_size - min_overlap)
        return math.ceil(math.log(self.miss_rate) / math.log(1 - min_similarity))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item in a document.

    Words are lowercased runs of letters and digits. A text shorter than the shingle width forms a
    single shingle, so it only matches a text with exactly the same words. Null and empty texts
    never match. Null ids are preserved, duplicate rows count once, and other columns are ignored.
    """
    return _find_matches(docs, benchmark, config).select(
        "key.doc_id", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns and duplicates."""
    contaminated = materialise(
        _find_matches(docs, benchmark, config).select("key").distinct()
    )
    return join_annotations(to_keyed_rows(docs), contaminated, "anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    items = _shingle_items(benchmark, config.shingle_words)
    items = materialise(items.withColumn("item", monotonically_increasing_id()))
    doc_sketches = materialise(_sketch_documents(docs, items, config))

    band = explode("bands").alias("band")
    shingle = explode("shingles").alias("shingle")
    band_index = materialise(_index_items(items, config))
    collisions = join_on_key(
        doc_sketches.select("key", band), "band", inner=[band_index]
    )
    candidates = materialise(collisions.select("key", "item").distinct())

    item_info = items.select(
        "item", "item_id", "shingles", F.size("shingles").alias("n_shingles")
    )
    keys = ["key", "item", "item_id", "n_shingles"]
    item_shingles = lookup_join(candidates, item_info, "item").select(*keys, shingle)
    overlap = item_shingles.join(
        doc_sketches.select("key", shingle).distinct(), ["key", "shingle"]
    )
    scores = overlap.groupBy(*keys).agg(
        (count("*") / col("n_shingles")).alias("containment")
    )
    return scores.filter(col("containment") >= config.threshold)


def _shingle_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Compute each item's distinct shingles, their hashes and its size partition."""

    def shingle_item(item_id: int | None, words: list[bytes]) -> tuple:
        hashes = _hash_shingles(words, width)
        shingles = _build_shingles(words, range(len(hashes)), width)
        size = 1 << (len(shingles) - 1).bit_length()
        return item_id, size, np.unique(hashes).view(np.int64), shingles

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            rows = zip(
                batch["item_id"].to_pylist(), _tokenize(batch["text"]), strict=True
            )
            if records := [
                shingle_item(item_id, words) for item_id, words in rows if words
            ]:
                ids, *other_columns = zip(*records, strict=True)
                columns = [pa.array(ids, pa.int64()), *map(pa.array, other_columns)]
                yield pa.record_batch(
                    columns, ["item_id", "size", "hashes", "shingles"]
                )

    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    return items.mapInArrow(shingle_batches, _ITEM_SCHEMA)


def _index_items(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Build the ``(item, band)`` LSH index, excluding each item's most frequent boilerplate."""
    postings = items.select("item", explode("hashes").alias("hash"))
    frequent = materialise(
        postings.groupBy("hash").count().filter(col("count") > MAX_ITEMS_PER_SHINGLE)
    )
    ranked = sort_array(collect_list(struct("count", "hash")), asc=False)["hash"]
    boilerplate = (
        lookup_join(postings, frequent, "hash")
        .groupBy("item")
        .agg(ranked.alias("stock"))
    )

    def compute_bands(
        size: int, hashes: list[int], stock: list[int] | None
    ) -> np.ndarray:
        is_indexed = ~np.isin(
            hashes, (stock or [])[: int(config.threshold / 2 * len(hashes))]
        )
        unsigned = np.array(hashes).view(np.uint64)
        minhashes = next(
            _compute_block_minhashes(unsigned, is_indexed, size, config.n_bands(size))
        )
        return minhashes[minhashes & 1 == 1].view(np.int64)

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            bands = [
                compute_bands(**row) for row in batch.drop_columns("item").to_pylist()
            ]
            yield pa.record_batch({"item": batch["item"], "bands": bands})

    item_hashes = items.select("item", "size", "hashes").join(
        boilerplate, "item", "left"
    )
    sketches = item_hashes.mapInArrow(sketch_batches, "item long, bands array<long>")
    return sketches.select("item", explode("bands").alias("band"))


def _sketch_documents(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Compute each document's bands and shingles, pruning those that cannot match any item.

    Pruning uses a Bloom filter of all item shingles, so false positives only add candidates.
    """
    sizes = items.agg(collect_set("size")).first()[0]
    min_overlap = math.floor(config.threshold * (min(sizes, default=0) // 2 + 1))
    bloom = build_bloom_filter(items.select(explode("hashes").alias("hash")))

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            row_indices, shingles, bands = [], [], []
            for row_index, words in enumerate(_tokenize(batch["text"])):
                hashes = _hash_shingles(words, config.shingle_words)
                is_shared = may_contain(bloom.value, hashes)
                if np.count_nonzero(is_shared) < max(1, min_overlap):
                    continue
                doc_bands = [
                    _compute_window_bands(hashes, is_shared, n, config.n_bands(n))
                    for n in sizes
                ]
                row_indices.append(row_index)
                shingles.append(
                    _build_shingles(
                        words, np.flatnonzero(is_shared), config.shingle_words
                    )
                )
                bands.append(np.concatenate(doc_bands).view(np.int64))
            if row_indices:
                keys = batch["key"].take(row_indices)
                yield pa.record_batch(
                    {"key": keys, "shingles": shingles, "bands": bands}
                )

    texts = docs.select(document_key(), text_or_empty())
    return texts.mapInArrow(sketch_batches, _CANDIDATE_SCHEMA)


def _tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return (
        text.translate(_ASCII_SEPARATORS_TO_SPACES).split()
        for text in to_utf8_bytes(cleaned)
    )


def _build_shingles(
    words: list[bytes], starts: range | np.ndarray, width: int
) -> list[str]:
    return sorted(
        {b" ".join(words[start : start + width]).decode() for start in starts}
    )


def _hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for n_words in range(1, min(width, len(words))):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[n_words:]
    return hashes


def _compute_block_minhashes(
    hashes: np.ndarray, is_shared: np.ndarray, block_size: int, n_bands: int
) -> Iterator[np.ndarray]:
    """Yield batches of MinHash signatures, with one signature per ``block_size`` shingles.

    Each size partition uses its own permutations. The lowest bit of each MinHash value flags
    whether it came from a shared shingle.
    """
    multipliers = (
        np.random.SeedSequence(block_size).generate_state(n_bands, np.uint64) | 1
    )
    batch_size = max(block_size, SHINGLE_BATCH_SIZE)
    for start in range(0, len(hashes), batch_size):
        batch_slice = slice(start, start + batch_size)
        permuted = (
            hashes[batch_slice, None] * (multipliers << 1)
            | is_shared[batch_slice, None]
        )
        yield np.minimum.reduceat(permuted, np.arange(0, len(permuted), block_size))


def _compute_window_bands(
    hashes: np.ndarray, is_shared: np.ndarray, block_size: int, n_bands: int
) -> np.ndarray:
    """Return the MinHash values that come from shared shingles, over sliding two-block windows.

    Any ``block_size`` consecutive shingles fall entirely within at least one window.
    """
    bands, last_block = [], None
    for blocks in _compute_block_minhashes(hashes, is_shared, block_size, n_bands):
        lagged = np.concatenate(
            [blocks[:1] if last_block is None else last_block, blocks[:-1]]
        )
        minhashes = np.minimum(lagged, blocks)
        last_block = blocks[-1:]
        bands.append(np.unique(minhashes[minhashes & 1 == 1]))
    return np.unique(np.concatenate(bands))
