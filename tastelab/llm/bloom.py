"""A blocked Bloom filter over 64-bit hashes, built with Spark and probed with NumPy in tasks.

All bits for a hash are stored in one 64-bit word, so each probe needs a single memory read.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Cap the filter at 32 MB. Larger inputs increase the false positive rate instead.
MAX_WORDS = 2**22
WORD_SHIFT = 42
BIT_SHIFTS = (24, 30, 36)


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build a Bloom filter from the ``hash`` column and broadcast it as an array of words."""
    n_words = min(MAX_WORDS, 1 << (4 * hashes.count()).bit_length())
    word_index = (shiftrightunsigned("hash", WORD_SHIFT) % n_words).alias("word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in BIT_SHIFTS
    )
    word_masks = (
        hashes.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    hashes = hashes.view(np.int64)
    word = words[(hashes >> WORD_SHIFT) & (len(words) - 1)]
    all_bits_set = 1
    for shift in BIT_SHIFTS:
        all_bits_set = all_bits_set & (word >> ((hashes >> shift) & 63))
    return all_bits_set.astype(bool)
