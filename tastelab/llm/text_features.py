"""Surface-level text quality features for any language with space-delimited words."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tastelab.arrays import as_lists

# Each byte class yields one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_lines",
    "shortness",
)
# Added to the denominator of word ratios, since one repeat in a very short text is a weak signal.
WORD_COUNT_SMOOTHING = 10

_BYTE_CLASS_MATRIX = np.array(
    [[n in byte_class for n in range(256)] for byte_class in BYTE_CLASSES.values()],
    float,
)


def text_features(text: Column) -> Column:
    """Compute features over a full, non-null text, in ``FEATURE_NAMES`` order, each in [0, 1]."""

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [
            _compute_features(text.as_py()) for text in texts.cast(pa.large_binary())
        ]
        # The square root spreads out small ratios, where most of these signals start to matter.
        return as_lists(np.sqrt(rows).reshape(len(rows), len(FEATURE_NAMES)))

    return features(text)


def _compute_features(text: bytes) -> list[float]:
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    lines = list(filter(None, text.splitlines()))
    word_counts = Counter(words)
    n_words = max(1, len(words))
    return [
        *(_BYTE_CLASS_MATRIX @ histogram / max(1, len(text))),
        (max(word_counts.values(), default=1) - 1) / (n_words + WORD_COUNT_SMOOTHING),
        # Vocabulary grows as a power of length (Heaps' law), so this does not penalise long texts.
        1 - math.log1p(len(word_counts)) / math.log1p(n_words),
        sum(map(bytes.__eq__, words, words[1:])) / (n_words + WORD_COUNT_SMOOTHING),
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        1 / n_words,
    ]
