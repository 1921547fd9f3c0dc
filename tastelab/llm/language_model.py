"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are lower-cased (ASCII only), split on ASCII whitespace and terminated with an end token.
The hidden states emit symbols: each common token has its own symbol, and all others are bucketed
by their last two bytes. Within a symbol, token probabilities use add-one smoothing, with all unseen
tokens treated as a single token of count zero. This covers the whole vocabulary while bounding the
size of the matrices that Baum-Welch trains. Only the counts of the most frequent tokens are
broadcast; the remaining tokens cannot be hot keys and are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tastelab.llm.batches import (
    Batches,
    as_binary_array,
    sizes_to_offsets,
    slice_batches,
    sum_partition_vectors,
)
from tastelab.llm.hidden_markov import HiddenMarkov
from tastelab.llm.tables import doc_id, materialise, text_or_empty

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
NUM_SUFFIX_BUCKETS = 1_021
MAX_SYMBOLS = 16_384
MIN_SYMBOL_COUNT = 5
MAX_BROADCAST_TOKENS = 2**18
MAX_BROADCAST_TOKEN_BYTES = 64
SYMBOL_BATCH_BYTES = 2**20

_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, symbols binary, n_tokens long, log_counts double,"
    " log_shares double, n_listed long, unlisted array<string>"
)


@dataclass(frozen=True)
class BaumWelchConfig:
    """Hyperparameters for Baum-Welch training.

    ``smoothing`` is the mean pseudocount per symbol that shrinks each state's emissions towards
    the corpus frequencies. ``staying`` is the initial self-transition weight: with a high value
    the states learn languages and styles, and with a low value they learn word order.
    """

    n_states: int = 8
    iterations: int = 6
    smoothing: float = 0.1
    staying: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """Token counts, a symbol lookup table for frequent tokens, and smoothed totals per symbol."""

    counts: DataFrame
    listed: pa.Table
    symbol_totals: np.ndarray
    n_tokens: int
    n_distinct: int


def score_texts(
    docs: DataFrame, held_out: Column, config: BaumWelchConfig = BaumWelchConfig()
) -> tuple[DataFrame, HiddenMarkov]:
    """Train on all rows that are not ``held_out``, and return every row's scores and the model.

    The columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram baseline),
    ``score`` (log10 probability under the model) and the model's ``perplexity``.

    A null or empty text contains only the end token. Rows with a null ``held_out`` are scored but
    excluded from training. Duplicate rows are counted and scored separately, and other columns are
    ignored. If there is no training data, all symbols are equally likely.
    """
    texts = docs.select(doc_id(), held_out.alias("held_out"), text_or_empty())
    vocabulary = _count_tokens(texts.filter(~col("held_out")).select("text"))
    encoded = _encode(texts, vocabulary).withColumn(
        "row_no", monotonically_increasing_id()
    )
    # Sort so that texts of similar length are batched together for forward-backward.
    encoded = materialise(encoded.sortWithinPartitions("n_tokens"))
    model = _train(
        encoded.filter(~col("held_out")).select("symbols"), vocabulary, config
    )

    unmatched_tokens = encoded.select("row_no", explode("unlisted").alias("token"))
    joined_counts = (
        unmatched_tokens.join(vocabulary.counts, "token")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_joined"), F.sum(log10(col("count") + 1)).alias("joined")
        )
    )
    scored = _compute_log_likelihoods(encoded.drop("unlisted"), model).join(
        joined_counts, "row_no", "left"
    )
    log_counts = col("log_counts") + zeroifnull("joined")
    unigram_total = lit(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    score = col("log_likelihood") + log_counts - col("log_shares")
    scores = scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + zeroifnull("n_joined")).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log10(unigram_total)).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
    return scores, model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting yields END_TOKEN after a trailing space, and only END_TOKEN for an empty text.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def _get_suffix_symbols(tokens: pa.Array) -> np.ndarray:
    """Map each token to a suffix bucket symbol based on its last two bytes."""
    padded = pc.ascii_lpad(tokens, 2).cast(pa.binary())
    suffixes = pc.binary_slice(padded, -2, 2**31).cast(pa.binary(2))
    return suffixes.view(pa.uint16()).to_numpy().astype(np.int32) % NUM_SUFFIX_BUCKETS


def _count_tokens(texts: DataFrame) -> _Vocabulary:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, counts = _tokenize(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch(
                {
                    "token": tokens,
                    "ending": _get_suffix_symbols(tokens),
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_batch_tokens, "token string, ending int, count long"
    )
    counts = materialise(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in suffix_stats.columns
    )

    top_tokens = _get_most_frequent_tokens(counts)
    symbols = top_tokens["ending"].to_numpy().copy()
    weights = top_tokens["count"].to_numpy() + 1
    n_common = min(
        MAX_SYMBOLS - NUM_SUFFIX_BUCKETS, np.count_nonzero(weights > MIN_SYMBOL_COUNT)
    )
    bucket_totals = 1 + np.bincount(buckets, n_tokens + n_distinct, NUM_SUFFIX_BUCKETS)
    bucket_totals = bucket_totals - np.bincount(
        symbols[:n_common], weights[:n_common], NUM_SUFFIX_BUCKETS
    )
    symbols[:n_common] = NUM_SUFFIX_BUCKETS + np.arange(n_common)
    top_tokens = top_tokens.drop("ending").append_column("symbol", pa.array(symbols))
    totals = np.concatenate([bucket_totals, weights[:n_common]])
    return _Vocabulary(
        counts, top_tokens, totals, int(n_tokens.sum()), int(n_distinct.sum())
    )


def _get_most_frequent_tokens(counts: DataFrame) -> pa.Table:
    """Return up to ``MAX_BROADCAST_TOKENS`` short tokens by descending count, never splitting ties."""
    short_tokens = counts.filter(octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES)
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        short_tokens.groupBy("count").agg(count("*").alias("n_tokens")).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = histogram["n_tokens"].to_numpy().cumsum() > MAX_BROADCAST_TOKENS
    threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_tokens = short_tokens.filter(col("count") > threshold).toArrow()
    return top_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode texts as symbols, with totals for broadcast tokens and the other tokens to join."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary.listed)
    log_totals = np.log10(vocabulary.symbol_totals)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, lengths = _tokenize(batch["text"])
            encoded = tokens.dictionary_encode()
            offsets = sizes_to_offsets(lengths)[:-1]
            codes = encoded.indices.to_numpy()
            matches = broadcast_vocab.value.take(
                pc.index_in(encoded.dictionary, broadcast_vocab.value["token"])
            )
            symbols = pc.coalesce(
                matches["symbol"], _get_suffix_symbols(encoded.dictionary)
            ).to_numpy()[codes]
            log_counts = np.log10(matches["count"].fill_null(0).to_numpy() + 1)[codes]
            n_matched = np.add.reduceat(log_counts > 0, offsets, dtype=np.int64)
            unmatched = sizes_to_offsets(lengths - n_matched), tokens.filter(
                log_counts == 0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": as_binary_array(symbols.astype(np.uint16), lengths),
                    "n_tokens": lengths,
                    "log_counts": np.add.reduceat(log_counts, offsets),
                    "log_shares": np.add.reduceat(log_totals[symbols], offsets),
                    "n_listed": n_matched,
                    "unlisted": pa.ListArray.from_arrays(*unmatched),
                }
            )

    return texts.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16)
    return symbols, pc.binary_length(batch["symbols"]).to_numpy() // symbols.itemsize


def _train(
    sequences: DataFrame, vocabulary: _Vocabulary, config: BaumWelchConfig
) -> HiddenMarkov:
    frequencies = vocabulary.symbol_totals / vocabulary.symbol_totals.sum()
    prior = config.smoothing * len(frequencies) * frequencies
    model = HiddenMarkov.perturbed(
        frequencies, config.n_states, config.staying, config.seed
    )
    for _ in range(config.iterations):
        model = HiddenMarkov.from_counts(
            _compute_expected_counts(sequences, model), prior
        )
    return model


def _compute_expected_counts(sequences: DataFrame, model: HiddenMarkov) -> np.ndarray:
    params = model.as_table()
    broadcast_params = sequences.sparkSession.sparkContext.broadcast(params)

    def compute_batch_counts(batches: Batches) -> Iterator[np.ndarray]:
        local_model = HiddenMarkov.from_table(broadcast_params.value)
        for batch in slice_batches(batches, "symbols", SYMBOL_BATCH_BYTES):
            yield local_model.expected_counts(*_unpack_sequences(batch)).ravel()

    return sum_partition_vectors(sequences, compute_batch_counts, params.size).reshape(
        params.shape
    )


def _compute_log_likelihoods(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    """Replace the ``symbols`` column with each row's ``log_likelihood``."""
    broadcast_params = encoded.sparkSession.sparkContext.broadcast(model.as_table())

    def score_batches(batches: Batches) -> Batches:
        local_model = HiddenMarkov.from_table(broadcast_params.value)
        for batch in slice_batches(batches, "symbols", SYMBOL_BATCH_BYTES):
            likelihoods = pa.array(
                local_model.log10_likelihoods(*_unpack_sequences(batch))
            )
            yield batch.drop_columns("symbols").append_column(
                "log_likelihood", likelihoods
            )

    output_template = encoded.drop("symbols").withColumn(
        "log_likelihood", lit(None).cast("double")
    )
    return encoded.mapInArrow(score_batches, output_template.schema)
