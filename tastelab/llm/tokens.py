"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastelab.llm.batches import (
    Batches,
    as_binary_array,
    sizes_to_offsets,
    slice_batches,
    places,
)
from tastelab.llm.tables import doc_id, text_or_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TEXT_BYTES_AT_ONCE = 2**20
TEXT_BATCH_SIZE = 256
# Each worker clears its cache of words and token ids once it exceeds this size.
MEMO_BYTES = 24 * 2**20
# Delimits words encoded as a single string, which is cheaper than one tokenizer call per word.
SEPARATOR = "\x01"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int = 0,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last piece can be shorter than
    ``max_length``. Null or empty text yields one piece containing ``eos_id``. Every row is
    tokenized, including duplicates and rows with a null id; other columns are ignored.

    ``by_words`` caches the encoding of each distinct word per worker. It is several times faster,
    and gives the same ids for tokenizers that split on whitespace and discard it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    def tokenize_batches(batches: Batches) -> Batches:
        # A task has one core, and each extra thread would keep its own cache and heap.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_state.value[0])
        cache = broadcast_state.value[1]
        for batch in slice_batches(batches, max_bytes=TEXT_BYTES_AT_ONCE):
            if by_words:
                encoded = _encode_by_words(tokenizer, batch["text"], cache)
            else:
                encoded = _encode(tokenizer, batch["text"].to_pylist())
            yield _split_into_pieces(batch["doc_id"], encoded, max_length, eos_id)

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    ids, offsets = [], [0]
    for batch in batched(texts, TEXT_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids += encoding.ids
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
    )


def _encode_words(tokenizer: Tokenizer, words: np.ndarray) -> pa.ListArray:
    """Return each word's token ids, encoding words individually if the separator id is ambiguous."""
    separator_ids = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
    texts = (
        f" {SEPARATOR} ".join([*batch, ""]) for batch in batched(words, TEXT_BATCH_SIZE)
    )
    id_batches = (_encode(tokenizer, [text]).values.to_numpy() for text in texts)
    ids = np.concatenate([np.zeros(0, np.uint32), *id_batches])
    separator_indices = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(separator_indices) != len(words):
        return _encode(tokenizer, words)
    offsets = np.append(
        0, separator_indices - np.arange(len(separator_indices))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))


def _encode_by_words(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.RecordBatch]
) -> pa.ListArray:
    """Encode texts word by word, reusing cached token ids.

    The hash table holds only the input words; the cache is scanned in chunks and never copied.
    """
    if sum(batch.nbytes for batch in cache) > MEMO_BYTES:
        cache.clear()
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    cached_words = pa.chunked_array([batch["word"] for batch in cache], texts.type)
    codes = pc.index_in(cached_words, dict_encoded.dictionary)
    is_new = np.ones(len(dict_encoded.dictionary), bool)
    is_new[codes.drop_null().to_numpy()] = False
    new_words = dict_encoded.dictionary.filter(is_new)
    new_ids = _encode_words(tokenizer, new_words.to_numpy(zero_copy_only=False))

    cached_ids = pa.chunked_array([batch["ids"] for batch in cache], new_ids.type)
    ids = pa.concat_arrays([*cached_ids.filter(codes.is_valid()).chunks, new_ids])
    index_by_code = np.argsort(
        np.concatenate([codes.drop_null().to_numpy(), np.flatnonzero(is_new)])
    )
    if len(new_words):
        cache.append(pa.record_batch({"word": new_words, "ids": new_ids}))
    ids_per_word = ids.take(index_by_code[dict_encoded.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), sizes_to_offsets(n_tokens)[1:], eos_id
    )
    n_pieces = n_tokens // max_length + 1
    doc_index = np.repeat(np.arange(len(encoded)), n_pieces)
    piece_index = places(n_pieces)
    start = piece_index * max_length
    length = np.minimum(n_tokens[doc_index] + 1 - start, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": length,
            "ids": as_binary_array(ids.astype("<u4", copy=False), length),
        }
    )
