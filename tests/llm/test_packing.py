"""Tests that token pieces match the tokenizer's output and sequence packing meets its bounds."""

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries, tokens
from tastelab.llm.packing import assemble_sequences, pack
from tastelab.llm.packing_plan import count_sequences, plan_layouts
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(tokenizer_file=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)


def expected_pieces(rows, max_length, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def get_validated_sequence_sizes(packed_df, capacity):
    """Return each sequence's token count, asserting that it has no gaps and fits ``capacity``."""
    sequence_sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length
    assert list(sequence_sizes) == list(range(len(sequence_sizes)))
    assert all(size <= capacity for size in sequence_sizes.values())
    return list(sequence_sizes.values())


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)


def test_pack_documents_assigns_all_pieces_with_near_optimal_sequence_count(
    spark, small_dir
):
    packed_df = queries.pack_documents(spark, small_dir)
    pieces = expected_pieces(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 2048
    )
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sizes = get_validated_sequence_sizes(packed_df, 2048)
    assert len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


@pytest.mark.parametrize(
    ("name", "by_words"),
    [
        (queries.TOKENIZER_FILE, True),
        (queries.TOKENIZER_FILE, False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_pieces_match_tokenizer_output_for_edge_case_documents(
    spark, monkeypatch, name, by_words
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2_000)
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 500)
    rows = [
        *make_edge_case_documents(),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "it's <|endoftext|> 12 \u0301İ"),
    ]
    rows.append((4, f"{tokens.SEPARATOR} a{tokens.SEPARATOR}b"))
    pieces = tokens.tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64, 0, by_words
    )
    assert_rows_equal(pieces, expected_pieces(rows, 64, name))


def test_assembled_sequences_contain_every_piece_at_its_offset(spark, as_if_large):
    rows = [(n, generate_prose(n, n % 70)) for n in range(120)] + [
        (None, "a b"),
        (5, None),
        (5, None),
    ]
    packed_df = pack(
        tokens.tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(), 100),
        100,
    )
    piece_counts = Counter()
    for _, doc_ids, offsets, token_bytes in assemble_sequences(packed_df).collect():
        ends = [*offsets[1:], len(token_bytes) // 4]
        for doc_id, start, end in zip(doc_ids, offsets, ends, strict=True):
            piece_counts[doc_id, token_bytes[4 * start : 4 * end]] += 1
    assert piece_counts == Counter(
        (doc_id, token_bytes) for doc_id, *_, token_bytes in expected_pieces(rows, 100)
    )


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = [(n, 0, 7 if n % 3 else 1 + n % 20) for n in range(600)] + [
        (None, None, 7)
    ] * 300
    pieces = with_conflicting_columns(
        create_local_dataframe(spark, rows, PIECES_SCHEMA)
    )
    packed_df = pack(pieces, 20)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert sum(get_validated_sequence_sizes(packed_df, 20)) == sum(
        length for *_, length in rows
    )
    assert collect_sorted_rows(
        pack(packed_df.repartition(7), 20)
    ) == collect_sorted_rows(packed_df)


def test_pack_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    pieces = create_local_dataframe(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 5)], PIECES_SCHEMA
    )
    assignments = pack(pieces, 5).select("doc_id", "sequence_id", "offset")
    assert_rows_equal(assignments, [(1, None, None), (2, None, None), (3, 0, 0)])
    with pytest.raises(ValueError, match="does not fit"):
        pack(pieces, 4)


def test_empty_input_produces_empty_manifest(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_exact_complements_use_fewer_sequences_than_best_fit():
    length_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(Counter(length_counts).elements(), 100) == 11
    layouts = plan_layouts(length_counts, 100)
    assert [
        (sorted(layout.lengths.elements()), layout.repeats) for layout in layouts
    ] == [
        ([23, 26, 51], 6),
        ([23, 23, 27, 27], 3),
    ]


@given(st.lists(st.integers(1, 40), max_size=80))
@settings(deadline=None, max_examples=300)
def test_plan_covers_every_piece_and_is_never_worse_than_best_fit(lengths):
    layouts = plan_layouts(Counter(lengths), 40)
    planned_lengths = [
        length
        for layout in layouts
        for length in list(layout.lengths.elements()) * layout.repeats
    ]
    assert sorted(planned_lengths) == sorted(lengths)
    assert all(
        0 <= layout.room == 40 - sum(layout.lengths.elements()) for layout in layouts
    )
    assert count_sequences(layouts) <= best_fit_decreasing(lengths, 40)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    length_counts = {
        length: rng.randrange(1, 10**12 // (200 + length)) for length in range(1, 2049)
    }
    layouts = plan_layouts(length_counts, 2048)
    assert len(layouts) < 4 * 2048
    assert (
        count_sequences(layouts)
        <= 1.001 * sum(length * count for length, count in length_counts.items()) / 2048
    )
