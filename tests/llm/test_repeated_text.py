"""Test suffix sorting against sorted(), and substring deduplication against brute force."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastelab.llm import excerpts, queries, repeated_text
from tastelab.llm.repeated_text import remove_duplicate_substrings
from tastelab.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)


def brute_force_remove_repeats(rows, window_size):
    def iter_windows(text):
        return (
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        )

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for _, text in rows for window in iter_windows(text))
    for doc_id, text in rows:
        keep_mask = bytearray(b"\1" * len(text))
        for start, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), removed_spans, bytes(compress(text, keep_mask))


def test_query_matches_brute_force_on_sample(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(removed_spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, deduped_text in brute_force_remove_repeats(
            rows, 400
        )
    ]
    assert_rows_equal(queries.repeated_text_report(spark, tiny_dir), expected)


def test_handles_edge_cases_periodic_text_and_400_byte_boundary(spark):
    passage = generate_prose(1, 300).encode("ascii", "ignore").decode()
    rows = [
        *((n, f"{n}{passage[:400]}{n}") for n in (1, 2)),
        *((n, f"{n}{passage[500:899]}{n}") for n in (3, 4)),
        (5, f"é{passage[1000:1450]}è{passage[1000:1450]}ê"),
        (6, "b" * 400),
        (7, "c" * 401),
        (8, "To " * 500 + "be " * 134),
        *make_edge_case_documents(),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_remove_repeats(rows, 400),
    )


def test_report_measures_passage_length_in_bytes_not_words(spark, tmp_path):
    # Two synthetic 60-word passages, 359 and 419 bytes long.
    short, long = (
        " ".join(f"{stem}{n:03}" for n in range(60)) for stem in ("ab", "cde")
    )
    rows = [
        (n, f"{n}{passage}{n}") for n, passage in enumerate([short, short, long, long])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_text_report(spark, str(tmp_path))
    assert_rows_equal(
        report_df.select("doc_id", "n_bytes", "n_removed", "n_spans"),
        [(0, 361, 0, 0), (1, 361, 0, 0), (2, 421, 419, 1), (3, 421, 419, 1)],
    )


@pytest.mark.parametrize(
    ("size", "max_variants"), [(1, 2_048), (13, 2_048), (13, 2), (70, 3)]
)
def test_dense_repeats_match_brute_force_regardless_of_anchor_splitting(
    spark, monkeypatch, size, max_variants
):
    monkeypatch.setattr(repeated_text, "MAX_VARIANTS", max_variants)
    monkeypatch.setattr(excerpts, "WINDOWS_AT_ONCE", 100)
    rng = random.Random(size)
    parts = ["a", "b", "é", "ab" * (size // 4), generate_prose(1, size // 10)]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(60)))) for n in range(50)]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), size),
        brute_force_remove_repeats(rows, size),
    )


def test_removes_passage_shared_by_a_third_of_documents(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeated_text, "MAX_VARIANTS", 20)
    rows = [
        (n, f"{generate_prose(n, 30)}{generate_prose(-1, 90) * (n % 3 == 0)}{n}")
        for n in range(2, 200)
    ]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_remove_repeats(rows, 400),
    )


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=9).map(str.encode), min_size=1), max_size=4
    )
)
@settings(deadline=None)
def test_suffix_order_and_lcp_lengths_match_python_reference(groups):
    suffixes = [suffix for group in groups for suffix in group]
    order, lcp_lengths = sort_suffixes(
        suffixes, np.array([len(group) for group in groups], int)
    )
    assert [suffixes[n] for n in order] == [
        suffix for group in groups for suffix in sorted(group)
    ]
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(group[n - 1 : n + 1])) if n else -1
        for group in map(sorted, groups)
        for n in range(len(group))
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 a hash is the sum of the bytes, so anagrams collide.
    suffixes = [b"bad", b"abe", b"abd"]
    group_sizes = np.array([3])
    with pytest.raises(ValueError, match="collision"):
        sort_suffixes(suffixes, group_sizes, [1])
    order, lcp_lengths = sort_suffixes(suffixes, group_sizes, [1, 257])
    assert (order.tolist(), lcp_lengths.tolist()) == ([2, 1, 0], [-1, 2, 0])
