"""Test SimHash fingerprints, near-duplicate pairs and groups against reference implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries, simhash
from tastelab.llm.components import connected_components
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_simhash_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(distinct, find_near_pairs(distinct, 2))
    for doc_id, value in fingerprints:
        member_ids = (
            n
            for n, other in fingerprints
            if n is not None and other in components[value]
        )
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def make_clustered_fingerprints(rng):
    """Generate clusters of signed fingerprints, including one whose upper 32 bits are constant."""
    fingerprints = set()
    for bits in (range(64), range(32), [0, 5, 31, 32, 40, 62, 63]):
        value = rng.getrandbits(64)
        for _ in range(150):
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
            fingerprints.add(value - 2**63)
    return fingerprints


def test_query_matches_brute_force_on_sample(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.simhash_groups(spark, small_dir), brute_force_simhash_groups(rows)
    )


def test_grouping_handles_edit_chains_duplicates_and_edge_cases(
    spark, folder_with, as_if_large
):
    words, rows = generate_prose(1, 600).split(), []
    for doc_id in range(60):
        words[doc_id * 10] = "changed"
        rows.append((900 - doc_id, " ".join(words)))
    rows += [(n, generate_prose(2, 30)) for n in range(40)] + make_edge_case_documents()
    groups_df = queries.simhash_groups(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert_rows_equal(groups_df, brute_force_simhash_groups(rows))


@pytest.mark.parametrize(
    ("distance", "n_segments", "max_bucket"),
    [(2, 2, 1_024), (2, 2, 8), (5, 3, 1_024), (0, 2, 64)],
)
def test_hamming_pairs_match_brute_force_regardless_of_bucket_size(
    spark, monkeypatch, distance, n_segments, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    fingerprints = make_clustered_fingerprints(random.Random(7))
    df = create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    assert_rows_equal(
        simhash.find_hamming_pairs(df, distance, n_segments),
        find_near_pairs(fingerprints, distance),
    )


def test_connected_components_handles_chain_star_and_isolated_edges(spark, as_if_large):
    edges = [(n, n + 1) for n in range(200)] + [(n, 1_000) for n in range(1_001, 1_200)]
    edges += [(-1, -2), (-2, -1), (-3, -3)]
    edges_df = create_local_dataframe(spark, edges, "a long, b long")
    components = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, components.values())) == set(
        find_connected_components(nodes, edges).values()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_large):
    expected = [
        (2, None),
        *(
            (n, generate_prose(seed, 50))
            for seed, n in enumerate([1, 5, 5, None], start=1)
        ),
    ]
    duplicates = [
        (3, generate_prose(1, 50).replace(" ", "\n")),
        (None, generate_prose(1, 50)),
        (4, ""),
        *expected,
    ]
    docs_df = documents(spark, expected + duplicates)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_empty_table_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_duplicate_rows_do_not_cause_shuffle_of_other_texts(spark, folder_with):
    rows = [(n, generate_prose(n, 40)) for n in range(20)]
    data_dir = folder_with(documents=documents(spark, rows + rows[:1] * 10))
    deduped_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    _, pre_shuffle_plan = get_physical_plan(deduped_df).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows)
