"""Approximate maximum inner product search on a sharded inverted multi-index.

Every valid row is indexed; only the codebooks are trained on a sample. Cells are partitioned into
evenly sized shards, with large cells split across several. Each query is routed once to every shard
that holds cells it probes, and only the entries in those cells are scored. The number of cells to
probe is calibrated against a brute-force search on a sample of the queries.
"""

import logging
import math
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tastelab.frames import create_local_dataframe
from tastelab.llm.batches import Batches, sizes_to_offsets, places, find_run_starts
from tastelab.llm.multi_index import Codebooks
from tastelab.llm.reranking import (
    MATCH_SCHEMA,
    TopKAccumulator,
    prune_duplicate_vectors,
)
from tastelab.llm.tables import materialise
from tastelab.operators.joins import lookup_join

ROWS_PER_CELL = 16
MAX_CENTROIDS = 1_024
MAX_SHARD_BYTES = 32 * 2**20
MAX_QUERIES_PER_BLOCK = 16_384
QUERY_BATCH_SIZE = 256

log = logging.getLogger("tastelab")


@dataclass(frozen=True)
class MultiIndex:
    """Vectors with their ``cell`` and ``shard``, plus the broadcast codebooks and cell sizes."""

    entries: DataFrame
    layout: Broadcast
    n_dimensions: int
    shard_rows: int


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    codebook_sample_size: int = 32_768,
    recall_sample_size: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision. Ties go to the smaller id, and a query never matches its own id.
    Enough cells are probed to reach ``recall`` on up to ``recall_sample_size`` sampled queries.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Inputs are not deduplicated: a candidate can
    appear once per occurrence, and each duplicate query gets its own results. If either input is
    empty, the result is empty.
    """
    valid_queries = materialise(
        _filter_valid_embeddings(queries).toDF("query_no", "query_id", "vector")
    )
    index = (
        None
        if valid_queries.isEmpty()
        else build_index(embeddings, codebook_sample_size)
    )
    if index is None:
        return _rank_top_k(
            create_local_dataframe(embeddings.sparkSession, [], MATCH_SCHEMA), k
        ).drop("query_no")
    sample = (
        valid_queries.orderBy(xxhash64("query_id", "vector"))
        .limit(recall_sample_size)
        .toArrow()
    )
    return _search(
        index, valid_queries, k, _estimate_probe_count(index, sample, k, recall)
    ).drop("query_no")


def build_index(embeddings: DataFrame, sample_size: int) -> MultiIndex | None:
    """Index all valid rows, training the codebooks on about ``sample_size`` of them.

    Returns ``None`` if there are no valid rows.
    """
    spark = embeddings.sparkSession
    vectors = _filter_valid_embeddings(embeddings)
    sample_key = shiftrightunsigned(xxhash64("vec_id", "vector"), 11) / 2**53
    n_rows, n_dims, min_key = vectors.agg(
        count("*"), F.max(size("vector")), F.min(sample_key)
    ).first()
    if not n_rows:
        return None
    sample = (
        vectors.filter(sample_key <= max(min_key, sample_size / n_rows))
        .select("vector")
        .distinct()
    )
    sample = sample.withColumn("order", xxhash64("vector")).toArrow().sort_by("order")
    n_centroids = min(MAX_CENTROIDS, math.ceil(math.sqrt(n_rows / ROWS_PER_CELL)))
    codebooks = Codebooks.fit(_to_padded_matrix(sample["vector"], n_dims), n_centroids)

    def quantise(batches: Batches) -> Batches:
        for batch in batches:
            cells = codebooks.cells(_to_padded_matrix(batch["vector"], n_dims))
            yield batch.append_column("cell", pa.array(cells, pa.int64()))

    entry_schema = vectors.withColumn("cell", lit(None).cast("long")).schema
    entries = materialise(vectors.mapInArrow(quantise, entry_schema))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.n_cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    rows_per_task = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    shard_rows = max(1, min(rows_per_task, MAX_SHARD_BYTES // (8 * n_dims)))
    cells = pa.table(
        {
            "cell": np.arange(len(sizes)),
            "start": sizes_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    position = col("start") + pmod(xxhash64("row_no"), col("size"))
    entries = entries.join(broadcast(spark.createDataFrame(cells)), "cell")
    entries = entries.select(
        "vec_id", "vector", "cell", floor(position / shard_rows).alias("shard")
    )
    layout = spark.sparkContext.broadcast((codebooks.first, codebooks.second, sizes))
    return MultiIndex(entries, layout, n_dims, shard_rows)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        monotonically_increasing_id().alias("row_no"),
        col("vec_id").cast("long"),
        vector.alias("vector"),
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``n_dims``."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < lengths[:, None]] = values[places(lengths) < n_dims]
    return matrix


def _create_top_k_accumulator(
    queries: pa.Table, n_dims: int, k: int
) -> TopKAccumulator:
    query_nos = queries["query_no"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    return TopKAccumulator(
        query_nos, query_ids, _to_padded_matrix(queries["vector"], n_dims), k
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select(
        "query_no", "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _estimate_probe_count(
    index: MultiIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of cells to probe to reach ``recall`` on the sampled queries."""
    n_dims = index.n_dimensions

    def search_brute_force(batches: Batches) -> Batches:
        top_k = _create_top_k_accumulator(sample, n_dims, k)
        for batch in filter(len, batches):
            ids = batch["vec_id"].to_numpy()
            vectors = _to_padded_matrix(batch["vector"], n_dims)
            rows = prune_duplicate_vectors(ids, vectors, k)
            top_k.offer(np.arange(len(sample)), ids[rows], vectors[rows])
        yield top_k.result()

    ground_truth = _rank_top_k(
        index.entries.select("vec_id", "vector").mapInArrow(
            search_brute_force, MATCH_SCHEMA
        ),
        k,
    )
    neighbours = index.entries.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_no", "rank"
    )
    cells_by_query = (
        neighbours.agg(F.min("cell").alias("cell"))
        .toArrow()
        .to_pandas()
        .groupby("query_no")
    )

    codebooks = Codebooks(*index.layout.value[:2])
    query_nos = sample["query_no"].to_pylist()
    queries = _to_padded_matrix(sample["vector"], n_dims)
    probe_counts = []
    for query_no, cells in cells_by_query["cell"]:
        remaining = cells.value_counts().to_dict()
        for n_probed, cell in enumerate(
            codebooks.traverse(queries[query_nos.index(query_no)]), 1
        ):
            probe_counts += [n_probed] * remaining.pop(cell, 0)
            if not remaining:
                break
    if not probe_counts:
        return codebooks.n_cells
    n_probes = int(np.quantile(probe_counts, recall, method="inverted_cdf"))
    sample_recall = np.mean(np.array(probe_counts) <= n_probes)
    log.info(
        "visiting %d of %d cells has a recall of %.3f",
        n_probes,
        codebooks.n_cells,
        sample_recall,
    )
    return n_probes


def _search(index: MultiIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    layout = index.layout
    n_dims = index.n_dimensions
    shard_rows = index.shard_rows

    def route_queries(batches: Batches) -> Batches:
        codebooks = Codebooks(*layout.value[:2])
        offsets = sizes_to_offsets(layout.value[2])
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, QUERY_BATCH_SIZE)
                routes = [
                    (row, *route)
                    for row, query in enumerate(
                        _to_padded_matrix(query_batch["vector"], n_dims)
                    )
                    for route in _group_cells_by_shard(
                        _select_probe_cells(codebooks, offsets, query, n_probes, k + 1),
                        offsets,
                        shard_rows,
                    )
                ]
                rows, shards, cells = zip(*routes, strict=True)
                routed = query_batch.take(list(rows)).append_column(
                    "shard", pa.array(shards)
                )
                yield routed.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

    def rerank(entries: pa.Table, shard_queries: pa.Table) -> pa.Table:
        top_k = _create_top_k_accumulator(shard_queries, n_dims, k)
        if len(entries) and len(shard_queries):
            _score_probed_cells(
                top_k, entries, shard_queries["cells"].combine_chunks(), n_dims, k
            )
        return pa.table(top_k.result())

    n_tasks = math.ceil(queries.count() / MAX_QUERIES_PER_BLOCK)
    routing_columns = {
        "shard": lit(None).cast("long"),
        "cells": lit(None).cast("array<int>"),
    }
    repartitioned = queries.repartition(
        max(n_tasks, queries.sparkSession.sparkContext.defaultParallelism)
    )
    routed = materialise(
        repartitioned.mapInArrow(
            route_queries, queries.withColumns(routing_columns).schema
        )
    )
    entries, shard_queries = assign_query_blocks(index.entries, routed)
    cogrouped = entries.groupBy("shard", "block").cogroup(
        shard_queries.groupBy("shard", "block")
    )
    return _rank_top_k(cogrouped.applyInArrow(rerank, MATCH_SCHEMA), k)


def assign_query_blocks(
    entries: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's queries into bounded blocks and replicate its entries to each ``block``.

    Each shard is replicated only as often as its own query count requires. Shards with no queries
    are dropped.
    """
    n_blocks = ceil(count("*") / MAX_QUERIES_PER_BLOCK).alias("n_blocks")
    block_counts = materialise(queries.groupBy("shard").agg(n_blocks))

    def with_block(df: DataFrame, block_expr: str) -> DataFrame:
        return (
            lookup_join(df, block_counts, "shard")
            .withColumn("block", expr(block_expr))
            .drop("n_blocks")
        )

    return (
        with_block(entries, "explode(sequence(0, n_blocks - 1))"),
        with_block(queries, "pmod(xxhash64(query_no), n_blocks)"),
    )


def _select_probe_cells(
    codebooks: Codebooks,
    offsets: np.ndarray,
    query: np.ndarray,
    n_probes: int,
    min_entries: int,
) -> np.ndarray:
    """Return non-empty cells among the nearest ``n_probes``, expanding to cover ``min_entries``."""
    traversal = codebooks.traverse(query)
    cells = np.fromiter(islice(traversal, n_probes), np.int32)
    while (offsets[cells + 1] - offsets[cells]).sum() < min(min_entries, offsets[-1]):
        cells = np.append(cells, np.fromiter(islice(traversal, len(cells)), np.int32))
    return np.sort(cells[offsets[cells + 1] > offsets[cells]])


def _group_cells_by_shard(
    cells: np.ndarray, offsets: np.ndarray, shard_rows: int
) -> list[tuple[int, np.ndarray]]:
    """Group sorted cells into (shard, cells) pairs, listing a cell under every shard it spans."""
    first = offsets[cells] // shard_rows
    last = (offsets[cells + 1] - 1) // shard_rows
    n_shards = last - first + 1
    shards, cells = np.repeat(first, n_shards) + places(n_shards), np.repeat(
        cells, n_shards
    )
    runs = pairwise([*find_run_starts(shards), len(shards)])
    return [(int(shards[start]), cells[start:end]) for start, end in runs]


def _score_probed_cells(
    top_k: TopKAccumulator, entries: pa.Table, probes: pa.ListArray, n_dims: int, k: int
) -> None:
    """Score each cell's entries against the queries that probe it, updating ``top_k``."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_padded_matrix(entries["vector"], n_dims)
    rows = prune_duplicate_vectors(ids, vectors, k)
    rows = rows[np.argsort(cells[rows])]
    probed_cells = probes.flatten().to_numpy()
    cell_order = np.argsort(probed_cells)
    probed_cells = probed_cells[cell_order].astype(cells.dtype)
    query_indices = probes.value_parent_indices().to_numpy()[cell_order]
    for cell_rows in np.split(rows, find_run_starts(cells[rows])[1:]):
        start, end = np.searchsorted(probed_cells, cells[cell_rows[0]] + np.arange(2))
        top_k.offer(query_indices[start:end], ids[cell_rows], vectors[cell_rows])
