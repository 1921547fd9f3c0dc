"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every node with the lowest-hashing node among itself and its neighbours,
then merges nodes with the same label. This shrinks any graph, including long chains, by a constant
factor per iteration. Neighbours are only aggregated and joins are salted, so the edges of a
high-degree node are never collected in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tastelab.llm.tables import materialise
from tastelab.operators.joins import lookup_join, multi_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``(a, b)``.

    Each component is identified by one of its nodes. Edges are undirected and may contain
    duplicates. Endpoints must not be null.
    """
    edges = materialise(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        mappings.append(materialise(_find_min_neighbours(edges, iteration)))
        edges = materialise(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        components = materialise(joined.select("node", final_component))
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    keys = [struct(xxhash64(col, lit(seed)), F.col(col).alias("name")) for col in "ab"]
    minima = edges.select(
        explode(array("a", "b")).alias("node"), least(*keys).alias("first")
    )
    return minima.groupBy("node").agg(F.min("first")["name"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = multi_lookup_join(
        edges, {col: mapping.toDF(col, f"new_{col}") for col in "ab"}
    )
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(*endpoints)
        .distinct()
    )
