"""Identity resolution for ids that share a text, across the full load history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from layerflow.functions.hashing import comparison_key
from layerflow.functions.text import strip_whitespace
from layerflow.operators.skew import LookupTable, fits_broadcast
from layerflow.session import materialize


def compute_text_digests(texts: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``id`` and ``digest`` of the stripped text.

    Null and empty texts have a null digest. Only digests are shuffled, never the texts.
    """
    digest = when(col("text") != "", comparison_key("text"))
    stripped = texts.filter(col("id").isNotNull()).withColumn(
        "text", strip_whitespace("text")
    )
    return materialize(stripped.select("id", digest.alias("digest")).distinct())


def resolve_identity_groups(texts: DataFrame) -> DataFrame:
    """Group ids that ever shared a text, directly or transitively. The smallest id is canonical."""
    digests = compute_text_digests(texts)
    can_broadcast = fits_broadcast(digests)
    non_null = digests.filter(col("digest").isNotNull())
    # Linking each id to its text's minimum id gives the same components as linking all pairs.
    min_ids = non_null.groupBy("digest").agg(F.min("id").alias("_smallest"))
    edges = (
        LookupTable(min_ids, ["digest"], can_broadcast)
        .join(non_null, "inner")
        .select("id", "_smallest")
    )
    roots = connected_components(edges).toDF("id", "canonical_id")

    group_sizes = roots.groupBy("canonical_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        digests.select("id")
        .distinct()
        .join(roots, "id", "left")
        .withColumn("canonical_id", coalesce("canonical_id", "id"))
    )
    joined = LookupTable(group_sizes, ["canonical_id"], can_broadcast).join(members)
    return joined.select("id", "canonical_id", "group_size").fillna(1, ["group_size"])


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to the smallest node of its component, its ``root``.

    ``input_edges`` has two columns. Root nodes get no output row. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    These steps never increase the edge count, and they shorten paths exponentially.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    can_broadcast = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges


def _min_neighbour_lookup(
    edges: DataFrame, join_key: str, can_broadcast: bool
) -> LookupTable:
    min_neighbours = edges.groupBy("node").agg(F.min("root"))
    return LookupTable(
        min_neighbours.toDF(join_key, "_lowest"), [join_key], can_broadcast
    )


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _min_neighbour_lookup(edges, "root", can_broadcast).join(edges)
    return joined.select("node", coalesce("_lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _min_neighbour_lookup(edges, "node", can_broadcast).join(edges, "inner")
    node = when(col("root") == col("_lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("_lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("_is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("_is_larger").alias("_is_leaf"), count("*").alias("_n")
    )
    return degrees.filter((col("_is_leaf") == 1) & (col("_n") > 1)).isEmpty()
