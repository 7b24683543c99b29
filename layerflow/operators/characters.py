"""Character metrics derived from mentions: reach, label affinity, co-occurrence and centrality."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rint,
    size,
    when,
)

from layerflow.functions.labels import argmax_class, decode_label
from layerflow.operators.skew import LookupTable, fits_broadcast
from layerflow.schemas import LABEL, LABELS
from layerflow.session import materialize

# Maximum number of rows and columns in a dense block of the text-by-name matrix (8 MB).
_BLOCK_SIZE = 1024

# Materialize scores at this step interval to limit plan size and recomputation after executor loss.
_STEPS_PER_PLAN = 4


def weekly_reach(mentions: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """For each name and week, count the texts that mention the name and sum their readers."""
    joined = mentions.select(col("id").alias("text_id"), "name").join(
        weekly_totals, "text_id"
    )
    return joined.groupBy("name", "week_start").agg(
        F.sum("total_readers").alias("total_readers"), count("*").alias("texts")
    )


def label_affinity(
    labelled_mentions: DataFrame, names: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count the texts that mention each name by label, with the most frequent label as ``home``."""
    columns = [f"{label}_texts" for label in labels]
    per_label = [
        count_if(col(LABEL) == label).alias(c) for label, c in zip(labels, columns)
    ]
    counts = labelled_mentions.groupBy("name").agg(
        count("*").alias("texts"), *per_label
    )
    name_counts = names.select("name").join(counts, "name", "left").fillna(0)
    max_count = array_max(array(*columns))
    return name_counts.withColumns(
        {
            "home": when(
                max_count > 0, decode_label(argmax_class(array(*columns)), labels)
            ),
            "home_share": when(max_count > 0, max_count / col("texts")),
        }
    )


def build_cooccurrence_matrix(
    texts: DataFrame, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Compute the non-zero entries of X'X, where X is the text-by-name incidence matrix.

    X is built from ``mentioned``. Each entry has ``name_a <= name_b``, the number of ``texts`` that
    mention both, and a ``weight`` to which each text contributes 1 / its number of names. Tasks
    multiply blocks of X, which avoids exploding each text into name pairs. The result size does not
    grow with the number of texts.
    """

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                yield from multiply_blocks(batch["mentioned"].slice(start, block_size))

    def multiply_blocks(mentions: pa.ListArray) -> Iterator[pa.RecordBatch]:
        encoded = mentions.flatten().dictionary_encode()
        names = encoded.dictionary
        columns = encoded.indices.to_numpy()
        degrees = mentions.value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(mentions)), degrees)

        def build_dense_block(offset: int) -> np.ndarray:
            in_block = (columns >= offset) & (columns < offset + block_size)
            matrix = np.zeros((len(mentions), min(block_size, len(names) - offset)))
            matrix[rows[in_block], columns[in_block] - offset] = 1
            return matrix

        for left, right in combinations_with_replacement(
            range(0, len(names), block_size), 2
        ):
            x = build_dense_block(left)
            y = build_dense_block(right)
            counts = x.T @ y
            weights = x.T @ (y / degrees[:, None])
            a, b = np.nonzero(np.triu(counts) if left == right else counts)
            entries = [
                names.take(a + left),
                names.take(b + right),
                counts[a, b],
                weights[a, b],
            ]
            yield pa.record_batch(entries, names=["a", "b", "texts", "weight"])

    partials = (
        texts.select("mentioned")
        .filter(size("mentioned") > 0)
        .mapInArrow(multiply_batches, "a STRING, b STRING, texts DOUBLE, weight DOUBLE")
    )
    pairs = partials.groupBy(
        least("a", "b").alias("name_a"), greatest("a", "b").alias("name_b")
    )
    return materialize(
        pairs.agg(
            F.sum("texts").cast("long").alias("texts"), F.sum("weight").alias("weight")
        )
    )


def cooccurrence(matrix: DataFrame) -> DataFrame:
    """Return the pairs of names that co-occur in a text, with their counts and Jaccard index."""
    diagonal = matrix.filter(col("name_a") == col("name_b")).select("name_a", "texts")
    pairs = (
        matrix.filter(col("name_a") < col("name_b"))
        .join(diagonal.toDF("name_a", "texts_a"), "name_a")
        .join(diagonal.toDF("name_b", "texts_b"), "name_b")
        .select(
            "name_a", "name_b", col("texts").alias("texts_both"), "texts_a", "texts_b"
        )
    )
    union_size = col("texts_a") + col("texts_b") - col("texts_both")
    return pairs.withColumn("jaccard", col("texts_both") / union_size)


def centrality(
    matrix: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each name's PageRank in the bipartite graph of texts and the names they mention.

    Scores propagate from names to texts and back, so two iterations equal one step over the output
    of ``build_cooccurrence_matrix`` and the texts are never rescanned.
    """
    names = matrix.filter("name_a = name_b").selectExpr(
        "name_a AS name", "texts", "weight"
    )
    # Each text with a mention contributes exactly 1 to the sum of the diagonal weights.
    n_nodes = names.agg(count("*") + rint(F.sum("weight"))).first()[0] or 1
    base = (1 - damping) / n_nodes
    reverse_edges = matrix.filter("name_a < name_b").toDF(
        "source", "name", "texts", "weight"
    )
    edges = matrix.toDF("name", "source", "texts", "weight").unionByName(reverse_edges)
    is_self_loop = col("name") == col("source")
    can_broadcast = fits_broadcast(names)

    initial = (
        base + damping * col("weight") / n_nodes if iterations % 2 else lit(1 / n_nodes)
    )
    scores = names.select("name", "texts", initial.alias("score"))
    for step in range(iterations // 2):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        contribs = scores.select("name", col("score") / col("texts")).toDF(
            "source", "_share"
        )
        # Each text propagates the contributions from its names plus its own base (teleport) score.
        inflow = col("weight") * (
            damping * col("_share") + when(is_self_loop, base).otherwise(0)
        )
        scores = (
            LookupTable(contribs, ["source"], can_broadcast)
            .join(edges, "inner")
            .groupBy("name")
            .agg(
                F.max(when(is_self_loop, col("texts"))).alias("texts"),
                (base + damping * F.sum(inflow)).alias("score"),
            )
        )
    return scores
