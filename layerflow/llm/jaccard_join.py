"""Exact Jaccard self-join of word n-gram sets using distributed prefix trees.

Identical sets are deduplicated before the join. Two sets can be similar only if their *prefixes*
(their rarest few tokens) overlap. Each candidate set is assigned to one size-bounded *tree*,
partitioned by its *leader*: the most typical set among those its prefix overlaps. A tree is probed
first by its own sets and their leader, then by sets from other trees that share a prefix token.

When only connected components are needed, sets known to be connected share a *label* and do not
probe for each other. Before the full cross-tree search, one sample set per label probes the tree
most likely to match. This collapses even a million near-duplicates into one label beforehand, so
the work for a group scales linearly with its size.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from layerflow.functions.basic import integer_divide
from layerflow.llm.count_min import BLOCK_BYTES
from layerflow.llm.documents import PassthroughFrame, document_key
from layerflow.llm.prefix_tree import OrderedSets, PrefixTree
from layerflow.llm.runtime import store, stored_result
from layerflow.llm.shingles import shingle_sets
from layerflow.operators.identity import connected_components
from layerflow.operators.skew import LookupTable

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TREE_TOKENS = 2**19

# Fixed overhead added to each set's token count, which limits the number of sets per tree.
_TOKENS_PER_SET = 2**10
_EDGE_SCHEMA = "left BIGINT, right BIGINT"


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    tree_tokens: int = TREE_TOKENS,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Returns every row with ``n_shingles``,
    ``component_id`` (the group's smallest ID) and ``is_first`` (true for the document with that
    ID). A text that is null or has no words has an empty set and forms its own group. Duplicate
    rows get identical results, and ``component_id`` is null only if all IDs in the group are null.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    groups = _groups(
        passthrough.rows,
        width,
        _threshold_to_fraction(threshold),
        block_bytes,
        tree_tokens,
    )
    rows = LookupTable(groups, ["key"]).join(
        passthrough.rows.withColumn("key", document_key()), "inner"
    )
    is_first = col("first") == col("key")
    return passthrough.restore(
        rows, n_shingles="size", component_id="first.doc_id", is_first=is_first
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the smallest ID."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    groups = _groups(
        passthrough.rows,
        width,
        _threshold_to_fraction(threshold),
        BLOCK_BYTES,
        TREE_TOKENS,
    )
    representatives = groups.filter(col("first") == col("key")).select("key")
    deduplicated = passthrough.rows.withColumn("key", document_key()).dropDuplicates(
        ["key"]
    )
    return passthrough.restore(deduplicated.join(representatives, "key"))


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    tree_tokens: int = TREE_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Find all edges of the ``group_near_duplicates`` graph, with identical sets collapsed.

    Returns two DataFrames. The first maps each distinct document's ``doc_id`` to its ``class_id``,
    the smallest ID with an identical set. The second lists each pair of similar classes once, as
    ``left_id`` and ``right_id``. The pair count is quadratic for a group of distinct but mutually
    similar sets.
    """
    threshold = _threshold_to_fraction(threshold)
    doc_shingles = shingle_sets(docs, width, threshold, block_bytes)
    sets = _deduplicate_sets(doc_shingles)
    edges = _PrefixForest(sets, threshold, tree_tokens).all_links()
    for side in ("left", "right"):
        class_ids = sets.select(
            col("set").alias(side), col("first.key.doc_id").alias(f"{side}_id")
        )
        edges = LookupTable(class_ids, [side]).join(edges, "inner")
    members = _with_representative(doc_shingles, sets).select(
        "key.doc_id", "first.doc_id"
    )
    return members.toDF("doc_id", "class_id"), edges.select("left_id", "right_id")


def _threshold_to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


@stored_result
def _groups(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int, tree_tokens: int
) -> DataFrame:
    doc_shingles = shingle_sets(docs, width, threshold, block_bytes)
    sets = _deduplicate_sets(doc_shingles)
    components = _PrefixForest(sets, threshold, tree_tokens).components()
    classes = store(
        sets.select("set", "digest", "first")
        .join(components, "set", "left")
        .withColumn("component", coalesce("component", "set"))
    )
    representatives = classes.groupBy("component").agg(F.min("first").alias("first"))
    resolved = LookupTable(representatives, ["component"], small=False).join(
        classes.drop("first"), "inner"
    )
    return _with_representative(doc_shingles, resolved)


def _deduplicate_sets(doc_shingles: DataFrame) -> DataFrame:
    """Deduplicate candidate sets, giving each an ID and a representative document (``first``)."""
    sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    candidates = doc_shingles.filter(col("digest").isNotNull())
    sets = candidates.groupBy("digest", "size", "tokens").agg(
        F.min(sort_key).alias("first")
    )
    return store(sets.withColumn("set", monotonically_increasing_id()))


def _with_representative(doc_shingles: DataFrame, classes: DataFrame) -> DataFrame:
    representatives = LookupTable(
        classes.select("digest", "first"), ["digest"], small=False
    )
    singletons = doc_shingles.filter(col("digest").isNull()).select(
        "key", "size", "key"
    )
    candidates = doc_shingles.filter(col("digest").isNotNull()).drop("tokens")
    matched = representatives.join(candidates, "inner").select(
        "key", "size", col("first.key").alias("first")
    )
    return matched.union(singletons)


class _PrefixForest:
    """Sets with overlapping prefixes, partitioned into prefix trees."""

    def __init__(self, sets: DataFrame, threshold: Fraction, tree_tokens: int) -> None:
        self._threshold = threshold
        self._tree_tokens = tree_tokens
        self._sets = sets.select("set", "size", "tokens")
        self._prefixes = self._meeting_prefixes()
        set_leaders = self._prefixes.groupBy("set", "weight").agg(
            F.min("best")["set"].alias("leader")
        )
        tree_counts = set_leaders.groupBy("leader").agg(
            ceil(F.sum("weight") / tree_tokens).alias("trees")
        )
        tree = xxhash64("leader", pmod(xxhash64("set"), "trees"))
        assignments = LookupTable(tree_counts, ["leader"], small=False).join(
            set_leaders, "inner"
        )
        self._places = store(assignments.select("set", "leader", tree.alias("tree")))

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``set``."""
        schema = "set BIGINT, tree BIGINT, label BIGINT"
        labels = store(self._search_own_trees(_label_members, schema))
        leaders = self._places.select(col("leader").alias("set")).distinct()
        edges = labels.join(leaders, "set").select("set", "label")
        if not (entries := self._open_entries(labels)).isEmpty():
            edges = edges.union(
                self._visit(labels, _route_sample_probes(entries), thin=True)
            )
        labels = _merge_labels(labels, edges)
        if (
            not entries.isEmpty()
            and not (entries := self._open_entries(labels)).isEmpty()
        ):
            # Sets in a token's largest label need not probe: every edge between two labels
            # has at least one endpoint outside it.
            probe_entries = entries.filter(col("label") != col("largest.label"))
            has_other_label = (col("label") != col("low")) | (
                col("label") != col("high")
            )
            routes = _route_all_probes(probe_entries, entries, has_other_label)
            labels = _merge_labels(labels, self._visit(labels, routes, thin=True))
        return labels.select("set", col("label").alias("component"))

    def all_links(self) -> DataFrame:
        """Return each pair of similar sets once, as ``left`` and ``right``."""
        labels = self._places.select("set", "tree", col("set").alias("label"))
        entries = store(self._prefixes.join(labels, "set"))
        routes = _route_all_probes(entries, entries, col("target") > col("tree"))
        cross_tree_edges = self._visit(labels, routes, thin=False)
        return store(
            cross_tree_edges.union(self._search_own_trees(_pair_members, _EDGE_SCHEMA))
        )

    def _meeting_prefixes(self) -> DataFrame:
        """Return entries for prefix tokens shared by multiple sets, with each token's ``best`` leader.

        ``reach`` is the maximum size of a similar set if this is the first token the two share.
        """
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        size, shared = col("size"), col("shared")
        length = (
            shared
            - integer_divide(size * numerator + denominator - 1, lit(denominator))
            + 1
        ).cast("int")
        rarity = [
            (1 - shared / size).alias("own"),
            (-col("tokens")[0]).alias("rarest"),
            "set",
        ]
        max_size = (
            integer_divide(
                (shared - col("at")) * (numerator + denominator), lit(numerator)
            )
            - size
        )
        prefixes = (
            self._sets.withColumn("shared", F.size("tokens").cast("long"))
            .withColumn("rarity", struct(*rarity))
            .select("*", posexplode(F.slice("tokens", 1, length)).alias("at", "token"))
            .withColumns({"reach": max_size, "weight": shared + _TOKENS_PER_SET})
        )
        shared_tokens = (
            prefixes.groupBy("token")
            .agg(count("*").alias("holders"), F.min("rarity").alias("best"))
            .filter("holders > 1")
        )
        entries = prefixes.select("token", "set", "size", "reach", "weight")
        return store(
            LookupTable(shared_tokens.drop("holders"), ["token"], small=False).join(
                entries, "inner"
            )
        )

    def _open_entries(self, labels: DataFrame) -> DataFrame:
        """Return entries whose token spans multiple labels and trees, with its ``largest`` label."""
        entries = self._prefixes.drop("best").join(labels, "set")
        tree = col("tree")
        token_stats = (
            entries.groupBy("token", "label")
            .agg(
                count("*").alias("n"),
                F.min(tree).alias("tree"),
                F.max(tree).alias("last"),
            )
            .groupBy("token")
            .agg(
                F.max(struct("n", "label", "tree")).alias("largest"),
                ((count("*") > 1) & (F.min("tree") != F.max("last"))).alias("is_open"),
            )
        )
        unresolved_tokens = LookupTable(
            token_stats.filter("is_open"), ["token"], small=False
        )
        return store(
            unresolved_tokens.join(entries, "inner", sample_from=self._prefixes)
        )

    def _search_own_trees(
        self, search_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        members = self._places.select("set", "tree", lit(False).alias("is_guest"))
        leaders = self._places.select("leader", "tree", lit(True)).distinct()
        rows = self._with_tokens(members.union(leaders))
        threshold = self._threshold
        return rows.groupBy("tree").applyInArrow(
            lambda tree: search_fn(tree, threshold), schema
        )

    def _visit(self, labels: DataFrame, routes: DataFrame, thin: bool) -> DataFrame:
        """Probe other trees for edges between labels, replicating heavily probed trees."""
        routes = store(routes.distinct())
        threshold = self._threshold
        num_replicas = ceil(F.sum("weight") / self._tree_tokens).alias("copies")
        replica_counts = store(routes.groupBy("tree").agg(num_replicas))
        probes = LookupTable(replica_counts, ["tree"], small=False).join(
            routes, "inner"
        )
        probes = probes.withColumn("copy", pmod(xxhash64("set"), "copies"))
        replicas = replica_counts.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        members = LookupTable(labels, ["tree"], small=False).join(replicas, "inner")
        columns = ["set", "tree", "copy", "label"]
        rows = probes.select(*columns, lit(True).alias("is_guest"))
        return (
            self._with_tokens(rows.union(members.select(*columns, lit(False))))
            .groupBy("tree", "copy")
            .applyInArrow(
                lambda replica: _probe_tree(replica, threshold, thin), _EDGE_SCHEMA
            )
        )

    def _with_tokens(self, rows: DataFrame) -> DataFrame:
        return LookupTable(self._sets, ["set"], small=False).join(rows, "inner")


def _route_sample_probes(entries: DataFrame) -> DataFrame:
    """Route one set per label to a tree of each largest label that it shares a token with."""
    sample_probes = (
        entries.filter(col("label") != col("largest.label"))
        .filter(col("tree") != col("largest.tree"))
        .groupBy("label", col("largest.tree").alias("tree"))
        .agg(F.max(struct(col("reach") / col("size"), "set", "weight")).alias("scout"))
    )
    return sample_probes.select("scout.set", "tree", "label", "scout.weight")


def _route_all_probes(
    probe_entries: DataFrame, entries: DataFrame, condition: Column
) -> DataFrame:
    """Route each probe to every other tree with a candidate match, subject to ``condition``."""
    targets = entries.groupBy("token", col("tree").alias("target")).agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )
    return (
        LookupTable(targets, ["token"], small=False)
        .join(probe_entries, "inner")
        .filter((col("target") != col("tree")) & condition)
        .filter((col("smallest") <= col("reach")) & (col("size") <= col("furthest")))
        .select("set", col("target").alias("tree"), "label", "weight")
    )


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    roots = LookupTable(connected_components(edges).toDF("label", "root"), ["label"])
    merged_label = coalesce("root", "label").alias("label")
    return store(roots.join(labels).select("set", "tree", merged_label))


def _similarity_join(
    members: pa.Table, probes: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Return the indices of all similar (member, probe) pairs as an array of shape ``(2, n)``."""
    tree = PrefixTree(OrderedSets.of(members))
    matches = [
        np.stack(pairs) for pairs in tree.similar(OrderedSets.of(probes), threshold)
    ]
    return np.hstack([np.zeros((2, 0), np.int64), *matches])


def _label_members(tree: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each set with a representative of its component in the tree, preferring the leader."""
    tree = tree.sort_by([("is_guest", "descending"), ("set", "ascending")])
    labels = tree["set"].take(
        _label_components(len(tree), *_similarity_join(tree, tree, threshold))
    )
    labelled = tree.select(["set", "tree"]).append_column("label", labels)
    return labelled.filter(pc.invert(tree["is_guest"]))


def _pair_members(tree: pa.Table, threshold: Fraction) -> pa.Table:
    members = tree.filter(pc.invert(tree["is_guest"]))
    pairs = _similarity_join(members, members, threshold)
    left, right = members["set"].to_numpy()[pairs[:, pairs[0] < pairs[1]]]
    return pa.table({"left": left, "right": right})


def _probe_tree(replica: pa.Table, threshold: Fraction, thin: bool) -> pa.Table:
    """Return edges between member and probe labels, or one label-to-root edge each if ``thin``."""
    probes = replica.filter(replica["is_guest"])
    members = replica.filter(pc.invert(replica["is_guest"]))
    member_indices, probe_indices = _similarity_join(members, probes, threshold)
    left = members["label"].to_numpy()[member_indices]
    right = probes["label"].to_numpy()[probe_indices]
    if thin:
        left, endpoints = np.unique([left, right], return_inverse=True)
        right = left[
            _label_components(len(left), *endpoints.reshape(2, len(member_indices)))
        ]
    return pa.table({"left": left, "right": right})


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
