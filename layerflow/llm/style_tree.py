"""Main-text extraction with site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
layouts of all pages of a host are merged into one tree. Subtrees with the same structure and text
on every page are boilerplate; those that vary are content. Merging and scoring are aggregations,
and each page is joined only to its own nodes, so a host's tree never has to fit in a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from layerflow.llm.documents import text_or_empty
from layerflow.llm.page_outline import TEXT_LABEL, Node, Outline, digest
from layerflow.llm.runtime import Batches, prepare_python_tasks, store, stored_result
from layerflow.operators.skew import LookupTable

MIN_PAGES = 3
NOISE_THRESHOLD = 0.25

# Raised to a node's style count, this gives the share of importance inherited from its children.
_ATTENUATION = 0.9
# A block that appears on this many pages has maximum entropy. Rotating ads reach this count.
_WIDE_SPREAD = 8
_MAX_LINK_SHARE = 0.8
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

_PAGE = ("host", "html_hash")
_NODE = ("host", "path", "parent", "depth", "label")
_NODE_SCHEMA = "host STRING, path BIGINT, parent BIGINT, depth BIGINT, label STRING"


@stored_result
def build_style_trees(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Merge each host's pages into a tree and score each node's ``importance`` from 0 to 1.

    A container's ``entropy`` is computed over its styles (its sequences of children). A leaf's is
    one minus the mean entropy of its blocks' distribution over pages. Every node on at least
    ``min_pages`` pages is scored, regardless of host size. Pages without a host are excluded.
    """
    feature_counts = (
        pages.select(_host().alias("host"), text_or_empty("html").alias("html"))
        .filter(col("host") != "")
        .mapInArrow(
            _count_features, f"{_NODE_SCHEMA}, feature BIGINT, n BIGINT, chars BIGINT"
        )
        .groupBy(*_NODE, "feature")
        .agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"))
    )
    n = when(col("feature").isNotNull(), col("n"))
    capped_n = when(n > _WIDE_SPREAD, _WIDE_SPREAD).otherwise(n)
    nodes = store(
        feature_counts.groupBy(*_NODE)
        .agg(
            F.max("n").alias("pages"),
            F.sum("chars").alias("chars"),
            F.count("feature").alias("features"),
            avg(log(capped_n)).alias("per_block"),
            (F.sum(n * log(n)) / F.sum(n)).alias("per_page"),
        )
        .filter(col("pages") >= max(min_pages, 2))
    )
    block_noise = col("per_block") / log(least("pages", lit(_WIDE_SPREAD)))
    style_noise = col("per_page") / log("pages")
    # Round so the result does not depend on floating-point summation order.
    entropy = F.round(
        1 - when(col("label") == TEXT_LABEL, block_noise).otherwise(style_noise), 9
    )
    scored_nodes = nodes.select(
        *_NODE, "pages", "chars", "features", entropy.alias("entropy")
    )
    return _with_importance(scored_nodes)


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, one block per line in page order.

    A subtree is pruned if its importance in ``trees`` (built from ``pages`` by default) is below
    ``threshold`` times that of the page's most informative text node. Entropy cannot detect reader
    comments, which never repeat, so content that the markup places outside the article is also
    removed. Hosts with too few pages and null or invalid URLs get only this markup-based filter.

    Null or empty HTML yields empty text, malformed markup is parsed as in a browser, and duplicate
    rows get identical results. Other columns are ignored.
    """
    trees = build_style_trees(pages) if trees is None else trees
    rows = prepare_python_tasks(pages).select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        _host().alias("host"),
        text_or_empty("html").alias("html"),
    )
    # Hash collisions within a host are harmless: the pages just receive each other's nodes too.
    rows = rows.withColumn("html_hash", xxhash64("html"))
    page_lookup = LookupTable(_importance_by_page(rows, trees), _PAGE)
    extract = partial(_extract, threshold=threshold)
    return page_lookup.join(rows).mapInArrow(
        extract, "page_id BIGINT, url STRING, text STRING"
    )


def main_text(html: str, importance: Mapping[int, float], threshold: float) -> str:
    """Extract the main text of one page. Nodes missing from ``importance`` default to 1."""
    outline = Outline(html)
    nodes = _filter_to_article(_remove_boilerplate(outline))
    leaves = [node for node in nodes if node.label == TEXT_LABEL]
    if not leaves:
        return ""
    node = max(
        leaves, key=lambda leaf: (importance.get(leaf.path, 1) * leaf.chars, leaf.chars)
    )
    min_importance = threshold * importance.get(node.path, 1)
    content_paths = set()
    while node:
        content_paths.add(node.path)
        node = node.parent
    for node in nodes:
        if (
            node.parent.path in content_paths
            and importance.get(node.path, 1) >= min_importance
        ):
            content_paths.add(node.path)
    return "\n".join(
        text for leaf, text in outline.blocks if leaf.path in content_paths
    )


def _host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST, 1))


def _remove_boilerplate(outline: Outline) -> list[Node]:
    """Return the non-root nodes that the markup does not flag as boilerplate, parents first."""
    root, nodes = outline.nodes[0], []
    retained_paths = {root.path}
    for node in outline.nodes[1:]:
        # A node with the headline and most of the text wraps the article, regardless of its label.
        is_wrapper = node.has_headline and 2 * node.chars > root.chars
        is_menu = not node.in_article and node.link_chars > _MAX_LINK_SHARE * node.chars
        if node.parent.path in retained_paths and (
            is_wrapper or not (node.is_furniture or is_menu)
        ):
            retained_paths.add(node.path)
            nodes.append(node)
    return nodes


def _filter_to_article(nodes: list[Node]) -> list[Node]:
    """Drop text nodes outside the article, if the article can be identified."""
    leaves = [node for node in nodes if node.label == TEXT_LABEL]
    article_leaves = [leaf for leaf in leaves if leaf.in_article]
    article_paths = {leaf.path for leaf in article_leaves}
    if not any(leaf.has_headline for leaf in article_leaves):
        half_chars = sum(leaf.chars for leaf in leaves) / 2
        if sum(leaf.chars for leaf in article_leaves) > half_chars:
            article_paths |= {leaf.path for leaf in leaves if leaf.has_headline}
        else:
            article_paths = _find_headline_paths(nodes, half_chars)
    return [
        node for node in nodes if node.label != TEXT_LABEL or node.path in article_paths
    ]


def _find_headline_paths(nodes: list[Node], min_chars: float) -> set[int]:
    """Return the paths in the smallest container with the headline and over ``min_chars`` of text.

    Includes sibling subtrees with the same label. Falls back to all paths if none qualifies.
    """
    chars = Counter()
    for node in reversed(nodes):
        if node.has_headline and chars[node.path] > min_chars:
            paths = {
                n.path
                for n in nodes
                if n.parent is node.parent and n.label == node.label
            }
            for other in nodes:
                if other.parent.path in paths:
                    paths.add(other.path)
            return paths
        chars[node.parent.path] += (
            node.chars if node.label == TEXT_LABEL else chars[node.path]
        )
    return {node.path for node in nodes}


def _count_features(batches: Batches) -> Batches:
    """Count pages per node and feature (style or block). A null feature holds the node's totals."""
    for batch in batches:
        counts, chars = Counter(), Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            outline, node_keys = Outline(html), {}
            for node in outline.nodes:
                parent = node.parent and node.parent.path
                node_key = node_keys[node.path] = (
                    host,
                    node.path,
                    parent,
                    node.depth,
                    node.label,
                )
                counts[node_key, None] += 1
                chars[node_key, None] += node.chars
                if node.label != TEXT_LABEL:
                    counts[node_key, digest(" ".join(node.children))] += 1
            counts.update(
                {(node_keys[leaf.path], digest(text)) for leaf, text in outline.blocks}
            )
        rows = [(*key[0], key[1], count, chars[key]) for key, count in counts.items()]
        types = [pa.string(), *[pa.int64()] * 3, pa.string(), *[pa.int64()] * 3]
        columns = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]
        yield pa.record_batch(columns, [*_NODE, "feature", "n", "chars"])


def _with_importance(nodes: DataFrame) -> DataFrame:
    """Blend each container's entropy with its children's importance, weighted by text length.

    A node's ``template`` character count is its own plus a share of its children's. Counts are
    propagated to each ``ancestor`` by pointer doubling, so a depth of 1,000 takes ten iterations.
    """
    join_keys = ["host", "path"]
    chars = col("chars")
    template = col("template")
    is_blended = (col("label") != TEXT_LABEL) & (chars > 0)
    child_weight = when(is_blended, F.pow(lit(_ATTENUATION), "features")).otherwise(0.0)
    own_template = (1 - child_weight) * (1 - col("entropy")) * chars
    # The factor is the cumulative attenuation of the nodes between a node and its ancestor.
    tree = nodes.withColumns(
        {"template": own_template, "ancestor": col("parent"), "factor": lit(1.0)}
    )
    for _ in range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        descendant_totals = (
            tree.filter(col("ancestor").isNotNull())
            .groupBy("host", col("ancestor").alias("path"))
            .agg(F.sum(col("factor") * template).alias("below"))
        )
        ancestor_links = tree.select(
            "host",
            col("path").alias("ancestor"),
            col("ancestor").alias("next_ancestor"),
            (child_weight * col("factor")).alias("next_factor"),
        )
        # Avoid null-key skew: a node with no ancestor joins to itself, which still yields null.
        keyed_tree = tree.withColumn("ancestor", coalesce("ancestor", "path"))
        tree = store(
            LookupTable(ancestor_links, ["host", "ancestor"])
            .join(keyed_tree)
            .join(descendant_totals, join_keys, "left")
            .select(
                *nodes.columns,
                (template + child_weight * coalesce("below", lit(0.0))).alias(
                    "template"
                ),
                col("next_ancestor").alias("ancestor"),
                (col("factor") * col("next_factor")).alias("factor"),
            )
        )
    blended_score = F.round(greatest(1 - template / chars, lit(0.0)), 9)
    importance = when(is_blended, blended_score).otherwise(col("entropy"))
    return tree.select(*nodes.columns, importance.alias("importance"))


@stored_result
def _importance_by_page(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Collect the node scores needed to extract each distinct page's text into ``judged``."""
    paths = store(
        rows.filter(col("host") != "")
        .select(*_PAGE, "html")
        .mapInArrow(_list_paths, "host STRING, html_hash BIGINT, paths ARRAY<BIGINT>")
        .select(*_PAGE, explode("paths").alias("path"))
    )
    path_lookup = LookupTable(
        trees.select("host", "path", "importance"), ["host", "path"]
    )
    node_scores = collect_set(struct("path", "importance")).alias("judged")
    return path_lookup.join(paths, "inner").groupBy(*_PAGE).agg(node_scores)


def _list_paths(batches: Batches) -> Batches:
    """List the paths to score after markup filtering. A sole leaf is always kept, so is skipped."""
    for batch in batches:
        paths = []
        for html in batch["html"].to_pylist():
            nodes = _filter_to_article(_remove_boilerplate(Outline(html)))
            has_multiple_leaves = sum(node.label == TEXT_LABEL for node in nodes) > 1
            paths.append([node.path for node in nodes] if has_multiple_leaves else [])
        yield batch.select(_PAGE).append_column(
            "paths", pa.array(paths, pa.list_(pa.int64()))
        )


def _extract(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        texts = []
        for html, node_scores in zip(batch["html"], batch["judged"]):
            importance = {
                node["path"]: node["importance"] for node in node_scores.as_py() or []
            }
            texts.append(main_text(html.as_py(), importance, threshold))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
