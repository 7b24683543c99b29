"""Queries for character entities: the registry, mentions and mention analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.functions.text import tokens
from layerflow.operators import characters, mentions
from layerflow.operators.clean import clean_entities
from layerflow.operators.reports import weekly_totals
from layerflow.operators.snapshots import RUN, run_ids, snapshot
from layerflow.plans import names as jobs
from layerflow.plans.tables import ENTITY_FLAGS, ENTITY_REGISTRY, MENTION_CHANGES
from layerflow.queries import fragments as sql
from layerflow.queries.inputs import (
    read_latest_names,
    read_input,
    read_repartitioned,
    create_scratch_warehouse,
)
from layerflow.schemas import LABEL


def entity_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each raw name with a stable surrogate key, first-seen lineage and MD5 hash."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step() as step:
        jobs.register_names(step, read_input(spark, data_dir, "entity_loads"))
    return warehouse.read(ENTITY_REGISTRY)


ENTITY_REGISTRY_SQL = """
    SELECT name, row_number() OVER (ORDER BY run_id, name) AS id, run_id AS first_run_id,
           etl_created_at AS created_at, etl_source AS source, md5(name) AS md5
    FROM (FROM entity_loads WHERE name IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY name
                                     ORDER BY run_id, etl_created_at, etl_source) = 1)
"""


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return mention counts per stored text and name, using the latest name list."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    names = read_latest_names(spark, data_dir)
    with create_scratch_warehouse(spark, data_dir).step() as step:
        return jobs.rebuild_mentions(step, texts, names)


ENTITY_MENTIONS_SQL = sql.mentions()


def mentions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh mentions for each name list and return the inserts and deletes per run."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.step() as step:
        jobs.refresh_mentions(step, texts, read_input(spark, data_dir, "entity_loads"))
    return warehouse.read(MENTION_CHANGES).select(RUN, "id", "name", "change_action")


MENTIONS_REFRESH_SQL = f"""
    WITH lists AS (SELECT run_id, {sql.upper(sql.stripped("name"))} AS name FROM entity_loads),
    earlier AS ({sql.baselines("lists")}),
    moves AS (
        SELECT *, 'INSERT' AS change_action FROM (FROM lists EXCEPT FROM earlier)
        WHERE run_id > (SELECT min(run_id) FROM lists)
        UNION ALL SELECT *, 'DELETE' FROM (FROM earlier EXCEPT FROM lists)
    )
    SELECT run_id, id, name, change_action
    FROM moves JOIN ({sql.mentions(names="SELECT DISTINCT name FROM lists")}) USING (name)
"""


def entity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored texts in wide format, with one flag column per name set to false."""
    texts = read_input(spark, data_dir, "text_store")
    return mentions.entity_columns(texts, read_latest_names(spark, data_dir))


def entity_flags_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the flag table's schema for each name list and return the table without ``text``."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    name_lists = read_input(spark, data_dir, "entity_loads").select(RUN, "name")
    warehouse = create_scratch_warehouse(spark, data_dir)
    for run_id in run_ids(name_lists) or [None]:
        with warehouse.step() as step:
            jobs.evolve_flag_columns(
                step, texts, clean_entities(snapshot(name_lists, run_id))
            )
    return warehouse.read(ENTITY_FLAGS).drop("text")


def entity_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly reader totals per character, summed over the texts that mention it."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    names = read_latest_names(spark, data_dir)
    totals = weekly_totals(read_input(spark, data_dir, "readership"))
    return characters.weekly_reach(mentions.entity_mentions(texts, names), totals)


ENTITY_READERSHIP_SQL = f"""
    SELECT name, date_trunc('week', datetime)::DATE AS week_start,
           sum(readers)::BIGINT AS total_readers, count(DISTINCT text_id) AS texts
    FROM ({sql.VALID_READINGS}) JOIN ({sql.mentions()}) ON id = text_id
    GROUP BY ALL
"""


def entity_universe_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts that mention each name by label, and find its most frequent label."""
    texts = read_repartitioned(spark, data_dir, "text_store")
    names = read_latest_names(spark, data_dir)
    return characters.label_affinity(
        mentions.entity_mentions(texts, names, ["id", LABEL]), names
    )


ENTITY_UNIVERSE_AFFINITY_SQL = f"""
    SELECT * EXCLUDE (most),
           CASE most WHEN got_texts THEN 'got' WHEN lotr_texts THEN 'lotr' WHEN hp_texts THEN 'hp'
           END AS home,
           most / texts AS home_share
    FROM (
        SELECT name, count(id) AS texts,
               count(*) FILTER (universo_literario = 'got') AS got_texts,
               count(*) FILTER (universo_literario = 'lotr') AS lotr_texts,
               count(*) FILTER (universo_literario = 'hp') AS hp_texts,
               nullif(greatest(got_texts, lotr_texts, hp_texts), 0) AS most
        FROM ({sql.latest_names()})
        LEFT JOIN ({sql.mentions()}) USING (name) LEFT JOIN text_store USING (id)
        GROUP BY name
    )
"""


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of characters that co-occur in texts, with their Jaccard similarity."""
    return characters.cooccurrence(_build_name_matrix(spark, data_dir))


ENTITY_COOCCURRENCE_SQL = f"""
    WITH found AS (SELECT *, count(*) OVER (PARTITION BY name) AS texts FROM ({sql.mentions()}))
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS texts_both,
           a.texts AS texts_a, b.texts AS texts_b,
           count(*) / (a.texts + b.texts - count(*)) AS jaccard
    FROM found a JOIN found b ON a.id = b.id AND a.name < b.name
    GROUP BY a.name, b.name, a.texts, b.texts
"""


def entity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentioned character's PageRank in the bipartite graph of texts and names."""
    return characters.centrality(_build_name_matrix(spark, data_dir))


ENTITY_CENTRALITY_SQL = f"""
    WITH RECURSIVE found AS MATERIALIZED ({sql.mentions()}),
    links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY node) AS degree, count(DISTINCT node) OVER () AS nodes
        FROM (SELECT 'text:' || id AS node, 'name:' || name AS neighbour FROM found
              UNION ALL SELECT 'name:' || name, 'text:' || id FROM found)
    ), ranks AS (
        SELECT DISTINCT 0 AS iteration, node, 1 / nodes AS score FROM links
        UNION ALL
        SELECT iteration + 1, neighbour, 0.15::DOUBLE / nodes + 0.85 * sum(score / degree)
        FROM ranks JOIN links USING (node) WHERE iteration < 20
        GROUP BY iteration, neighbour, nodes
    )
    SELECT name, count(*) AS texts, score
    FROM found JOIN ranks ON node = 'name:' || name AND iteration = 20 GROUP BY ALL
"""


def _build_name_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_repartitioned(spark, data_dir, "text_store").select("text")
    matcher = mentions.NameMatcher(read_latest_names(spark, data_dir))
    return characters.build_cooccurrence_matrix(
        matcher.with_mentioned(texts, tokens("text"))
    )
