"""Jobs that keep the entity registry, mentions and flags in sync with the character name list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from layerflow.functions.basic import dictionary
from layerflow.functions.hashing import comparison_key, content_hash
from layerflow.functions.text import tokens
from layerflow.operators.changes import DELETE, INSERT, replay_changes
from layerflow.operators.clean import clean_entities
from layerflow.operators.dimensions import get_max_surrogate_key
from layerflow.operators.mentions import NameMatcher, entity_mentions
from layerflow.operators.ordering import assign_surrogate_keys, deduplicate_by_key
from layerflow.operators.skew import LookupTable
from layerflow.operators.snapshots import (
    RUN,
    build_presence_timeline,
    run_ids,
    get_state_transitions,
)
from layerflow.plans.tables import (
    ENTITY_FLAGS,
    ENTITY_REGISTRY,
    FLAGGED_NAMES,
    MENTION_CHANGES,
    MENTIONS,
)
from layerflow.schemas import AUDIT_COLUMNS
from layerflow.session import run_in_parallel, materialize
from layerflow.sources.warehouse import Transaction

MENTIONS_JOB = "mentions"


def register_names(step: Transaction, name_lists: DataFrame) -> None:
    """Append new raw names to the registry, assigning surrogate keys in order of first run."""
    registry = step.read(ENTITY_REGISTRY)
    first_seen = deduplicate_by_key(
        name_lists.filter(col("name").isNotNull()), ["name"], [RUN, *AUDIT_COLUMNS]
    )
    new_names = first_seen.join(registry, "name", "left_anti").select(
        "name",
        col(RUN).alias("first_run_id"),
        col("etl_created_at").alias("created_at"),
        col("etl_source").alias("source"),
        content_hash("name", "md5").alias("md5"),
    )
    last_id = get_max_surrogate_key(registry, "id")
    keyed_df = assign_surrogate_keys(
        new_names, last_id, ["first_run_id", "name"], key="id"
    )
    step.append(ENTITY_REGISTRY, keyed_df)


def rebuild_mentions(
    step: Transaction, texts: DataFrame, names: DataFrame
) -> DataFrame:
    """Overwrite the long-format mentions table and return it."""
    return step.replace(MENTIONS, entity_mentions(texts, names)).rows


def refresh_mentions(
    step: Transaction, texts: DataFrame, name_lists: DataFrame
) -> None:
    """Update the mentions to match the latest name list, and log each run's inserts and deletes.

    The texts are scanned once, and only for added or removed names. On the first call, that
    includes every name in the earliest list, which serves as the baseline and is not logged.
    """
    runs = run_ids(name_lists)
    last_run_id = step.position(MENTIONS_JOB)
    if last_run_id is not None:
        if last_run_id not in runs:
            raise ValueError(
                f"the mentions are at run {last_run_id}, whose name list is missing"
            )
        runs = runs[runs.index(last_run_id) :]
    if not runs or runs == [last_run_id]:
        return
    names = clean_entities(name_lists.select(RUN, "name"), per=[RUN])
    action = when(col("after"), INSERT).otherwise(DELETE).alias("change_action")
    name_changes = get_state_transitions(
        build_presence_timeline(names, ["name"], runs), runs
    ).select(RUN, "name", action)
    is_after_baseline = col(RUN) > runs[0]
    if last_run_id is None:
        step.truncate(MENTIONS)
    name_changes = materialize(
        name_changes if last_run_id is None else name_changes.filter(is_after_baseline)
    )
    mentions = entity_mentions(texts, name_changes.select("name").distinct())
    mention_changes = materialize(
        LookupTable(name_changes, ["name"]).join(mentions, "inner")
    )
    refreshed = replay_changes(
        step.read(MENTIONS), mention_changes, ["id", "name"], batch=RUN
    )
    run_in_parallel(
        step.spark,
        lambda: step.replace(MENTIONS, refreshed),
        lambda: step.append(MENTION_CHANGES, mention_changes.filter(is_after_baseline)),
    )
    step.advance(MENTIONS_JOB, runs[-1])


def evolve_flag_columns(
    step: Transaction, texts: DataFrame, names: DataFrame
) -> DataFrame:
    """Rewrite and return the wide table, with one flag column per listed name and one row per text.

    Texts already stored with the same id and content are scanned only for added names, and their
    other flags are carried over. New and changed texts are scanned for all names.
    """
    matcher = NameMatcher(names)
    texts = texts.select("id", "text")
    if step.exists(ENTITY_FLAGS):
        join_key = struct("id", comparison_key("text").alias("digest")).alias(
            "_version"
        )
        existing_df = step.read(ENTITY_FLAGS).select(
            join_key, col("mentioned").alias("_known")
        )
        joined_df = texts.select("*", join_key).join(
            existing_df.distinct(), "_version", "left"
        )
        new_name_matcher = NameMatcher(
            names.join(step.read(FLAGGED_NAMES), "name", "left_anti")
        )
        retained_names = F.filter(
            "_known", dictionary(dict.fromkeys(matcher.names, True), "boolean")
        )
        unchanged_df = joined_df.filter(isnotnull("_known"))
        backfilled_df = new_name_matcher.with_mentioned(
            unchanged_df, tokens("text")
        ).select(
            "id",
            "text",
            sort_array(concat(retained_names, "mentioned")).alias("mentioned"),
        )
        unmatched_df = joined_df.filter(isnull("_known")).select("id", "text")
        result_df = backfilled_df.unionByName(
            matcher.with_mentioned(unmatched_df, tokens("text"))
        )
    else:
        result_df = matcher.with_mentioned(texts, tokens("text"))
    flags, _ = run_in_parallel(
        step.spark,
        lambda: step.replace(ENTITY_FLAGS, matcher.with_flags(result_df)),
        lambda: step.replace(FLAGGED_NAMES, names),
    )
    return flags.rows
