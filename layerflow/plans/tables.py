"""Table definitions for the book warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from layerflow.operators.facts import UNKNOWN_KEY
from layerflow.schemas import (
    AUDIT_SCHEMA,
    CHANGE_SCHEMA,
    ENTITIES_SCHEMA,
    LABEL,
    READING_COLUMNS,
    READING_SCHEMA,
    READS_SCHEMA,
    STORE_SCHEMA,
    TEXTS_SCHEMA,
)
from layerflow.sources.warehouse import LOAD_TIME, Table

LOAD_NUMBER = "load_no"


@dataclass(frozen=True)
class Dataset:
    """A source delivered as full snapshots. Change detection uses only its ``business`` columns.

    ``bulk`` marks a source with a large number of rows per file.
    """

    name: str
    source_schema: str
    business: tuple[str, ...]
    bulk: bool = False

    @property
    def loads(self) -> Table:
        """The table of all non-empty loads, partitioned by load number."""
        schema = f"{LOAD_NUMBER} BIGINT NOT NULL, {self.first_baseline.schema}"
        return Table("bronze", f"{self.name}_loads", schema, partition_by=LOAD_NUMBER)

    @property
    def first_baseline(self) -> Table:
        """The baseline for the first load. Empty unless seeded from an existing snapshot."""
        schema = f"{self.source_schema}, {AUDIT_SCHEMA}"
        return Table("bronze", f"{self.name}_first_baseline", schema)

    @property
    def delta(self) -> Table:
        """The table of new and changed rows, partitioned by run."""
        schema = f"run_id BIGINT NOT NULL, {self.first_baseline.schema}"
        return Table("silver", f"{self.name}_delta", schema, partition_by="run_id")


class Datasets(NamedTuple):
    """The three sources of a run. Each may declare more columns than downstream stages need."""

    reads: Dataset
    texts: Dataset
    entities: Dataset


READS = Dataset("reads", READS_SCHEMA, READING_COLUMNS, bulk=True)
TEXTS = Dataset("texts", TEXTS_SCHEMA, ("id", "text"))
ENTITIES = Dataset("entities", ENTITIES_SCHEMA, ("name",))
DATASETS = Datasets(READS, TEXTS, ENTITIES)

# Ingestion
QUARANTINED_FILES = Table(
    "bronze", "quarantined_files", f"{AUDIT_SCHEMA}, reason STRING", sparse=True
)
DELTA_LOG = Table(
    "silver",
    "delta_log",
    "dataset STRING, run_id BIGINT, baseline_run_id BIGINT, loaded_rows BIGINT, delta_rows BIGINT",
)
LATE_BATCHES = Table(
    "silver",
    "late_batches",
    "job STRING, number BIGINT, reason STRING, refused_at TIMESTAMP_NTZ",
    defaults={"refused_at": LOAD_TIME},
)
DELIVERY_ACCOUNT = Table(
    "silver",
    "delivery_account",
    f"file_path STRING, outcome STRING, {LABEL} STRING, kept_path STRING",
)
SWEPT_FILES = Table("bronze", "swept_files", "file_path STRING", sparse=True)

# Entities
CLEAN_ENTITIES = Table(
    "silver", "entities_clean", f"run_id BIGINT, name STRING, {AUDIT_SCHEMA}"
)
ENTITY_REGISTRY = Table(
    "silver",
    "entity_registry",
    "name STRING NOT NULL, id BIGINT NOT NULL, first_run_id BIGINT NOT NULL, "
    "created_at TIMESTAMP_NTZ NOT NULL, source STRING NOT NULL, md5 STRING NOT NULL",
)
MENTIONS = Table("silver", "mentions", "id STRING, name STRING, occurrences BIGINT")
MENTION_CHANGES = Table(
    "silver",
    "mention_changes",
    f"run_id BIGINT, {MENTIONS.schema}, change_action STRING",
)
ENTITY_FLAGS = Table("silver", "entity_flags")
FLAGGED_NAMES = Table("silver", "entity_flag_names", ENTITIES_SCHEMA)

# Texts
CLEAN_TEXTS = Table(
    "silver", "texts_clean", f"run_id BIGINT, text STRING, id STRING, {AUDIT_SCHEMA}"
)
ENRICHED_TEXTS = Table("silver", "texts_enriched")
LABELLED_TEXTS = Table("silver", "texts_labelled", STORE_SCHEMA)
CLEAN_MENTIONS = Table("silver", "texts_clean_mentions", "id STRING, name STRING")
SOURCE_CHANGES = Table(
    "silver",
    "source_text_changes",
    "run_id BIGINT, id STRING, change_action STRING, is_update BOOLEAN, text STRING",
    partition_by="run_id",
)
DISTINCT_TEXTS = Table(
    "silver",
    "texts_distinct",
    "text STRING NOT NULL, id STRING NOT NULL, files BIGINT, first_seen TIMESTAMP_NTZ",
    row_key="sha2(text, 256)",
    changing=("id", "files", "first_seen"),
)

# Text store and its change feed
TEXT_STORE = Table(
    "silver",
    "text_store",
    STORE_SCHEMA,
    row_key="concat_ws(' ', id, xxhash64(text), xxhash64(etl_created_at, etl_source))",
    changing=(LABEL,),
)
TEXT_CHANGES = Table(
    "silver",
    "text_changes",
    f"batch_id BIGINT NOT NULL, {STORE_SCHEMA}, {CHANGE_SCHEMA}",
    defaults={"changed_at": LOAD_TIME},
    partition_by="batch_id",
    sparse=True,
)
MERGE_REJECTS = Table(
    "silver", "merge_rejects", f"batch_id BIGINT, {STORE_SCHEMA}, reason STRING"
)
MERGE_HISTORY = Table("silver", "merge_history", f"batch_id BIGINT, {STORE_SCHEMA}")
PREDICTIONS = Table(
    "silver",
    "predictions",
    "id STRING, old_label STRING, new_label STRING, confidence DOUBLE, changed BOOLEAN",
)

# Readings. Tables that receive appends or corrections are partitioned by day.
UNDATED = "undated"
_DAY = f"coalesce(string(to_date(datetime)), '{UNDATED}')"
VALID_READS = Table("silver", "reads_valid", f"{READING_SCHEMA}, copies BIGINT")
QUARANTINED_READS = Table(
    "silver", "reads_quarantine", f"{VALID_READS.schema}, verdict STRING", sparse=True
)
READS_HISTORY = Table("silver", "reads_history")
MERGED_READS = Table(
    "silver",
    "reads_merged",
    f"{READING_SCHEMA}, first_readers BIGINT, corrections BIGINT",
    partition_by=_DAY,
    sparse=True,
    split_by=("text_id", "datetime"),
)
COUNTED_READS = Table(
    "silver",
    "reads_counted",
    READING_SCHEMA,
    partition_by=_DAY,
    sparse=True,
    split_by=READING_COLUMNS,
)

# Text dimension (SCD Type 2)
DIM_TEXT = Table(
    "gold",
    "dim_text",
    f"sk BIGINT NOT NULL, id STRING NOT NULL, text STRING, {LABEL} STRING NOT NULL, "
    "effective_from TIMESTAMP_NTZ NOT NULL, is_effective BOOLEAN",
    defaults={"effective_from": LOAD_TIME, "is_effective": "true"},
    row_key="sk",
    changing=("is_effective",),
)
DIM_REJECTS = Table(
    "gold",
    "dim_text_rejects",
    f"batch_id BIGINT, {TEXTS_SCHEMA}, {LABEL} STRING, reason STRING",
    defaults={"batch_id": "NULL"},
    sparse=True,
)
DIM_BATCHES = Table("gold", "dim_text_batches", "sk BIGINT, id STRING, batch_id BIGINT")
DIM_KEY_MAP = Table(
    "gold", "dim_text_key_map", "sk BIGINT, kept_sk BIGINT", sparse=True
)

# Early-arriving facts (no dimension row yet) get a separate daily partition that re-keying rewrites.
WAITING = ".waiting"
FACT_READS = Table(
    "gold",
    "fact_reads",
    f"run_id BIGINT, text_sk BIGINT NOT NULL, {READING_SCHEMA}, day DATE",
    defaults={"run_id": "NULL", "day": "to_date(datetime)"},
    partition_by=f"{_DAY} || IF(text_sk = {UNKNOWN_KEY}, '{WAITING}', '')",
    sparse=True,
    split_by=READING_COLUMNS,
)

# Aggregates and replies
DAILY_TOTALS = Table(
    "gold",
    "daily_totals",
    "text_id STRING, day DATE, total_readers BIGINT",
    partition_by="day",
    sparse=True,
)
DAILY_TOTAL_CHANGES = Table(
    "gold",
    "daily_total_changes",
    "run_id BIGINT, text_id STRING, day DATE, old_total BIGINT, new_total BIGINT",
)
HOURLY_TOTALS = Table(
    "gold",
    "hourly_totals",
    f"{LABEL} STRING, hour_start TIMESTAMP_NTZ, "
    "readings BIGINT, total_readers BIGINT, peak_readers BIGINT",
    partition_by="to_date(hour_start)",
    sparse=True,
)
REPLIES = Table(
    "gold", "replies", "request_id BIGINT NOT NULL, status STRING, label STRING"
)

# All tables above, keyed by qualified name, such as "gold.dim_text".
BY_NAME = {
    str(table): table
    for table in [
        *(value for value in list(globals().values()) if isinstance(value, Table)),
        *(table for d in DATASETS for table in (d.loads, d.first_baseline, d.delta)),
    ]
}
