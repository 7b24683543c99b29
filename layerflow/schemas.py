"""Column names and schema definitions for the book warehouse and its sources."""

# Literary universe labels, ordered by the classifier's class index.
LABELS = ("got", "lotr", "hp")
LABEL = "universo_literario"

# Row-level lineage: load timestamp and source file.
AUDIT_COLUMNS = ("etl_created_at", "etl_source")

# Natural key of a reading. Excludes the exporter's row index, which changes between exports.
READING_COLUMNS = ("text_id", "datetime", "readers")
EXPORT_INDEX_COLUMN = "__index_level_0__"

STORE_COLUMNS = ("id", "text", *AUDIT_COLUMNS, LABEL)

AUDIT_SCHEMA = "etl_created_at TIMESTAMP_NTZ, etl_source STRING"
READS_SCHEMA = f"datetime TIMESTAMP_NTZ, readers BIGINT, text_id STRING, {EXPORT_INDEX_COLUMN} BIGINT"
READING_SCHEMA = "text_id STRING, datetime TIMESTAMP_NTZ, readers BIGINT"
TEXTS_SCHEMA = "id STRING, text STRING"
ENTITIES_SCHEMA = "name STRING"
FILES_SCHEMA = "file_path STRING, content STRING, modified_at TIMESTAMP_NTZ"
STORE_SCHEMA = f"{TEXTS_SCHEMA}, {AUDIT_SCHEMA}, {LABEL} STRING"
CHANGE_SCHEMA = "change_action STRING, is_update BOOLEAN, changed_at TIMESTAMP_NTZ"

# Input table schemas. Each table is stored as <name>.parquet in the data directory.
INPUT_SCHEMAS = {
    "readership": READS_SCHEMA,
    "landing_files": FILES_SCHEMA,
    "read_loads": f"run_id BIGINT, {READS_SCHEMA}, {AUDIT_SCHEMA}",
    "text_loads": f"run_id BIGINT, {TEXTS_SCHEMA}, {AUDIT_SCHEMA}",
    "entity_loads": f"run_id BIGINT, {ENTITIES_SCHEMA}, {AUDIT_SCHEMA}",
    "text_store": STORE_SCHEMA,
    "scored_texts": f"batch_id BIGINT, {STORE_SCHEMA}",
    "text_changes": f"batch_id BIGINT, {STORE_SCHEMA}, {CHANGE_SCHEMA}",
    "dim_text": (
        f"sk BIGINT, {TEXTS_SCHEMA}, {LABEL} STRING, "
        "effective_from TIMESTAMP_NTZ, is_effective BOOLEAN"
    ),
    "model_weights": "model_version INT, token STRING, class_index INT, weight BIGINT",
    "training_texts": "example_id BIGINT, text STRING, label STRING",
    "predict_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
}
