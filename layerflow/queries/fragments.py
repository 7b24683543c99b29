"""DuckDB SQL fragments shared across queries."""

RUN_TIME_LITERAL = "TIMESTAMP '2024-04-01 02:00:00'"

STORE_VALUES = "text, etl_created_at, etl_source, universo_literario"

VALID_READINGS = """
    SELECT DISTINCT text_id, datetime, readers FROM readership
    WHERE text_id IS NOT NULL AND datetime IS NOT NULL AND readers >= 0
"""

CURRENT_VERSIONS = """
    SELECT * FROM dim_text WHERE is_effective QUALIFY sk = max(sk) OVER (PARTITION BY id)
"""

LABELLED_READINGS = f"""
    SELECT r.*, coalesce(universo_literario, 'unknown') AS universo_literario
    FROM ({VALID_READINGS}) r LEFT JOIN ({CURRENT_VERSIONS}) ON id = text_id
"""

ENTITY_LINES = r"""
    SELECT unnest(regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
               AS name,
           file_path AS etl_source
    FROM (SELECT *, regexp_replace(content, '^\x{FEFF}', '') AS body FROM landing_files)
    WHERE suffix(file_path, '.txt') AND body <> ''
"""

ACCEPTED_SCORES = """
    SELECT * FROM (SELECT DISTINCT * FROM scored_texts WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY batch_id, id) = 1
"""

VERSION_CHANGES = """
    SELECT DISTINCT batch_id, id, text, universo_literario, changed_at FROM text_changes
    WHERE change_action = 'INSERT' AND universo_literario IS NOT NULL
"""


def stripped(value: str) -> str:
    """Return SQL that trims leading and trailing whitespace from a string."""
    whitespace = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"
    return f"regexp_replace({value}, '^{whitespace}|{whitespace}$', '', 'g')"


def upper(value: str) -> str:
    """Return SQL that uppercases a string.

    DuckDB maps characters one-to-one, so common multi-character expansions are applied explicitly.
    """
    return f"upper(replace(replace(replace({value}, 'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'))"


def tokens(value: str) -> str:
    """Return SQL that splits a string into a list of uppercase tokens."""
    return rf"regexp_extract_all(coalesce({upper(value)}, ''), '[\pL\pN]+')"


def is_json_object(value: str) -> str:
    """Return SQL that checks whether a string is a single JSON object."""
    return f"coalesce(json_type(TRY_CAST({value} AS JSON)) = 'OBJECT', false)"


def json_string(value: str, field: str) -> str:
    """Return SQL that extracts a top-level JSON string field, or null if there is none."""
    arguments = f"TRY_CAST({value} AS JSON), '$.{field}'"
    return f"if(json_type({arguments}) = 'VARCHAR', json_extract_string({arguments}), NULL)"


def json_files() -> str:
    """Return SQL that parses the JSON landing files."""
    return f"""
        SELECT file_path AS etl_source, {json_string("content", "id")} AS id,
               {json_string("content", "text")} AS text,
               NOT {is_json_object("content")} AS is_corrupt, modified_at
        FROM landing_files WHERE suffix(file_path, '.json')
    """


def latest_run(loads: str) -> str:
    """Return SQL that selects the rows from a table's latest run."""
    return f"SELECT * FROM {loads} WHERE run_id = (SELECT max(run_id) FROM {loads})"


def baselines(loads: str) -> str:
    """Return SQL that tags each run's rows with the next run's id, as that run's baseline."""
    return f"""
        SELECT l.* REPLACE (next_run AS run_id)
        FROM {loads} l JOIN (
            SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run
            FROM {loads} GROUP BY run_id
        ) USING (run_id)
        WHERE next_run IS NOT NULL
    """


def latest_names() -> str:
    """Return SQL that selects the distinct, normalized entity names from the latest load."""
    return f"""
        SELECT DISTINCT {upper(stripped("name"))} AS name
        FROM ({latest_run("entity_loads")}) WHERE name IS NOT NULL
    """


def mentions(
    texts: str = "text_store", key: str = "id", names: str | None = None
) -> str:
    """Return SQL that counts mentions per text key and entity name."""
    return f"""
        SELECT {key}, name, count(*) AS occurrences
        FROM (
            SELECT {key}, name, place - step AS start
            FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
                  FROM (SELECT {key}, {tokens("text")} AS words FROM {texts}))
            JOIN (SELECT name, len(words) AS size, unnest(words) AS word,
                         generate_subscripts(words, 1) AS step
                  FROM (SELECT name, {tokens("name")} AS words FROM ({names or latest_names()})))
            USING (word)
            GROUP BY {key}, name, start, size HAVING count(*) = size
        )
        GROUP BY ALL
    """


def ranked_classes(texts: str = "text_store", key: str = "id") -> str:
    """Return SQL that scores and ranks every label per text key and model version."""
    return f"""
        SELECT {key}, model_version, ['got', 'lotr', 'hp'][class_index + 1] AS label,
               coalesce(total, 0)::BIGINT AS score,
               row_number() OVER (PARTITION BY {key}, model_version
                                  ORDER BY coalesce(total, 0) DESC, class_index) AS place
        FROM (SELECT *, unnest([0, 1, 2]) AS class_index
              FROM (SELECT {key}, unnest((SELECT list(DISTINCT model_version) FROM model_weights))
                               AS model_version
                    FROM {texts}))
        LEFT JOIN (SELECT {key}, model_version, class_index, sum(weight) AS total
                   FROM (SELECT {key}, unnest({tokens("text")}) AS token FROM {texts})
                   JOIN model_weights USING (token) GROUP BY ALL)
        USING ({key}, model_version, class_index)
    """


def predicted_labels(texts: str = "text_store", key: str = "id") -> str:
    """Return SQL that predicts a ``label`` per text key using the latest model."""
    return f"""
        SELECT {key}, label FROM ({ranked_classes(texts, key)})
        WHERE place = 1 AND model_version = (SELECT max(model_version) FROM model_weights)
    """


def dimension_after(changes_sql: str) -> str:
    """Return SQL for the dimension with one version added per row of ``changes_sql``.

    ``changes_sql`` must provide the columns of ``VERSION_CHANGES``.
    """
    return f"""
        WITH added AS MATERIALIZED (
            SELECT (SELECT greatest(max(sk), 0) FROM dim_text)
                       + row_number() OVER (ORDER BY batch_id, id) AS sk,
                   id, text, universo_literario, changed_at AS effective_from,
                   batch_id = max(batch_id) OVER (PARTITION BY id) AS is_effective
            FROM ({changes_sql})
        )
        SELECT * REPLACE (if(id IN (SELECT id FROM added), false, is_effective) AS is_effective)
        FROM dim_text
        UNION ALL BY NAME SELECT * FROM added
    """


def numbered_versions(dim_sql: str) -> str:
    """Return SQL that numbers each id's dimension versions in surrogate key order."""
    return f"""
        SELECT id, (row_number() OVER (PARTITION BY id ORDER BY sk))::INT AS version_no,
               sk, text, universo_literario, effective_from, is_effective
        FROM ({dim_sql})
    """


def keyed_facts(readings_sql: str) -> str:
    """Return SQL that adds the text's current surrogate key to each reading, or -1 if unmatched."""
    return f"""
        SELECT coalesce(sk, -1) AS text_sk, r.*
        FROM ({readings_sql}) r LEFT JOIN ({CURRENT_VERSIONS}) ON id = text_id
    """
