"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "block",
    "row",
    "words",
    "measures",
    "first",
    "_race",
    "_carried_0",
    "a.`b`",
)


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some with non-ASCII characters."""
    rng = random.Random(seed)
    return [f"{rng.choice('wwwÉ語')}{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words: list[str], seed: int, edit_count: int) -> list[str]:
    """Return a copy of ``words`` with ``edit_count`` random substitutions applied."""
    rng, edited = random.Random(seed), list(words)
    for _ in range(edit_count):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(40)}"
    return edited


def generate_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages, nulls, duplicate rows and long texts."""
    base_words = generate_words(1, 120)
    passage = generate_words(2, 70)
    long_doc = generate_words(3, 30_000)
    texts = [replace_random_words(base_words, seed, seed % 5) for seed in range(25)]
    texts += [
        generate_words(seed, 30) + passage + generate_words(-seed, seed % 9)
        for seed in range(30, 40)
    ]
    texts += [generate_words(seed, seed - 39) for seed in range(40, 47)]
    texts += [
        long_doc,
        long_doc[:29_000],
        ["la"] * 150,
        passage + ["and"] + passage,
        generate_words(50, 200),
    ]
    rows = [(3 * i - 20, " ".join(words)) for i, words in enumerate(texts)]
    random.Random(0).shuffle(rows)
    duplicate_row = (500, " ".join(generate_words(51, 80)))
    return rows + [
        (200, None),
        (201, ""),
        (202, " \t\r\n\x0b\x0c"),
        (203, "\n\t".join(base_words).upper()),
        (204, "\xa0".join(base_words)),
        (205, "x" * 700),
        (206, "One two"),
        (207, "one  TWO\n"),
        (2**62, "  " + " \n".join(base_words) + " "),
        (None, " ".join(passage)),
        (None, " ".join(generate_words(52, 60))),
        (None, None),
        duplicate_row,
        duplicate_row,
        (500, " ".join(generate_words(51, 80) + ["more"])),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``."""
    return create_df(spark, schema, *rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    row = df.first().asDict()
    assert [row[name] for name in CONFLICTING_COLUMNS] == list(CONFLICTING_COLUMNS)
