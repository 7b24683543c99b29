"""Token-based matching of entity names in texts.

A text mentions a name if it contains the name's tokens consecutively, so case and punctuation are
ignored and partial words never match. Every occurrence is a match, including overlapping ones and
names nested in longer names. Names are supplied as a DataFrame with one distinct ``name`` per
row.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    posexplode,
    size,
    sort_array,
    transform,
)

from layerflow.functions.basic import collection_literal, dictionary
from layerflow.functions.text import tokens
from layerflow.operators.columns import quote, with_column_once
from layerflow.operators.ordering import ROW_ID, with_row_ids
from layerflow.operators.skew import LookupTable, fits_broadcast

INLINE_NAMES_SETTING = "spark.layerflow.inlineNames"
FLAG_PREFIX = "mentions_"

_DEFAULT_INLINE_NAMES = 2_000


class NameMatcher:
    """Matches a list of names against the token arrays (``words``) of texts.

    Up to ``spark.layerflow.inlineNames`` names are inlined in the query plan to avoid a shuffle.
    Longer lists are matched with a join, which gives the same result.
    """

    def __init__(self, names: DataFrame) -> None:
        tokenized = names.select("name", tokens("name").alias("_name_words"))
        self._table = tokenized.filter(size("_name_words") > 0)
        limit = int(
            names.sparkSession.conf.get(
                INLINE_NAMES_SETTING, str(_DEFAULT_INLINE_NAMES)
            )
        )
        rows = self._table.take(limit + 1)
        self._inline = dict(sorted(rows)) if len(rows) <= limit else None

    @cached_property
    def names(self) -> list[str]:
        """The sorted names that get a flag column. Names without tokens never match and get none.

        They define the wide table's schema, so all are collected to the driver regardless of count.
        """
        if self._inline is None:
            return sorted(row.name for row in self._table.select("name").collect())
        return list(self._inline)

    def matches(
        self, texts: DataFrame, keys: Sequence[str], words: Column
    ) -> DataFrame:
        """Return one row per match, with the text's ``keys`` and the ``name``."""
        if self._inline is None:
            return self._matches_by_join(texts, keys, words)
        return self.with_matches(texts, words).select(
            *keys, explode("matches").alias("name")
        )

    def with_matches(self, texts: DataFrame, words: Column) -> DataFrame:
        """Add ``matches``, an array with the name of each match."""
        if self._inline is not None:
            tokenized = with_column_once(texts, "_words", words)
            matched_names = self._inline_matches(col("_words"))
            return with_column_once(tokenized, "matches", matched_names).drop("_words")
        indexed = with_row_ids(texts)
        matched_names = self._matches_by_join(indexed, [ROW_ID], words)
        by_row = matched_names.groupBy(ROW_ID).agg(
            collect_list("name").alias("matches")
        )
        matches = coalesce("matches", collection_literal([], "array<string>"))
        return (
            indexed.join(by_row, ROW_ID, "left")
            .withColumn("matches", matches)
            .drop(ROW_ID)
        )

    def with_mentioned(self, texts: DataFrame, words: Column) -> DataFrame:
        """Add ``mentioned``, the distinct matched names in ascending order."""
        names = sort_array(array_distinct("matches"))
        return with_column_once(
            self.with_matches(texts, words), "mentioned", names
        ).drop("matches")

    def with_flags(self, texts: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
        """Add one boolean column per name, true if the name is in the row's ``mentioned`` array."""
        columns = [flag_column_name(name, prefix) for name in self.names]
        collisions = {name.lower() for name in texts.columns} & {
            name.lower() for name in columns
        }
        if collisions:
            raise ValueError(
                f"flags would replace the columns {sorted(collisions)}; change the prefix"
            )
        name_to_index = dictionary(
            {name: i for i, name in enumerate(self.names)}, "int"
        )
        hits = with_column_once(texts, "_hits", transform("mentioned", name_to_index))
        # Use a single SQL statement, because hundreds of Column objects take seconds to build.
        flags = "".join(
            f", array_contains(_hits, {i}) {quote(c)}" for i, c in enumerate(columns)
        )
        return texts.sparkSession.sql(
            f"SELECT * EXCEPT (_hits){flags} FROM {{hits}}", hits=hits
        )

    def _inline_matches(self, words: Column) -> Column:
        """Look up candidate names by their first token, then compare the full token sequence."""
        by_first_word = defaultdict(list)
        for name, name_words in self._inline.items():
            by_first_word[name_words[0]].append({"name": name, "words": name_words})
        get_candidates = dictionary(
            by_first_word, "array<struct<name:string,words:array<string>>>"
        )

        def match_at(word: Column, pos: Column) -> Column:
            return F.filter(
                get_candidates(word),
                lambda n: F.slice(words, pos + 1, size(n.words)) == n.words,
            )

        return flatten(array_compact(transform(words, match_at)))["name"]

    def _matches_by_join(
        self, texts: DataFrame, keys: Sequence[str], words: Column
    ) -> DataFrame:
        """Look up name lengths by first token, then join the n-grams of those lengths to the names.

        Using distinct lengths limits join fan-out for tokens such as ``MR`` that start many names.
        """
        phrases = self._table.select(
            "name",
            concat_ws(" ", "_name_words").alias("_phrase"),
            get("_name_words", 0).alias("_first"),
            size("_name_words").alias("_length"),
        )
        name_lengths = phrases.select("_first", "_length").distinct()
        can_broadcast = fits_broadcast(phrases)
        max_length = phrases.agg(F.max("_length")).first()[0] or 0

        def explode_tokens(df: DataFrame) -> DataFrame:
            tokenized = with_column_once(df, "_words", words)
            exploded = tokenized.select(
                "*", posexplode("_words").alias("_at", "_first")
            )
            lookahead = F.slice("_words", col("_at") + 1, max_length)
            return exploded.select(*keys, "_first", lookahead.alias("_ahead"))

        def build_ngrams(df: DataFrame) -> DataFrame:
            phrase = concat_ws(" ", F.slice("_ahead", 1, "_length")).alias("_phrase")
            return df.filter(col("_length") <= size("_ahead")).select(*keys, phrase)

        # Detect hot keys from a 1% sample to avoid tokenizing every text again.
        sample = explode_tokens(texts.sample(0.01, seed=0))
        candidates = LookupTable(name_lengths, ["_first"], can_broadcast).join(
            explode_tokens(texts), "inner", sample
        )
        matched = LookupTable(
            phrases.select("_phrase", "name"), ["_phrase"], can_broadcast
        ).join(
            build_ngrams(candidates),
            "inner",
            build_ngrams(sample.join(name_lengths, "_first")),
        )
        return matched.select(*keys, "name")


def entity_mentions(
    texts: DataFrame,
    names: DataFrame,
    keys: Sequence[str] = ("id",),
    text: str = "text",
) -> DataFrame:
    """Return one row per text and mentioned name, with the number of ``occurrences``."""
    return count_matches(NameMatcher(names).matches(texts, keys, tokens(text)))


def count_matches(matches: DataFrame) -> DataFrame:
    """Count the match rows per text and ``name`` as ``occurrences``."""
    return matches.groupBy(*matches.columns).agg(count("*").alias("occurrences"))


def entity_flags(
    texts: DataFrame, names: DataFrame, text: str = "text", prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Return the mentions in wide format: every text with one flag column per name."""
    matcher = NameMatcher(names)
    with_mentions = matcher.with_mentioned(texts, tokens(text))
    return matcher.with_flags(with_mentions, prefix).drop("mentioned")


def entity_columns(
    texts: DataFrame, names: DataFrame, prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Add the wide table's flag columns, one per name and all false, without scanning any text."""
    unmatched = texts.withColumn("mentioned", collection_literal([], "array<string>"))
    return NameMatcher(names).with_flags(unmatched, prefix).drop("mentioned")


def flag_column_name(name: str, prefix: str = FLAG_PREFIX) -> str:
    """Return a cleaned name's flag column as a plain SQL identifier, independent of other names.

    Names that need sanitizing get a hash suffix to avoid collisions.
    """
    if re.fullmatch("[A-Z0-9]+", name):
        return prefix + name.lower()
    digest = hashlib.sha1(name.encode()).hexdigest()[:10]
    return prefix + "_".join(
        [*(re.findall("[a-z0-9]+", name.lower()) or ["name"]), digest]
    )
