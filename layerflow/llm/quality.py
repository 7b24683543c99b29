"""Quality filters: length and repetition checks, then a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023):
unigrams and bigrams are hashed into buckets, with one multinomial fitted to a trusted target and
another to the raw corpus. Only built-in Spark expressions are used, and no text is shuffled.

A few toxic words barely affect the mean ratio of a long text, so words characteristic of flagged
documents form a blocklist, weighted by the smoothed log ratio of their flagged and trusted rates.
These weights are summed rather than averaged, and a text whose sum is too high is blocked
regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    rint,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from layerflow.functions.basic import collection_literal
from layerflow.llm.documents import WORD, PassthroughFrame, let, text_or_empty, words
from layerflow.llm.runtime import store
from layerflow.operators.columns import with_column_once
from layerflow.operators.ordering import top_n_per_group
from layerflow.operators.skew import LookupTable
from layerflow.session import scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"

BUCKETS = 2**16
MAX_TRUSTED = 200_000
# Clean text scores about zero in a clean corpus and slightly higher in a noisy one. The threshold
# leaves a margin: a text passes if its trusted-to-raw likelihood ratio is at least 0.9 per n-gram.
THRESHOLD = log(0.9)

_REPEAT_WINDOW = 3
# Low bits that store a word's position; wide enough for any Spark string.
_POSITION_MASK = 2**30 - 1
_PRIOR_COUNT = 10
# A blocklist candidate must be overrepresented in flagged documents at this significance level.
_SIGNIFICANCE = 1e-5
# It must also be this many times as frequent there: with many labels, tiny effects are significant.
_CANDIDATE_RATIO = 10
_CANDIDATES_PER_DOCUMENT = 4
_MIN_TOP_WORDS = 3
_COVERING_PASSES = 2
# Weights are integer thousandths of a nat, so sums are free of floating-point rounding.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus, plus a word blocklist.

    ``barred`` maps a word's 64-bit hash to the log ratio of its rates in flagged and trusted
    documents. A text is blocked if the sum over its distinct words exceeds ``tolerance``.
    """

    weights: Sequence[int]
    barred: Mapping[int, int] = field(default_factory=dict)
    tolerance: int = 0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_ids: DataFrame,
        buckets: int = BUCKETS,
        max_trusted: int = MAX_TRUSTED,
        flagged_ids: DataFrame | None = None,
    ) -> LikelihoodRatio:
        """Fit both multinomials in a single pass over all documents.

        The target consists of documents whose ``doc_id`` is in ``trusted_ids``, capped at the
        ``max_trusted`` ids with the smallest hashes. It is smoothed towards the raw corpus, so
        sparse buckets get weights near zero, and an empty target gives all-zero weights.

        ``flagged_ids`` is sampled the same way and identifies documents excluded from the target
        for their wording. Each adds at most four words to ``barred``, which is empty if there are
        no flagged or no trusted documents. Null ids match no document, and an id in both samples
        counts as trusted.
        """
        trusted_sample = _sample_ids(trusted_ids, max_trusted, is_trusted=True)
        counts = (
            docs.select("doc_id", "text")
            .join(broadcast(trusted_sample), "doc_id", "left")
            .select(
                "is_trusted",
                explode(let(_hash_words(words()), _hash_ngrams)).alias("hash"),
            )
            .groupBy(pmod("hash", buckets))
            .agg(F.count("*"), F.count("is_trusted"))
            .collect()
        )
        trusted_fraction = sum(row[2] for row in counts) / max(
            sum(row[1] for row in counts), 1
        )
        weights = [0] * buckets
        for bucket, raw_count, trusted_count in counts:
            ratio = (trusted_count + _PRIOR_COUNT) / (
                raw_count * trusted_fraction + _PRIOR_COUNT
            )
            weights[bucket] = round(_UNITS_PER_NAT * log(ratio))
        if flagged_ids is None:
            return cls(weights)
        flagged_sample = _sample_ids(flagged_ids, max_trusted, is_trusted=False)
        return cls(weights, *_fit_blocklist(docs, trusted_sample, flagged_sample))

    def bars(self, hashes: Column) -> Column:
        """Return whether the blocklist rejects a text, given the ``xxhash64`` of each word."""
        return _total_weight(hashes, self.barred) > self.tolerance

    def score(self, hashes: Column) -> Column:
        """Return a text's log ratio in nats per n-gram from its word hashes, or zero if empty."""
        weights = collection_literal(list(self.weights), "array<bigint>")
        total = aggregate(
            _hash_ngrams(hashes),
            lit(0).cast("long"),
            lambda acc, ngram: acc + weights[pmod(ngram, len(self.weights))],
        )
        return total / greatest(2.0 * F.size(hashes) - 1, lit(1.0)) / _UNITS_PER_NAT


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality metrics for each row's ``text``, and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram).
    ``base_failed`` marks texts with fewer than 50 words or with more than half of them repeated.
    Any other text is kept if its ``score`` meets ``threshold``, unless ``has_barred_word`` is set,
    meaning that the total weight of its blocklisted words exceeds the model's tolerance. A null
    text has no words and fails. Rows are evaluated independently, so duplicates get equal results.
    """
    passthrough = PassthroughFrame(docs, "text")
    metrics_df = with_column_once(
        passthrough.rows, "measures", let(words(), lambda w: _compute_metrics(w, model))
    )
    metrics = {
        name: col("measures")[name]
        for name in metrics_df.schema["measures"].dataType.names
    }
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    passed = (
        ~base_failed & ~metrics["has_barred_word"] & (metrics["score"] >= threshold)
    )
    return passthrough.restore(
        metrics_df, **metrics, base_failed=base_failed, kept=passed
    )


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    passthrough = PassthroughFrame(docs, "text")
    return passthrough.restore(
        evaluate_quality(passthrough.rows, model, threshold).filter("kept")
    )


def _sample_ids(ids: DataFrame, max_ids: int, is_trusted: bool) -> DataFrame:
    sample = (
        ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return sample.withColumn("is_trusted", lit(is_trusted))


def _fit_blocklist(
    docs: DataFrame, trusted_ids: DataFrame, flagged_ids: DataFrame
) -> tuple[dict[int, int], int]:
    """Return the weights of words characteristic of flagged documents, and the score threshold.

    Flagged documents that contain none of the selected words are then compared with the target
    separately, to find words in underrepresented languages. Weights always come from all flagged
    documents; otherwise ordinary words in those languages would also score highly.
    """
    is_trusted, in_flagged, in_trusted = map(
        col, ("is_trusted", "in_flagged", "in_trusted")
    )
    labels = (
        trusted_ids.union(flagged_ids)
        .groupBy("doc_id")
        .agg(bool_or(is_trusted).alias("is_trusted"))
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
    distinct_words = array_distinct(_hash_words(words())).alias("words")
    word = explode("words").alias("word")
    with scratch_scope():
        word_sets = store(labelled_docs.select("doc_id", is_trusted, distinct_words))
        occurrences = word_sets.select("doc_id", is_trusted, word)
        word_totals = dict(
            word_sets.groupBy(is_trusted).agg(F.sum(F.size("words"))).collect()
        )
        flagged_size = word_totals.get(False)
        trusted_size = word_totals.get(True)
        if not flagged_size or not trusted_size:
            return {}, 0
        flagged_fraction = flagged_size / (flagged_size + trusted_size)
        overrepresented = store(
            occurrences.groupBy("word")
            .agg(count_if(~is_trusted), count_if(is_trusted))
            .toDF("word", "in_flagged", "in_trusted")
            .withColumn("weight", _log_ratio(in_flagged, in_trusted, flagged_fraction))
            .filter(
                in_flagged / flagged_size
                >= _CANDIDATE_RATIO * in_trusted / trusted_size
            )
        )
        blocklist: dict[int, int] = {}
        for _ in range(_COVERING_PASSES):
            uncovered_docs = word_sets.filter(
                ~is_trusted & ~_has_any(col("words"), blocklist)
            )
            size = uncovered_docs.agg(F.sum(F.size("words"))).first()[0]
            if not size:
                break
            uncovered_words = uncovered_docs.select("doc_id", word)
            counts = (
                uncovered_words.groupBy("word")
                .agg(F.count("*").alias("holders"))
                .join(overrepresented, "word")
            )
            log_p_bound = _log_chernoff_bound(
                col("holders"), in_trusted, size / (size + trusted_size)
            )
            candidates = LookupTable(
                store(counts.filter(log_p_bound < log(_SIGNIFICANCE))), ["word"]
            )
            blocklist |= _select_discriminative_words(
                candidates.join(uncovered_words, "inner").distinct()
            )
        if not blocklist:
            return {}, 0

        # Leave-one-out scoring: exclude each document's own occurrences, as if it were unlabelled.
        own_trusted = is_trusted.cast("int")
        weight = _log_ratio(
            in_flagged - (1 - own_trusted), in_trusted - own_trusted, flagged_fraction
        )
        blocklist_counts = overrepresented.filter(_has_any(array("word"), blocklist))
        doc_scores = (
            occurrences.join(broadcast(blocklist_counts), "word")
            .distinct()
            .groupBy("doc_id", is_trusted)
            .agg(F.sum(weight).alias("total"))
        )
        doc_counts = dict(
            word_sets.groupBy(is_trusted).agg(count_distinct("doc_id")).collect()
        )
        return blocklist, _fit_blocklist_threshold(
            doc_scores, doc_counts[False], doc_counts[True]
        )


def _log_ratio(
    in_flagged: Column, in_trusted: Column, flagged_fraction: float
) -> Column:
    """Return a word's weight, smoothed with one pseudocount split by ``flagged_fraction``."""
    ratio = (in_flagged / flagged_fraction + 1) / (
        in_trusted / (1 - flagged_fraction) + 1
    )
    return rint(_UNITS_PER_NAT * F.log(ratio)).cast("long")


def _log_chernoff_bound(successes: Column, failures: Column, p: float) -> Column:
    """Return the log Chernoff bound on a binomial upper tail; exact if there are no failures."""
    rate = successes / (successes + failures)
    failure_term = when(failures > 0, failures * F.log((1 - p) / (1 - rate))).otherwise(
        0
    )
    return when(rate > p, successes * F.log(p / rate) + failure_term).otherwise(0)


def _select_discriminative_words(candidates: DataFrame) -> dict[int, int]:
    """Select candidates that are a document's top-weighted word or co-occur with several of those.

    This excludes harmless rare words in a heavily duplicated flagged text, because its copies all
    have the same top word.
    """
    entries = collect_list(struct("word", "weight")).alias("entries")
    selected_words = (
        top_n_per_group(
            candidates, ["doc_id"], [desc("weight"), "word"], _CANDIDATES_PER_DOCUMENT
        )
        .groupBy("doc_id")
        .agg(min_by("word", "position").alias("leader"), entries)
        .select("leader", inline("entries"))
        .distinct()
        .groupBy("word", "weight")
        .agg(
            expr(
                f"bool_or(word = leader) OR count(*) >= {_MIN_TOP_WORDS} AS is_telling"
            )
        )
        .filter("is_telling")
    )
    return {row.word: row.weight for row in selected_words.collect()}


def _fit_blocklist_threshold(
    doc_scores: DataFrame, n_flagged: int, n_trusted: int
) -> int:
    """Return the threshold that maximizes Youden's J (flagged minus trusted rejection rate).

    Rates, unlike counts, are stable as the target grows. Ties go to the highest threshold.
    """
    gain = F.sum(when(col("is_trusted"), -n_flagged).otherwise(n_trusted))
    gains = dict(doc_scores.filter("total > 0").groupBy("total").agg(gain).collect())
    scores = sorted([*gains, 0], reverse=True)
    threshold = scores[0]
    best_gain = 0
    cumulative_gain = 0
    for score, next_score in zip(scores, scores[1:]):
        cumulative_gain += gains[score]
        if cumulative_gain > best_gain:
            threshold = (score + next_score) // 2
            best_gain = cumulative_gain
    return threshold


def _build_slot_lookup(mapping: Mapping[int, int]) -> Callable[[Column], Column]:
    """Build a hash table lookup that returns all values in a key's slot."""
    slots = [[] for _ in range(2 * len(mapping) + 1)]
    for key, value in mapping.items():
        slots[key % len(slots)].append(value)
    values = collection_literal(slots, "array<array<bigint>>")
    return lambda key: values[pmod(key, len(slots))]


def _has_any(hashes: Column, target_hashes: Iterable[int]) -> Column:
    keys = _build_slot_lookup({key: key for key in target_hashes})
    return exists(hashes, lambda key: array_contains(keys(key), key))


def _total_weight(hashes: Column, weights: Mapping[int, int]) -> Column:
    keys = _build_slot_lookup({key: key for key in weights})
    values = _build_slot_lookup(weights)
    return aggregate(
        array_distinct(F.filter(hashes, lambda key: array_contains(keys(key), key))),
        lit(0).cast("long"),
        lambda acc, key: acc + values(key)[array_position(keys(key), key) - 1],
    )


def _hash_words(tokens: Column) -> Column:
    return transform(tokens, lambda word: xxhash64(word))


def _extend_ngrams(hashes: Column, ngram_hashes: Column) -> Column:
    """Compute all (n + 1)-gram hashes from the word hashes and the n-gram hashes."""
    suffixes = F.slice(ngram_hashes, 2, F.size(hashes))
    return transform(
        suffixes, lambda suffix, i: hashes[i].bitwiseXOR(shiftright(suffix, 1))
    )


def _hash_ngrams(hashes: Column) -> Column:
    return concat(hashes, _extend_ngrams(hashes, hashes))


def _compute_metrics(tokens: Column, model: LikelihoodRatio) -> Column:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(hashes: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(
                tokens, _find_repeat_candidates(hashes)
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            model.score(hashes).alias("score"),
            model.bars(hashes).alias("has_barred_word"),
        )

    return let(_hash_words(tokens), build_metrics)


def _find_repeat_candidates(hashes: Column) -> Column:
    """Find start positions of possibly repeated n-grams. Hashes sort much faster than strings."""

    def find_duplicate_starts(sorted_keys: Column) -> Column:
        def is_duplicate(key: Column, i: Column) -> Column:
            min_key = key.bitwiseAND(~_POSITION_MASK)
            max_key = key.bitwiseOR(_POSITION_MASK)
            return (get(sorted_keys, i - 1) >= min_key) | (
                get(sorted_keys, i + 1) <= max_key
            )

        return transform(
            F.filter(sorted_keys, is_duplicate),
            lambda key: key.bitwiseAND(_POSITION_MASK),
        )

    ngram_hashes = hashes
    for _ in range(_REPEAT_WINDOW - 1):
        ngram_hashes = _extend_ngrams(hashes, ngram_hashes)
    packed_keys = transform(
        ngram_hashes, lambda ngram, i: ngram.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )
    return let(sort_array(packed_keys), find_duplicate_starts).cast("array<int>")


def _count_repeated_words(tokens: Column, candidates: Column) -> Column:
    """Sort the candidate n-grams, find adjacent duplicates, and count the words they cover."""

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *[tokens[start + offset] for offset in range(_REPEAT_WINDOW)]
        )
        return struct(phrase.alias("phrase"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    ngrams = transform(candidates, build_ngram)
    return let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
