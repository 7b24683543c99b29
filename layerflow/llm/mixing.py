"""Mix sources to target weights, using Efraimidis-Spirakis sampling for the final partial epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from layerflow.llm.documents import PassthroughFrame, document_key, text_or_empty, words
from layerflow.llm.runtime import store
from layerflow.operators.ordering import (
    assign_surrogate_keys,
    add_window_measures,
    running_sum,
)
from layerflow.operators.skew import LookupTable

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

_MIN_QUALITY = 1e-9
_RANDOM_BITS = 52


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = assign_surrogate_keys(
        docs.select("source").distinct(), -1, ["source"], "number"
    )
    weight = lit([float(value) for value in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def prose_ratio() -> Column:
    """Return the fraction of letters and whitespace in the text, as a simple quality weight."""
    non_prose_chars = length(regexp_replace(text_or_empty(), r"[\p{L}\s]+", ""))
    return 1 - try_divide(non_prose_chars, length(text_or_empty()))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    quality_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` times the total word count, split in proportion to the ``weight``
    of each ``source`` in ``weights``. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources. A source is repeated for as many
    full epochs as fit its target. To fill the remainder, each document gets an exponential sampling
    key divided by its quality (``quality_column``, or ``prose_ratio`` by default), and whole
    documents are selected in key order until their cumulative size is closest to the remainder.

    Returns every row with ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``.
    Null is treated as a regular source, and a source without a positive weight gets no budget. A
    text that is null or has no words has size 0 and is never selected. Documents with null or
    non-positive quality are sampled last. Keys depend only on ID, text and seed, so results are
    deterministic and duplicate rows are selected together.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text", "source", quality_column)
    quality = col(quality_column).cast("double") if quality_column else prose_ratio()
    random_int = shiftrightunsigned(
        xxhash64(document_key(), lit(seed)), 64 - _RANDOM_BITS
    )
    sampling_key = -log((random_int + 0.5) / 2**_RANDOM_BITS) / greatest(
        quality, lit(_MIN_QUALITY)
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col("source").cast("string").alias("name"))
    rows = passthrough.rows.withColumns(
        {
            "_source": source,
            "_size": F.size(words()).cast("long"),
            "_race": sampling_key,
        }
    )

    key_sizes = store(
        rows.groupBy("_source", "_race").agg(F.sum("_size").alias("size"))
    )
    source_weights = weights.groupBy(source.alias("_source")).agg(
        F.max("weight").alias("weight")
    )
    targets = _allocate_budget(key_sizes, source_weights, budget_share, max_epochs)
    plans = LookupTable(
        store(targets.join(_find_cutoff_keys(key_sizes, targets), "_source", "left")),
        ["_source"],
    )
    extra_copy = coalesce(col("_race") <= col("_last_race"), lit(False)).cast("long")
    copies = when(col("_size") > 0, col("_epochs") + extra_copy).otherwise(0)
    return passthrough.restore(
        plans.join(rows, sample_from=key_sizes),
        size="_size",
        source_size="_source_size",
        target="_target",
        copies=copies,
        taken=copies * col("_size"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each input row unchanged, repeated as many times as ``plan_mix`` specifies."""
    passthrough = PassthroughFrame(
        docs, "doc_id", "text", "source", options.get("quality_column")
    )
    plan = plan_mix(passthrough.rows, weights, **options)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return passthrough.restore(plan.withColumn("_repeat", repeats))


def _allocate_budget(
    key_sizes: DataFrame,
    source_weights: DataFrame,
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Increase the words per unit weight until the budget is allocated or all sources are capped."""
    source_sizes = key_sizes.groupBy("_source").agg(F.sum("size").alias("_source_size"))
    sources = store(source_sizes.join(source_weights, "_source", "left"))
    size = col("_source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, size * max_epochs).otherwise(0)
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (budget_share * total_size - capped_size) / uncapped_weight
            )
            <= rate
        ):
            break
        rate = next_rate
    target = least(cap.cast("double"), weight * rate)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.select(
        "_source", size, target.alias("_target"), epochs.alias("_epochs")
    )


def _find_cutoff_keys(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling key included in each source's partial epoch."""
    remainder = col("_target") - col("_epochs") * col("_source_size")
    remainders = LookupTable(
        targets.select("_source", remainder.alias("rest")).filter("rest > 0"),
        ["_source"],
    )
    running_totals = add_window_measures(
        remainders.join(key_sizes, "inner"),
        ["_source"],
        ["_race"],
        {"so_far": running_sum("size")},
        key_sizes,
    )
    selected = running_totals.filter(col("so_far") - col("size") / 2 <= col("rest"))
    return selected.groupBy("_source").agg(F.max("_race").alias("_last_race"))
