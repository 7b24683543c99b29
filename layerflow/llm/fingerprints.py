"""Order MinHash fingerprints, which are sensitive to both reordered and edited text.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
numbered by occurrence so that repeats affect the signature. Each signature component selects the
smallest few k-mers under its own ordering, sorts them by text position and hashes that tuple.

The orderings are rotations of a single hash: component ``j`` selects the k-mers that follow the
``j``-th of a set of evenly spaced markers on the hash ring, so all components share one sort. The
whole computation uses built-in Spark expressions on a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from layerflow.functions.basic import ColumnOrName, as_column, collection_literal
from layerflow.llm.documents import PassthroughFrame, index_range, let, words

KMER_WORDS = 2
TUPLE_SIZE = 2
COMPONENTS = 128

# Each entry packs a hash (high bits) and the k-mer's position (low bits) into one integer.
# Spark's string size limit guarantees that the position fits.
_POSITION_MASK = 2**30 - 1


def with_fingerprints(
    docs: DataFrame,
    k: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    components: int = COMPONENTS,
) -> DataFrame:
    """Add a ``signature`` column containing the ``order_minhash`` of ``text``.

    Only ``text`` is read, so duplicate rows and identical texts get the same signature.
    """
    passthrough = PassthroughFrame(docs, "text")
    return passthrough.restore(
        passthrough.rows, signature=order_minhash("text", k, tuple_size, components)
    )


def order_minhash(
    text: ColumnOrName,
    k: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    components: int = COMPONENTS,
) -> Column:
    """Compute a text's signature as an array of 32-bit integers, using k-mers of ``k`` words.

    A text with fewer than ``k`` words is treated as a single k-mer, so null, empty and blank texts
    all have the same signature.
    """
    if min(k, tuple_size, components) < 1:
        raise ValueError(
            "k, the tuple size and the number of components must be positive"
        )
    kmers = let(words(text), lambda tokens: _build_kmers(tokens, k))
    ring = let(sort_array(kmers), _number_occurrences)
    return let(
        sort_array(ring), lambda entries: _hash_tuples(entries, tuple_size, components)
    )


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of components that match between two signatures, from 0 to 1."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(array_remove(matches, False)) / size(left)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per component."""
    unsigned = transform(as_column(signature), lambda value: value.cast("long") + 2**31)
    return lower(array_join(transform(unsigned, lambda n: lpad(F.hex(n), 8, "0")), ""))


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return _unpack_hash(hash_value).bitwiseOR(position.cast("long"))


def _unpack_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _build_kmers(tokens: Column, k: int) -> Column:
    def build_kmer(pos: Column) -> Column:
        return _pack_entry(
            xxhash64(*[get(tokens, pos + offset) for offset in range(k)]), pos
        )

    return transform(index_range(greatest(size(tokens) - k + 1, lit(1))), build_kmer)


def _number_occurrences(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number. ``kmers`` must be sorted."""

    def number_within_runs(bounds: Column) -> Column:
        runs = index_range(size(bounds) - 1)
        return flatten(
            transform(runs, lambda run: sequence(lit(1), bounds[run + 1] - bounds[run]))
        )

    def is_run_boundary(i: Column) -> Column:
        return ~_unpack_hash(get(kmers, i)).eqNullSafe(_unpack_hash(get(kmers, i - 1)))

    occurrences = let(
        F.filter(index_range(size(kmers) + 1), is_run_boundary), number_within_runs
    )
    return zip_with(
        kmers,
        occurrences,
        lambda kmer, n: _pack_entry(
            xxhash64(_unpack_hash(kmer), n), _unpack_position(kmer)
        ),
    )


def _hash_tuples(ring: Column, tuple_size: int, components: int) -> Column:
    def find_marker_indices(entries: Column) -> Column:
        return F.filter(
            index_range(size(entries)),
            lambda i: _unpack_position(entries[i]) == _POSITION_MASK,
        )

    def hash_component(marker_index: Column, component_index: Column) -> Column:
        selected = [
            ring[(marker_index - component_index + offset) % size(ring)]
            for offset in range(tuple_size)
        ]
        unpacked = [
            struct(_unpack_position(e).alias("at"), _unpack_hash(e).alias("kmer"))
            for e in selected
        ]
        return F.hash(sort_array(array(*unpacked))["kmer"], component_index)

    # Markers use a sentinel position that no k-mer has. Sorting them into the ring gives the
    # number of k-mers before each marker.
    markers = [
        (j * 2**64 // components - 2**63) | _POSITION_MASK for j in range(components)
    ]
    ring_with_markers = sort_array(
        concat(ring, collection_literal(markers, "array<bigint>"))
    )
    return transform(let(ring_with_markers, find_marker_indices), hash_component)
