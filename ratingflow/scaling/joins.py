"""Equi-joins that salt hot keys to distribute them across all tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
doesn't hold for the common case here: ratings joined to an aggregate on the same key.
"""

import math
from collections.abc import Sequence
from itertools import chain
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.sizing import (
    get_initial_partitions,
    input_bytes,
    is_small,
    shuffle_partitions,
)

MAX_SALTED_KEYS = 1000
# Salting a key replicates its dimension rows, which is only worthwhile with at least this many fact rows per salt.
ROWS_PER_SALT_SETTING = "spark.ratingflow.minRowsPerSalt"
ROWS_PER_SALT = 10_000
SAMPLED_ROWS_PER_SALT = 200
# Salt buckets are hash-partitioned, so keep them small enough for several to share a partition.
SALTS_PER_PARTITION = 16
# The Bloom filter of changed keys gets one 64-bit word per this many bytes of changes, capped to be safe to broadcast.
BYTES_PER_FILTER_WORD = 128
MAX_FILTER_WORDS = 1 << 21

_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, list[int]]]
] = WeakKeyDictionary()


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    n_tasks: int = 0,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates heavily skewed keys in ``facts``.

    A small dimension is left to Spark's automatic broadcast. Otherwise each hot key's fact rows are
    salted according to its row count, and its dimension rows are replicated for each salt.
    ``keys_from`` is a DataFrame with the same hot keys as ``facts`` that is cheaper to scan.
    ``n_tasks`` requests more partitions than the session setting, regardless of when the join executes.
    """

    def repartition_if_needed(df: DataFrame, *columns: str) -> DataFrame:
        needs_repartition = (
            n_tasks and n_tasks > shuffle_partitions(df) and not is_small(dimension)
        )
        return df.repartition(n_tasks, *columns) if needs_repartition else df

    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        {}
        if is_small(dimension)
        else find_hot_key_hashes(facts if keys_from is None else keys_from, keys)
    )
    if not hot_keys:
        return repartition_if_needed(facts, *keys).join(dimension, keys, how)
    types = dict(facts.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"
    )

    def build_in_predicate(hashes) -> str:
        return f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"

    cases = " ".join(
        f"WHEN {build_in_predicate(hashes)} THEN {count}"
        for count, hashes in hot_keys.items()
    )
    n_salts = F.expr(
        f"CASE WHEN NOT {build_in_predicate(chain(*hot_keys.values()))} THEN 1 {cases} END"
    )
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is deterministic on retry.
    id_type = "string" if "string" in types.values() else "bigint"
    id_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in types.items()
        if dtype == id_type
    ]
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    return (
        repartition_if_needed(
            facts.withColumn(
                "_salt", F.pmod(F.hash(F.spark_partition_id(), *id_columns), n_salts)
            ),
            *keys,
            "_salt",
        )
        .join(
            dimension.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how
        )
        .drop("_salt")
    )


def sort_partitions_by_key(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Sort each partition by a string join key so that repeated keys compress well in the join's shuffle."""
    if dict(facts.dtypes)[key] != "string" or is_small(dimension):
        return facts
    # Spark eliminates a sort below a join unless a partition-dependent step separates them. This filter keeps all rows.
    return facts.sortWithinPartitions(key).filter(F.spark_partition_id() >= 0)


def with_hash_join_hint(state: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to per-key state, to avoid sorting the facts on every iteration.

    State keys are unique, so its partitions are balanced. Small state joined to large facts is broadcast instead.
    """
    return (
        state if is_small(state) and not is_small(facts) else state.hint("shuffle_hash")
    )


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return hashes of the keys that would fill over half an average partition, grouped by required salt count.

    Sampling detects hot keys without counting every rare key. The result is cached for the
    lifetime of the DataFrame, so iterative jobs compute it only once.
    """
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        min_rows_per_salt = int(
            df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))
        )
        sample_fraction = min(1.0, SAMPLED_ROWS_PER_SALT / min_rows_per_salt)
        n_partitions = max(shuffle_partitions(df), get_initial_partitions(df))
        total_and_top_counts = (
            df.select(F.xxhash64(*keys).alias("key"))
            .sample(sample_fraction, seed=0)
            .rollup("key")
            .agg((F.count("*") / sample_fraction).alias("n_rows"))
            .orderBy(F.desc("n_rows"), "key")
            .take(1 + MAX_SALTED_KEYS)
        )
        avg_partition_rows = (
            sum(row.n_rows for row in total_and_top_counts[:1]) / n_partitions
        )
        hot_keys = {}
        for key_hash, n_rows in total_and_top_counts[1:]:
            if n_rows > max(min_rows_per_salt, avg_partition_rows / 2):
                required_salts = n_rows / max(
                    min_rows_per_salt, avg_partition_rows / SALTS_PER_PARTITION
                )
                hot_keys.setdefault(
                    2 ** math.ceil(math.log2(required_salts)), []
                ).append(key_hash)
        cache[tuple(keys)] = hot_keys
    return cache[tuple(keys)]


def split_by_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table``, without shuffling it, into possible matches and definite non-matches of the materialized ``changes``.

    Each changed key sets three bits in one word of a Bloom filter. A saturated filter only adds false positives.
    """
    types = dict(table.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({name} AS {types[name]})' for name in key)})"
    )
    n_words = min(MAX_FILTER_WORDS, input_bytes(changes) // BYTES_PER_FILTER_WORD + 1)
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = changes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = table.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def bloom_filter_by_keys(
    table: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` by the materialized ``lookup_keys`` to reduce a join's shuffle. May keep false positives."""
    return (
        table if is_small(lookup_keys) else split_by_changes(table, lookup_keys, key)[0]
    )


def exclude_changed_keys(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key isn't in the materialized ``changes``. Most rows avoid a shuffle."""
    if is_small(changes):
        return table.join(changes, list(key), "left_anti")
    candidates, unchanged = split_by_changes(table, changes, key)
    return unchanged.unionByName(candidates.join(changes, list(key), "left_anti"))


def with_stored_values(
    changes: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct of the table's non-key columns for each distinct key of ``changes``, or null if unmatched.

    The table is filtered to the changed keys first, so it is scanned but its other rows aren't shuffled.
    """
    changes, key = materialize(changes), list(key)
    matched = bloom_filter_by_keys(table, changes, key).join(
        changes.select(*key), key, "left_semi"
    )
    return changes.join(
        matched.select(*key, F.struct(*matched.drop(*key).columns).alias("stored")),
        key,
        "left",
    )


def add_increments_to_totals(
    increments: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, adding each non-key column to its value in ``table``.

    Requires one shuffle. The result is partitioned by the first key column.
    """
    increments = materialize(increments)
    existing = bloom_filter_by_keys(table.select(*increments.columns), increments, key)
    if is_small(increments):
        existing = existing.join(increments, list(key), "left_semi")
    return (
        increments.withColumn("_is_new", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .repartition(shuffle_partitions(table), key[0])
        .groupBy(*key)
        .agg(
            *(F.sum(name).alias(name) for name in increments.drop(*key).columns),
            F.max("_is_new").alias("_is_new"),
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def join_common_neighbors(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    neighbor_key: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """For each distinct pair of keys, join the rows of ``left`` and ``right`` that share a neighbor.

    Each pair expands the shorter of its two adjacency lists and looks those neighbors up in the other,
    so a high-degree key costs no more than the keys it is paired with.
    """
    pair_degrees = pairs
    for side, key, degree_column in (
        (left, left_key, "_n_left"),
        (right, right_key, "_n_right"),
    ):
        degrees = side.groupBy(key).agg(F.count("*").alias(degree_column))
        pair_degrees = skew_join(
            pair_degrees,
            degrees,
            key,
            "inner",
            pairs if keys_from is None else keys_from,
        )
    pair_degrees = materialize(pair_degrees)
    from_left = skew_join(
        left, pair_degrees.filter("_n_left <= _n_right"), left_key, "inner"
    ).join(right, [right_key, neighbor_key])
    from_right = skew_join(
        right, pair_degrees.filter("_n_left > _n_right"), right_key, "inner"
    ).join(left, [left_key, neighbor_key])
    return from_left.unionByName(from_right).drop("_n_left", "_n_right")
