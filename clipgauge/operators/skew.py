"""Skew-aware joins for data where a few keys account for a large share of the rows.

Hot keys, those with too many rows for one task, are detected by sampling the join keys. Their rows are spread
across salt buckets, and only their matches on the other side are replicated, once per bucket. Without hot keys,
a regular join is used. Neither case forces a broadcast: Spark applies its own size threshold.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

ROWS_PER_TASK_SETTING = "spark.clipgauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Caps the broadcast list of hot keys. Any key past the cap has under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 8 * 2**20
# Maximum size of the broadcast Bloom filter in 64-bit words, enough for tens of millions of keys.
MAX_SIEVE_WORDS = 2**21
_SAMPLED_ROWS_PER_SALT_BUCKET = 100
# Salt buckets are hash-partitioned, so with only two or three they could easily land in the same task.
_MIN_SALT_BUCKETS = 16

Keys = str | Sequence[str]
HotKeys = dict[int, int]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def find_hot_keys(rows: DataFrame, *key_sets: Keys) -> HotKeys:
    """Return a mapping from each hot key's hash to the number of salt buckets it needs.

    All key sets are sampled in one pass, and the result can be reused for any table derived from ``rows``.
    It only affects partitioning: join results are correct regardless of which keys are marked as hot.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_task)
    hashes = array(*(xxhash64(*_names(keys)) for keys in key_sets))
    hot_keys = (
        rows.sample(fraction=fraction, seed=0)
        .select(explode(hashes).alias("key_hash"))
        .groupBy("key_hash")
        .agg((count("*") / (fraction * rows_per_task)).alias("lanes"))
        .filter(col("lanes") > 1)
        .orderBy(desc("lanes"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        row.key_hash: max(_MIN_SALT_BUCKETS, math.ceil(row.lanes))
        for row in hot_keys.collect()
    }


class SaltedLayout:
    """Key salting of ``facts`` for joins and cogroups.

    ``dealt`` is ``facts`` with each hot key's rows spread across its salt buckets, ``copied`` replicates the
    other side to match, and ``on`` lists the join keys, including any salt column.
    """

    def __init__(self, facts: DataFrame, keys: Keys, hot: HotKeys | None = None):
        self.on = _names(keys)
        self.dealt = facts
        self._hot = find_hot_keys(facts, keys) if hot is None else hot
        if self._hot:
            self._hash = xxhash64(
                *(col(key).try_cast(facts.schema[key].dataType) for key in self.on)
            )
            bucket_counts = pa.table(
                {
                    "_hash": list(self._hot),
                    "_lanes": pa.array(self._hot.values(), pa.int32()),
                }
            )
            self._counts = facts.sparkSession.createDataFrame(bucket_counts)
            # The partition id spreads out exact duplicates and, unlike a random salt, is stable across task retries.
            salt = pmod(xxhash64(spark_partition_id(), *facts.columns), "_lanes").cast(
                "int"
            )
            self.dealt = self._with_lane_count(facts).select(
                *facts.columns, salt.alias("_lane")
            )
            self.on.append("_lane")

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Return ``lookup`` with each hot key's rows replicated across all of its salt buckets."""
        if not self._hot:
            return lookup
        all_salts = explode(sequence(lit(0), col("_lanes") - 1))
        return self._with_lane_count(lookup).select(
            *lookup.columns, all_salts.alias("_lane")
        )

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", self._hash)
        return hashed.join(broadcast(self._counts), "_hash", "left").fillna(
            {"_lanes": 1}
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting the hot keys of ``facts`` to spread them across tasks.

    Pass ``hot`` when ``facts`` is expensive to compute or is joined more than once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat unmatched lookup rows once per lane."
        )
    layout = SaltedLayout(facts, on, hot)
    return layout.dealt.join(layout.copied(lookup), layout.on, how).drop("_lane")


def split_join_candidates(
    facts: DataFrame, lookup: DataFrame, on: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches using a Bloom filter, without shuffling it."""
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in _names(on))
    )

    def bit_mask(shift: int) -> Column:
        bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(key_hash, MAX_SIEVE_WORDS)
    mask = bit_mask(32).bitwiseOR(bit_mask(40)).bitwiseOR(bit_mask(48))
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return facts.join(bloom_filter, might_match, "left_semi"), facts.join(
        bloom_filter, might_match, "left_anti"
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    return (
        lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to a salted join.

    This usually avoids both sampling and shuffling ``facts``. The size check means ``lookup`` is read twice.
    """
    if _fits_broadcast(lookup):
        return facts.join(broadcast(lookup), _names(on), how)
    return salted_join(facts, lookup, on, how, hot)


def sparse_join(
    facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, optimized for large rows with a low match rate.

    If ``lookup`` is too large to broadcast, only rows that pass a Bloom filter are shuffled, so joining a few million
    ids does not shuffle the whole corpus. Join types that keep unmatched rows then read ``facts`` a second time.
    """
    if _fits_broadcast(lookup):
        return facts.join(broadcast(lookup), _names(on), how)
    candidates, unmatched = split_join_candidates(facts, lookup, on)
    joined = salted_join(candidates, lookup, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
