"""Bloom filter join of documents to a narrow lookup table, to avoid shuffling unmatched texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from panelcast.operators.joins import is_broadcastable
from panelcast.sources.scratch import materialize, measure

# Maximum number of Spark bitmaps in a Bloom filter (32 MiB in total), regardless of the key count.
N_BITMAPS = 8_192
_BITS_PER_BITMAP = 32_768


def bloom_filter_join(
    df: DataFrame, key: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, matching SQL expression ``key`` to the lookup's ``key`` column.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti', and both join keys must have the same
    type. The lookup table is broadcast if its measured size is small enough. Otherwise only the
    candidate rows from :func:`split_by_bloom_filter` are shuffled; join types that also return
    unmatched rows scan ``df`` twice.
    """
    measured_lookup = measure(lookup_df, "lookup")
    right_df = measured_lookup.rows
    join_key = expr(key)

    def join_lookup(left_df: DataFrame, strategy: str) -> DataFrame:
        return left_df.join(
            right_df.hint(strategy), join_key == right_df["key"], how
        ).drop(right_df["key"])

    if is_broadcastable(measured_lookup):
        return join_lookup(df, "broadcast")
    candidates_df, unmatched_df = split_by_bloom_filter(df, join_key, right_df)
    joined_df = join_lookup(candidates_df, "merge")
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_df: DataFrame, n_bitmaps: int = N_BITMAPS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows that cannot match.

    Builds a single-hash Bloom filter over the lookup's ``key`` column and broadcasts it. The false
    positive rate is 1 in 27 with ten million keys and 1 in 3 with a hundred million. From about a
    billion keys the filter is saturated and nearly all rows pass.
    """

    def bitmap_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 32), lit(n_bitmaps))

    def bit_position(value: Column) -> Column:
        return pmod(xxhash64(value), lit(_BITS_PER_BITMAP)).cast("int")

    keys_by_slot = lookup_df.groupBy(bitmap_index(lookup_df["key"]).alias("slot"))
    bitmaps_df = keys_by_slot.agg(
        bitmap_construct_agg(bit_position(lookup_df["key"])).alias("bitmap")
    )
    bloom_df = broadcast(materialize(bitmaps_df, "sieve"))
    byte = conv(
        F.hex(substring(bloom_df["bitmap"], shiftright(bit_position(key), 3) + 1, 1)),
        16,
        10,
    )
    is_bit_set = (bitmap_index(key) == bloom_df["slot"]) & (
        getbit(byte.cast("int"), bit_position(key) % 8) == 1
    )
    return df.join(bloom_df, is_bit_set, "left_semi"), df.join(
        bloom_df, is_bit_set, "left_anti"
    )
