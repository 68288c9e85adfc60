"""Bloom filters built and probed with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, HASHES = 12, 4
#: Largest filter sent to executors, in bits (64 MiB). Beyond it a filter lets more keys through wrongly.
MAX_FILTER_BITS = 1 << 29
#: Bits in one bucket of Spark's bitmap functions.
BUCKET_BITS = 32_768


def _bit(key: Column, level: int, hash_no: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), F.lit(hash_no), key), F.lit(buckets * BUCKET_BITS))


def bloom_filter(keys: DataFrame, count: int, level: int = 0) -> bytes:
    """The bits of a Bloom filter of the ``count`` keys in column ``key``; levels hash differently."""
    buckets = min(MAX_FILTER_BITS // BUCKET_BITS, max(1, -(-count * BITS_PER_KEY // BUCKET_BITS)))
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, i, buckets) for i in range(HASHES)])).alias("bit"))
    filled = bits.groupBy(F.expr(f"bit div {BUCKET_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET_BITS).alias("bits"))
    out = bytearray(buckets * BUCKET_BITS // 8)
    for row in filled.toLocalIterator():
        out[row.bucket * BUCKET_BITS // 8:(row.bucket + 1) * BUCKET_BITS // 8] = row.bits
    return bytes(out)


def may_hold(bits: bytes, key: Column, level: int = 0) -> Column:
    """Whether all of the key's bits are set: always for a key of the filter, rarely for another."""
    filled = F.lit(bits)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(filled, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, (bit % 8).cast("int")) == 1

    return reduce(lambda a, b: a & b, [is_set(_bit(key, level, i, len(bits) * 8 // BUCKET_BITS)) for i in range(HASHES)])


def where_held(rows: DataFrame, key: Column, keys: DataFrame, count: int) -> DataFrame:
    """The rows whose ``key`` is one of the ``count`` keys in column ``key`` of ``keys``, and a few others.

    The filter is a table of buckets that rows are joined with, each key having all of
    its bits in one bucket. So it takes no room in query plans, however many keys it has.
    """
    buckets = min(MAX_FILTER_BITS // BUCKET_BITS, max(1, -(-count * BITS_PER_KEY // BUCKET_BITS)))

    def bucket(x: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("bucket"), x), F.lit(buckets).cast("long"))

    def bits(x: Column) -> list[Column]:
        # Fifteen bits of one hash for each place.
        return [F.shiftrightunsigned(F.xxhash64(F.lit("bits"), x), 15 * i).bitwiseAND(F.lit(BUCKET_BITS - 1)) for i in range(HASHES)]

    filled = keys.select(bucket(F.col("key")).alias("filter_bucket"), F.explode(F.array(*bits(F.col("key")))).alias("bit")).groupBy(
        "filter_bucket").agg(F.bitmap_construct_agg("bit").alias("filter_bits"))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("filter_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, (bit % 8).cast("int")) == 1

    held = rows.join(F.broadcast(filled), bucket(key) == F.col("filter_bucket"))
    return held.where(reduce(lambda a, b: a & b, [is_set(x) for x in bits(key)])).drop("filter_bucket", "filter_bits")
