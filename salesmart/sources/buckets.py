"""Hash buckets for keyed tables, added one by one as the table grows.

A table keeps about the same number of rows in each bucket, so a nightly batch rewrites as many
buckets as it has keys at most, however large the table has become. When buckets are added, only
those are rewritten that hand rows on to the new ones (linear hashing): bucket ``j`` takes its rows
from the bucket whose number is ``j`` without its highest binary digit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COL = "key_bucket"
# Rows from which a table gets another bucket: one file of a convenient size each.
BUCKET_ROWS = 1_000_000


def buckets_for(rows: int, bucket_rows: int = BUCKET_ROWS) -> int:
    return max(1, -(-rows // bucket_rows))


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key among ``buckets``; adding a bucket moves rows only into that one."""
    span = 1 << (buckets - 1).bit_length()
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(span))
    return F.when(place < buckets, place).otherwise(place - span // 2).cast("int")


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COL, bucket_of(key, buckets))


def givers(before: int, after: Iterable[int]) -> set[int]:
    """Buckets of a table with ``before`` buckets that hold the rows of the new buckets ``after``."""
    found = set()
    for bucket in after:
        while bucket >= before:
            bucket -= 1 << (bucket.bit_length() - 1)
        found.add(bucket)
    return found
