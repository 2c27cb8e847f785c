"""Dense, order-preserving integer ids for a key column.

ALS needs 32-bit ids, and the serving tables want them gap-free: the id of a
key is its zero-based rank among the distinct keys in ascending byte order.

A global ``row_number()`` would sort every key in one task, and
``StringIndexer`` holds every key on the driver. Instead:

1. distinct keys (partial aggregation, one hash shuffle of keys only);
2. range-partition them into buckets and sort each bucket, so bucket ``b``
   holds keys that all sort before those of bucket ``b + 1``;
3. number rows inside each bucket and checkpoint the result, so that the
   bucket sizes and the local numbers come from one materialisation even if
   an executor is lost and the stage re-runs;
4. prefix-sum the bucket sizes: a table with one row per bucket, whose size is
   bounded by the bucket count, so broadcasting it is safe at any data size.

Keys are distinct before bucketing, so a hot key cannot skew a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import shared_dir, shuffle_partitions

MAX_INT_IDS = 2**31 - 1


def dense_ids(
    keys: DataFrame,
    key: str,
    id_col: str = "id",
    buckets: int | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per distinct non-null ``key`` with its zero-based rank as ``id_col`` (int).

    With ``carry``, ``keys`` must already hold one row per key (for example the
    output of a group-by on it); the carried columns travel with the key
    through the range shuffle and checkpoint, so a table such as the track
    catalogue gets its ids without a second pass over its input.
    """
    spark = keys.sparkSession
    shared_dir(spark)  # checkpoint() below needs the shared folder
    n_buckets = buckets or shuffle_partitions(spark)
    bucket = F.spark_partition_id()
    carry = list(carry or [])
    rows = keys.select(key, *carry).where(F.col(key).isNotNull())
    if not carry:
        rows = rows.distinct()
    ranged = (
        rows.repartitionByRange(n_buckets, key)
        .sortWithinPartitions(key)
        .select(
            key,
            *carry,
            bucket.alias("_bucket"),
            # the low 33 bits of monotonically_increasing_id count rows within the partition
            (F.monotonically_increasing_id() - F.shiftleft(bucket.cast("long"), 33)).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ids = ranged.join(F.broadcast(offsets), "_bucket").select(
        key, *carry, (F.col("_offset") + F.col("_local")).alias("_id64")
    )
    guard = F.when(
        F.col("_id64") > F.lit(MAX_INT_IDS), F.raise_error(F.lit("more distinct keys than 32-bit ids"))
    ).otherwise(F.col("_id64").cast("int"))
    return ids.select(key, guard.alias(id_col), *carry)
