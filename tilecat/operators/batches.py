"""Split a key table into numbered request batches of at most N keys.

Keys are hashed into shards inside each bucket, numbered within their shard, and shard
offsets come from a small table of shard sizes, so no window ever spans the whole table
and a bucket holding most keys is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilecat.session import broadcast_if_small

#: Keys per shard the batch numbering aims for.
KEYS_PER_SHARD = 2_000_000


def request_batches(keys: DataFrame, batch_size: int, shards: int | None = None) -> DataFrame:
    """Assign every (bucket, key) row a ``batch_no`` (from 0, no gaps) and ``position`` in it.

    A batch holds 1 to ``batch_size`` keys of a single bucket.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    spark = keys.sparkSession
    if shards is None:
        n = keys.count()
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / KEYS_PER_SHARD))
    df = keys.select("bucket", "key").withColumn("_shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    rn = F.row_number().over(Window.partitionBy("bucket", "_shard").orderBy("key")) - 1
    df = df.withColumn("_rn", rn)
    sizes = df.groupBy("bucket", "_shard").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_nb", F.ceil(F.col("_n") / batch_size))
    order = Window.orderBy("bucket", "_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_nb").over(order), F.lit(0))).select(
        "bucket", "_shard", "_offset")
    return df.join(broadcast_if_small(offsets), ["bucket", "_shard"]).select(
        "bucket", "key",
        (F.col("_offset") + F.floor(F.col("_rn") / batch_size)).cast("bigint").alias("batch_no"),
        (F.col("_rn") % batch_size).cast("int").alias("position"),
    )
