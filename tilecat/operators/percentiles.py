"""Exact nearest-rank percentiles per group that stay balanced when one group is huge.

Rows are sorted globally by (group, value) with range partitioning, which splits a hot group
over many tasks.  Each task's slice of a group is a run of consecutive row ids, so the rank
of every row follows from a small table of slice sizes; only the rows at the target ranks are
picked.  No group is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilecat.session import broadcast_if_small, cut_lineage


def nearest_rank(df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """``value`` at rank ``ceil(q * n)`` (at least 1) for each named quantile and group.

    Rows with a NULL value are ignored.  Returns the group columns plus one column per name.
    """
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    ranked = cut_lineage(vals.orderBy(*group_cols, "_v").select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id")))
    slices = ranked.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_id0"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*group_cols)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(total))
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(float(q)).alias("p")) for name, q in quantiles.items()])
    targets = slices.select("*", F.explode(wanted).alias("_t")).withColumn(
        "_r", F.greatest(F.ceil(F.col("_t.p") * F.col("_n") - F.lit(1e-9)), F.lit(1)))
    targets = targets.filter((F.col("_r") > F.col("_before")) & (F.col("_r") <= F.col("_before") + F.col("_c")))
    targets = targets.select(F.col("_t.q").alias("_q"),
                             (F.col("_id0") + F.col("_r") - F.col("_before") - 1).alias("_id"))
    picked = ranked.join(broadcast_if_small(targets), "_id")
    return picked.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in quantiles])


def ceil_rank(q: float, n: int) -> int:
    """The nearest rank ceil(q * n), at least 1, for checking results."""
    return max(1, math.ceil(q * n - 1e-9))
