"""The two named tile grids (Albers tiles and MGRS squares)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.sources.tables import read_table

#: Grid precedence: a later grid's tiles win over an earlier grid's on equal names.
GRID_ORDER = ("albers", "mgrs")


def scan_grid(grid: DataFrame) -> DataFrame:
    """Named features in grid order (Albers before MGRS, then feature number), 0-based ordinal.

    The name is the ``label`` property, else ``MGRS``; features with neither get an error.
    """
    rank = F.when(F.col("grid_name") == GRID_ORDER[0], 0).when(F.col("grid_name") == GRID_ORDER[1], 1).otherwise(2)
    rows = grid.distinct().withColumn("_rank", rank)
    local = F.row_number().over(Window.partitionBy("_rank").orderBy("feature_no")) - 1
    rows = rows.withColumn("_local", local)
    sizes = rows.groupBy("_rank").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_rank", "_offset")
    name = F.coalesce(F.col("properties.label"), F.col("properties.MGRS"))
    return rows.join(F.broadcast(offsets), "_rank").select(
        "grid_name", "feature_no", (F.col("_offset") + F.col("_local")).cast("bigint").alias("ordinal"),
        name.alias("name"), F.try_element_at("geometry.coordinates", F.lit(1)).alias("ring"),
        F.when(name.isNull(), F.lit("feature has neither label nor MGRS name")).alias("error"),
    )


def tile_grid_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both tile grids as named features in grid order; unnamed features carry an error."""
    return scan_grid(read_table(spark, root, "tile_grid"))
