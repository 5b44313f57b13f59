"""Checks of what items and collections say against the archive: band files, areas and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.functions.times import parse_utc
from tilecat.operators.usage import is_raster
from tilecat.plans.items import converted_items, footprint_bounds
from tilecat.session import cut_lineage
from tilecat.sources.catalog_objects import link_target
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.tables import read_table

#: Degrees by which a vertex may lie outside of the stated area.
TOLERANCE = 1e-7


def band_file_audit(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Band files that items of ``bucket`` name and the bucket lacks, and raster files that no item names.

    Asset links are resolved like a browser does, relative to their item.
    """
    items = converted_items(spark, root, Registry.load(spark, root)).where(F.col("bucket") == bucket)
    target = link_target(F.col("href"), F.col("item_key"), Site.load(spark, root).domain)
    named = items.select("item_key", F.explode(F.map_values("assets")).alias("href")).select(
        "item_key", target.alias("key")).where("key IS NOT NULL").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("items"))
    stored = inventory_scan(spark, root).where(F.col("bucket") == bucket).groupBy("key").agg(
        F.max("size").alias("bytes"), F.lit(True).alias("stored"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("items").isNull() & is_raster(F.col("key")), "unused")
    return named.join(stored, "key", "full_outer").withColumn("status", status).where("status IS NOT NULL").select(
        "key", "status", F.coalesce("items", F.lit(0)).alias("items"), "bytes")


def product_extent_audit(spark: SparkSession, root: str, outside_path: str | None = None) -> DataFrame:
    """The area and time range of each product's items, and how many lie outside of what its collection states.

    A product without an extent of its own has the site's.  With ``outside_path`` the items outside are written there.
    """
    site = Site.load(spark, root)
    items = converted_items(spark, root, Registry.load(spark, root)).select(
        "product_ordinal", "bucket", "key", "datetime_utc", footprint_bounds(F.col("coordinates")).alias("b"))
    stated = read_table(spark, root, "products").groupBy("ordinal").agg(
        F.first("name").alias("product"), F.first("extent").alias("extent")).select(
        F.col("ordinal").alias("product_ordinal"), "product", F.coalesce("extent.spatial", site.spatial_lit()).alias("area"),
        F.coalesce("extent.temporal", site.temporal_lit()).alias("times"))
    area, tolerance = [F.get("area", F.lit(i)) for i in range(4)], F.lit(TOLERANCE)
    outside_space = ((F.col("b")[0] < area[0] - tolerance) | (F.col("b")[1] < area[1] - tolerance)
                     | (F.col("b")[2] > area[2] + tolerance) | (F.col("b")[3] > area[3] + tolerance))
    start, end = (parse_utc(F.get("times", F.lit(i))) for i in range(2))
    # a side that is not stated is open
    outside_time = F.coalesce(F.col("datetime_utc") < start, F.lit(False)) | F.coalesce(F.col("datetime_utc") > end, F.lit(False))
    # products are a handful of configuration rows
    rows = items.join(F.broadcast(stated), "product_ordinal").withColumns({
        "outside_space": F.coalesce(outside_space, F.lit(False)), "outside_time": outside_time})
    if outside_path:
        rows = cut_lineage(rows)
        rows.where("outside_space OR outside_time").select(
            "product", "bucket", "key", "datetime_utc", F.col("b").alias("bounds"), "outside_space", "outside_time").write.mode(
            "errorifexists").parquet(outside_path)
    return rows.groupBy("product_ordinal", "product").agg(
        F.count(F.lit(1)).alias("items"), F.min(F.col("b")[0]).alias("west"), F.min(F.col("b")[1]).alias("south"),
        F.max(F.col("b")[2]).alias("east"), F.max(F.col("b")[3]).alias("north"), F.min("datetime_utc").alias("first_at"),
        F.max("datetime_utc").alias("last_at"), F.count_if("outside_space").alias("outside_space"),
        F.count_if("outside_time").alias("outside_time"))
