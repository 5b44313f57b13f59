"""Reports that set the archive's holdings against their use and against the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.functions.registry import Registry
from tilecat.operators.usage import monthly_totals, raster_filter
from tilecat.plans.catalog import parent_key_expr
from tilecat.plans.items import converted_items, footprint_bounds
from tilecat.plans.usage import months_of, tile_centroid
from tilecat.session import broadcast_if_small, cut_lineage
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.reports import flatten_reports, newest_good_snapshots
from tilecat.sources.tables import read_table

#: Completed months that count as recent demand.
RECENT_MONTHS = 12


def archive_demand_report(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Stored raster files and their downloads per leaf catalog, to find imagery that nobody fetches.

    Downloads count also when their file is no longer stored.
    """
    registry = Registry.load(spark, root)

    stored = raster_filter(inventory_scan(spark, root).filter(F.col("bucket") == bucket).withColumnRenamed(
        "key", "folder")).select("folder", F.lit(1).alias("objects"), F.col("size").alias("bytes"),
                                 F.lit(None).cast("bigint").alias("hits"), F.lit(None).cast("string").alias("month"))
    pages = newest_good_snapshots(read_table(spark, root, "access_reports")).filter(F.col("period_kind") == "month")
    months = months_of(pages)
    recent = [r.month for r in months.orderBy(F.desc("month")).limit(RECENT_MONTHS).collect()]
    fetched = monthly_totals(raster_filter(flatten_reports(pages)), months).select(
        "folder", F.lit(0).alias("objects"), F.lit(None).cast("bigint").alias("bytes"), "hits", "month")

    def total(values: Column, name: str) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("bigint").alias(name)

    files = stored.unionByName(fetched).withColumn("_ordinal", registry.item_ordinal(F.col("folder"))).filter(
        F.col("_ordinal").isNotNull()).withColumn("parent_key", parent_key_expr(registry, F.col("folder"), F.col("_ordinal")))
    # keys of no catalog are one group, dropped by its count: a filter on the key would repeat the template matching
    return files.groupBy("parent_key").agg(
        total(F.col("objects"), "objects"), total(F.col("bytes"), "bytes"), total(F.col("hits"), "hits"),
        total(F.when(F.col("month").isin(recent), F.col("hits")), "recent_hits"),
        F.max(F.when(F.col("hits") > 0, F.col("month"))).alias("last_month"),
        F.count("parent_key").alias("_keyed")).filter(F.col("_keyed") > 0).drop("_keyed")


def inside(x: Column, y: Column, rings: Column) -> Column:
    """Whether a point lies in a polygon: a ray from it crosses the rings an odd number of times."""
    def crossings(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))

        def crosses(a: Column, b: Column) -> Column:
            return ((a[1] > y) != (b[1] > y)) & (x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]))
        return F.size(F.filter(F.zip_with(ring, following, crosses), lambda c: c))

    return F.aggregate(rings, F.lit(0), lambda n, ring: n + crossings(ring)) % 2 == 1


def observations(items: DataFrame, tiles: DataFrame) -> DataFrame:
    """Items (``coordinates``) joined to the ``tiles`` whose centre (``cx``, ``cy``) they cover.

    Both sides meet in one-degree cells, so an item is only tested against tiles near it.
    """
    edge = tiles.agg(*[f(c).cast("double") for c in ("cx", "cy") for f in (F.min, F.max)]).first()
    if edge[0] is None:
        edge = (0.0, -1.0, 0.0, -1.0)
    box = footprint_bounds(F.col("coordinates"))

    def cells(low: int, least: float, most: float) -> Column:
        first = F.floor(F.greatest(F.col("_box")[low], F.lit(least)))
        last = F.floor(F.least(F.col("_box")[low + 2], F.lit(most)))
        return F.when(first <= last, F.sequence(first, last))

    near = items.withColumn("_box", box).withColumn("_x", F.explode(cells(0, edge[0], edge[1]))).withColumn(
        "_y", F.explode(cells(1, edge[2], edge[3]))).drop("_box")
    placed = tiles.withColumns({"_x": F.floor("cx"), "_y": F.floor("cy")})
    return near.join(broadcast_if_small(placed), ["_x", "_y"]).filter(
        inside(F.col("cx"), F.col("cy"), F.col("coordinates"))).drop("_x", "_y", "coordinates")


def longest_gaps(seen: DataFrame, group: list[str]) -> DataFrame:
    """Number, first and last ``time`` and longest gap of each group's observations.

    Gaps are taken inside days first and then between days, so a group of any size is split by
    day and its last step sees one row a day.
    """
    def gap(start: Column, end: Column) -> Column:
        # the greatest of these is the longest gap, the earliest on ties
        return F.when(start.isNotNull() & end.isNotNull(), F.struct(
            (F.unix_micros(end) - F.unix_micros(start)).alias("micros"), (-F.unix_micros(start)).alias("before")))

    time, day = F.col("time"), F.floor(F.unix_micros("time") / F.lit(86_400_000_000))
    times = seen.groupBy(*group, "time").agg(F.count(F.lit(1)).alias("n")).withColumn("_day", day)
    in_day = Window.partitionBy(*group, "_day").orderBy("time")
    days = times.withColumn("_gap", F.greatest(gap(F.lag("time").over(in_day), time), F.when(
        F.col("n") > 1, gap(time, time)))).groupBy(*group, "_day").agg(
        F.sum("n").alias("n"), F.min("time").alias("first_at"), F.max("time").alias("last_at"), F.max("_gap").alias("_gap"))
    by_day = Window.partitionBy(*group).orderBy("_day")
    between = gap(F.lag("last_at").over(by_day), F.col("first_at"))
    return days.withColumn("_gap", F.greatest("_gap", between)).groupBy(*group).agg(
        F.sum("n").alias("observations"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.max("_gap").alias("_gap")).select(
        *group, "observations", "first_at", "last_at", (F.col("_gap.micros") / F.lit(86_400_000_000.0)).alias("gap_days"),
        F.timestamp_micros(-F.col("_gap.before")).alias("gap_start"))


def tile_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each grid tile and product: datasets over the tile's centre and the longest time without one."""
    # stored, as the polygons are used many times
    items = cut_lineage(converted_items(spark, root, Registry.load(spark, root)).select(
        "product_ordinal", F.col("datetime_utc").alias("time"), "coordinates"))
    tiles = cut_lineage(tile_centroid(spark, root).filter(F.col("cx").isNotNull() & F.col("cy").isNotNull()).select(
        "grid_name", "feature_no", "name", "cx", "cy"))
    return longest_gaps(observations(items, tiles), ["grid_name", "feature_no", "name", "product_ordinal"]).select(
        "grid_name", "feature_no", "name", "product_ordinal", "observations", "first_at", "last_at", "gap_days", "gap_start")
