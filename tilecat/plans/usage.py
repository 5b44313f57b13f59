"""Usage jobs: archived access reports to the geolocated monthly download table and summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.operators import usage as ops
from tilecat.session import cut_lineage
from tilecat.sinks.csv import publish_single_csv
from tilecat.sources.reports import flatten_reports, newest_good_snapshots, update_archive
from tilecat.sources.tables import read_table
from tilecat.sources.tile_grid import scan_grid

REPORT_HEADER = ["date", "product", "spatial_id", "Lat", "Lon", "hits", "bytes/GB", "folder"]


class TooFewMonthsError(RuntimeError):
    """Raised when the archive holds fewer than two monthly reports (none is complete)."""


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return flatten_reports(newest_good_snapshots(read_table(spark, root, "access_reports")))


def raster_filter(spark: SparkSession, root: str) -> DataFrame:
    """Report entries of raster files."""
    return ops.raster_filter(_entries(spark, root)).select(
        "report_key", "month", "page_id", "folder", "hits", "bytes")


def months_of(pages: DataFrame) -> DataFrame:
    """Completed months of an archive: every monthly report but the newest (still open)."""
    months = pages.filter(F.col("period_kind") == "month").select(
        F.regexp_extract("report_key", r"([^/]*)\.json$", 1).alias("month")).distinct()
    stats = months.agg(F.count(F.lit(1)).alias("n"), F.max("month").alias("newest")).collect()[0]
    if stats.n < 2:
        raise TooFewMonthsError(
            f"the archive holds {stats.n} monthly report(s); at least two are needed to have a completed month")
    return months.filter(F.col("month") < F.lit(stats.newest)).select(
        "month", F.to_date(F.try_to_timestamp("month", F.lit("yyyyMM"))).alias("month_start"))


def completed_months(spark: SparkSession, root: str) -> DataFrame:
    """Archived monthly reports except the newest; fails with fewer than two months."""
    return months_of(newest_good_snapshots(read_table(spark, root, "access_reports")))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    pages = newest_good_snapshots(read_table(spark, root, "access_reports")).filter(F.col("period_kind") == "month")
    return ops.monthly_totals(ops.raster_filter(flatten_reports(pages)), months_of(pages))


def usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per completed month and raster file: largest hit count and total bytes."""
    return _monthly(spark, root)


def _folders(spark: SparkSession, root: str) -> DataFrame:
    return _monthly(spark, root).select("folder").distinct()


def usage_product(spark: SparkSession, root: str) -> DataFrame:
    """Product of each downloaded file."""
    return _folders(spark, root).select("folder", ops.product_of(F.col("folder")).alias("product"))


def tile_index(spark: SparkSession, root: str) -> DataFrame:
    """x and y tile indices of each downloaded file."""
    x, y = ops.tile_xy(F.col("folder"))
    return _folders(spark, root).select("folder", x.alias("x"), y.alias("y"))


def usage_spatial_id(spark: SparkSession, root: str) -> DataFrame:
    """Tile or site identifier of each downloaded file."""
    return _folders(spark, root).select("folder", ops.spatial_id(F.col("folder")).alias("spatial_id"))


def usage_lat_lon(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude text embedded in file names."""
    lat, lon = ops.lat_lon(F.col("folder"))
    return _folders(spark, root).select("folder", lat.alias("lat"), lon.alias("lon"))


def usage_format(spark: SparkSession, root: str) -> DataFrame:
    """Report date text and gigabytes of every monthly usage row."""
    return _monthly(spark, root).select("month", "folder", ops.month_date_text(F.col("month")).alias("date"),
                                        "hits", ops.gigabytes(F.col("bytes")).alias("gb"))


def tile_grid_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both tile grids as named features in grid order."""
    return scan_grid(read_table(spark, root, "tile_grid"))


def tile_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted planar centroid of each named tile."""
    return ops.tile_centroids(tile_grid_scan(spark, root)).select(
        "grid_name", "feature_no", "name", "cx", "cy", "lon2", "lat2")


def _geolocated(spark: SparkSession, root: str, monthly: DataFrame) -> DataFrame:
    return _with_tiles(monthly, read_table(spark, root, "tile_grid"))


def _with_tiles(monthly: DataFrame, grid: DataFrame) -> DataFrame:
    lat, lon = ops.lat_lon(F.col("folder"))
    rows = monthly.select("*", ops.spatial_id(F.col("folder")).alias("spatial_id"), lat.alias("lat"),
                          lon.alias("lon"))
    return ops.geolocate(rows, ops.tile_centroids(scan_grid(grid)))


def usage_geolocate(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows with tile-centroid coordinates wherever the spatial id names a grid tile."""
    return _geolocated(spark, root, _monthly(spark, root)).select(
        "month", "folder", "spatial_id", "lat", "lon", "matched")


def monthly_report(pages: DataFrame, grid: DataFrame) -> DataFrame:
    """The geolocated monthly download table from report pages and tile grid features."""
    monthly = ops.monthly_totals(ops.raster_filter(flatten_reports(pages.filter(F.col("period_kind") == "month"))), months_of(pages))
    return _with_tiles(monthly, grid).select(
        "month", ops.month_date_text(F.col("month")).alias("date"), ops.product_of(F.col("folder")).alias("product"),
        "spatial_id", "lat", "lon", "hits", ops.gigabytes(F.col("bytes")).alias("gb"), "folder")


def usage_monthly_report(spark: SparkSession, root: str, csv_path: str | None = None,
                         archive_root: str | None = None) -> DataFrame:
    """The geolocated monthly download table of raster files for every completed month.

    With ``archive_root`` the archive there takes over new snapshots first; with ``csv_path`` the
    table is published as one CSV with one header, ordered by month then folder, written in
    full under a temporary name before it appears at ``csv_path``.  A one-space value is kept
    as written.  Fails with a clear error when fewer than two months exist.
    """
    reports = read_table(spark, root, "access_reports")
    pages = newest_good_snapshots(reports)
    if archive_root:
        update_archive(reports, archive_root)
    report = monthly_report(pages, read_table(spark, root, "tile_grid"))
    if csv_path:
        out = report.orderBy("month", "folder").select(
            "date", "product", "spatial_id", F.col("lat").alias("Lat"), F.col("lon").alias("Lon"),
            F.col("hits").cast("string").alias("hits"), F.col("gb").cast("string").alias("bytes/GB"), "folder")
        publish_single_csv(out, csv_path, REPORT_HEADER, f"{csv_path}.parts-{uuid.uuid4().hex[:8]}")
    return report


def usage_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per product and completed month: files, hits, bytes and gigabytes."""
    monthly = _monthly(spark, root).withColumn("product", ops.product_of(F.col("folder")))
    return monthly.groupBy("month", "product").agg(
        F.count(F.lit(1)).alias("files"), F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes")).withColumn(
        "gb", ops.gigabytes(F.col("bytes")))


def usage_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each product's monthly hits beside the previous completed month's hits and the change."""
    pages = newest_good_snapshots(read_table(spark, root, "access_reports"))
    months = cut_lineage(months_of(pages))
    prev = months.select("month", F.lag("month").over(Window.orderBy("month")).alias("prev_month"))
    monthly = ops.monthly_totals(ops.raster_filter(flatten_reports(pages)), months).withColumn(
        "product", ops.product_of(F.col("folder")))
    by = monthly.groupBy("month", "product").agg(F.sum("hits").alias("hits"))
    by = cut_lineage(by)
    prior = by.select(F.col("month").alias("prev_month"), "product", F.col("hits").alias("_prev"))
    out = by.join(F.broadcast(prev), "month").join(prior, ["prev_month", "product"], "left")
    prev_hits = F.when(F.col("prev_month").isNotNull(), F.coalesce("_prev", F.lit(0)))
    return out.select("month", "product", "hits", "prev_month", prev_hits.cast("bigint").alias("prev_hits"),
                      (F.col("hits") - prev_hits).cast("bigint").alias("change"))


def tile_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per grid tile over all completed months, with the tile centroid."""
    geo = _geolocated(spark, root, _monthly(spark, root)).filter(F.col("matched"))
    # Every matched row of a tile carries that tile's centroid, so lat and lon group with it.
    return geo.groupBy("spatial_id", "lat", "lon").agg(
        F.count_distinct("folder").alias("files"),
        F.count_distinct("month").alias("months"), F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"))


#: Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def usage_hits_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of monthly hits per file, per product (sketch-based)."""
    monthly = _monthly(spark, root).filter(F.col("hits").isNotNull()).withColumn(
        "product", ops.product_of(F.col("folder")))
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return monthly.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_tiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tiles or sites with raster downloads per completed month."""
    monthly = _monthly(spark, root).withColumn("spatial_id", ops.spatial_id(F.col("folder")))
    rows = monthly.filter(F.col("spatial_id").isNotNull() & ~F.col("spatial_id").isin(ops.BLANK_TEXT, ops.NONE_TEXT))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("exact_rows"),
                                     F.approx_count_distinct("spatial_id", 0.01).alias("approx_tiles"))
