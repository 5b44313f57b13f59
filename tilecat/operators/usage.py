"""Usage report operators: key rules, month selection, aggregation, formatting, geolocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecat.functions.geometry import ring_centroid
from tilecat.session import broadcast_if_small

#: Directory names that mark band files of the Sentinel-2 near-real-time family.
NRT_BAND_DIRS = ("NBAR", "NBART", "QA", "SUPPLEMENTARY", "LAMBERTIAN")
#: Families whose files are indexed by x/y tile directories.
TILE_FAMILIES = ("geomedian-australia", "WOfS", "fractional-cover")
#: Texts that stand for "no identifier" in the usage table.
NONE_TEXT = "<none>"
BLANK_TEXT = " "


def is_raster(key: Column) -> Column:
    """Whether a key ends in ``.TIF``, ``.tif`` or ``.tiff`` exactly."""
    return F.endswith(key, F.lit(".TIF")) | F.endswith(key, F.lit(".tif")) | F.endswith(key, F.lit(".tiff"))


def raster_filter(entries: DataFrame) -> DataFrame:
    """Entries of raster files."""
    return entries.filter(is_raster(F.col("folder")))


def monthly_totals(entries: DataFrame, months: DataFrame) -> DataFrame:
    """Per completed month and folder: the largest hit count and the total bytes."""
    monthly = entries.filter(F.col("period_kind") == "month").join(F.broadcast(months.select("month")), "month",
                                                                   "left_semi")
    return monthly.groupBy("month", "folder").agg(F.max("hits").alias("hits"), F.sum("bytes").alias("bytes"))


def _segments(folder: Column) -> Column:
    return F.split(folder, "/")


def product_of(folder: Column) -> Column:
    """First two path segments; only the first for ``mangrove_cover``; a one-segment key is itself."""
    s = _segments(folder)
    s0 = F.element_at(s, 1)
    return (F.when(s0 == "mangrove_cover", s0).when(F.size(s) == 1, folder)
            .otherwise(F.concat_ws("/", s0, F.element_at(s, 2))))


def _last_starting(s: Column, marker: str) -> Column:
    hits = F.filter(s, lambda seg: F.startswith(F.lower(seg), F.lit(marker)))
    last = F.try_element_at(hits, F.lit(-1))
    return F.when(last.isNotNull(), F.substring(last, len(marker) + 1, 1 << 30))


def tile_xy(folder: Column) -> tuple[Column, Column]:
    """x and y tile indices from the last ``x_`` / ``y_`` segments (letter case ignored)."""
    s = _segments(folder)
    return _last_starting(s, "x_"), _last_starting(s, "y_")


def _token(arr: Column, i: int) -> Column:
    return F.try_element_at(arr, F.lit(i + 1))


def _family(folder: Column):
    s = _segments(folder)
    n = F.size(s)
    deep = n > 2
    s0 = F.element_at(s, 1)
    last = F.element_at(s, -1)
    t = F.split(last, "_")
    return s, n, deep, s0, last, t


def spatial_id(folder: Column) -> Column:
    """Tile or site identifier of a downloaded file by product-family rules."""
    s, n, deep, s0, last, t = _family(folder)
    s1 = _token(s, 1)
    second_last = F.when(n >= 2, F.try_element_at(s, n - 1))
    third_last_tokens = F.split(F.when(n >= 3, F.try_element_at(s, n - 2)), "_")
    n_tokens = F.size(third_last_tokens)
    nrt_token = F.try_element_at(third_last_tokens, F.when(n_tokens >= 2, n_tokens - 1))
    x, y = tile_xy(folder)
    return (
        F.when((s0 == "L2") & (s1 == "sentinel-2-nrt") & deep & second_last.isin(*NRT_BAND_DIRS),
               F.when(F.length(nrt_token) >= 1, F.substring(nrt_token, 2, 1 << 30)))
        .when(((s0 == "hltc") & deep) | (s0 == "item_v2"), _token(t, 2))
        .when((s0 == "nidem") & deep, _token(t, 1))
        .when(((s0 == "bare-earth") & deep) | s0.isin(*TILE_FAMILIES), F.concat(x, F.lit(","), y))
        .when(((s0 == "projects") & deep) | (s0 == "weathering-intensity")
              | ((s0 == "multi-scale-topographic-position") & deep), F.lit(BLANK_TEXT))
        .otherwise(F.lit(NONE_TEXT))
    )


def lat_lon(folder: Column) -> tuple[Column, Column]:
    """Latitude and longitude text embedded in file names of the families that carry them."""
    s, n, deep, s0, last, t = _family(folder)
    cut = F.split(F.substring_index(last, ".tif", 1), "_")
    fam1 = ((s0 == "hltc") & deep) | (s0 == "item_v2")
    fam2 = (s0 == "nidem") & deep
    blank = ((s0 == "projects") & deep) | (s0 == "weathering-intensity") | (
        (s0 == "multi-scale-topographic-position") & deep)
    lat = (F.when(fam1, _token(cut, 4)).when(fam2, _token(t, 3)).when(blank, F.lit(BLANK_TEXT))
           .otherwise(F.lit(NONE_TEXT)))
    lon = (F.when(fam1, _token(t, 3)).when(fam2, _token(t, 2)).when(blank, F.lit(BLANK_TEXT))
           .otherwise(F.lit(NONE_TEXT)))
    return lat, lon


def month_date_text(month: Column) -> Column:
    """``YYYYMM`` to ``01-<English month name>-YYYY``."""
    return F.date_format(F.try_to_timestamp(month, F.lit("yyyyMM")), "dd-MMMM-yyyy")


def gigabytes(bytes_col: Column) -> Column:
    """Bytes to gigabytes, rounded half up to two decimals on the exact integer."""
    padded = (bytes_col + F.lit(5_000_000)).cast("decimal(20,0)")
    cents = F.floor(padded / F.lit(10_000_000).cast("decimal(8,0)")).cast("decimal(18,0)")
    return (cents / F.lit(100)).cast("decimal(18,2)")


def tile_centroids(tiles: DataFrame) -> DataFrame:
    """Centroid of each named tile's outer ring, with two-decimal text."""
    cx, cy = ring_centroid(F.col("ring"))
    return tiles.filter(F.col("name").isNotNull()).select(
        "grid_name", "feature_no", "ordinal", "name", cx.alias("cx"), cy.alias("cy")).select(
        "*", *[F.when(F.col(c).isNotNull(), F.format_string("%.2f", c)).alias(text)
               for c, text in (("cx", "lon2"), ("cy", "lat2"))])


def geolocate(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace lat/lon of rows whose ``spatial_id`` names a tile by that tile's centroid.

    When several features share the name, the one with the greatest grid ordinal wins.
    """
    best = centroids.groupBy("name").agg(F.max_by(F.struct("lat2", "lon2"), "ordinal").alias("_c"))
    best = broadcast_if_small(best.select(F.col("name").alias("spatial_id"), "_c"))
    joined = rows.join(best, "spatial_id", "left")
    matched = F.col("_c").isNotNull()
    return joined.select(
        *[c for c in rows.columns if c not in ("lat", "lon")],
        F.when(matched, F.col("_c.lat2")).otherwise(F.col("lat")).alias("lat"),
        F.when(matched, F.col("_c.lon2")).otherwise(F.col("lon")).alias("lon"),
        matched.alias("matched"),
    )
