"""STAC item operators over decoded dataset documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecat.functions.projection import crs_code, is_supported, to_lon_lat
from tilecat.functions.site import Site
from tilecat.functions.times import item_datetime as render_datetime

GEOTIFF = "image/vnd.stac.geotiff; cloud-optimized=true"


def _has_valid_data() -> Column:
    return F.col("valid_data").isNotNull() & (F.size("valid_data") > 0)


def footprint_rings() -> Column:
    """Valid-data rings when present and non-empty, else one closed ring of the corners in the
    order ll, lr, ur, ul, ll (corners are stored ll, lr, ul, ur)."""
    g = F.col("geo_ref_points")
    corners = F.array(F.array(F.element_at(g, 1), F.element_at(g, 2), F.element_at(g, 4), F.element_at(g, 3),
                              F.element_at(g, 1)))
    return F.when(_has_valid_data(), F.col("valid_data")).otherwise(corners)


def stated_bbox() -> Column:
    """``[ll.lon, ll.lat, ur.lon, ur.lat]`` from the stated geographic corners (ll, lr, ul, ur)."""
    c = F.col("coord")
    return F.array(F.element_at(c, 1)[0], F.element_at(c, 1)[1], F.element_at(c, 4)[0], F.element_at(c, 4)[1])


def footprint(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Footprint in the document's CRS: valid-data rings, else the closed ring of the corners.

    Columns named in ``keep`` are carried through.
    """
    return decoded.select(
        "bucket", "key", *keep,
        F.when(_has_valid_data(), F.lit("valid_data")).otherwise(F.lit("corners")).alias("source"),
        footprint_rings().alias("rings"),
    )


def reproject(footprints: DataFrame) -> DataFrame:
    """Footprint vertices to ``[lon, lat]``; unsupported CRS gives NULL coordinates and an error."""
    code = crs_code(F.col("spatial_reference"))
    return footprints.withColumn("crs_code", code).select(
        "bucket", "key", "crs_code",
        to_lon_lat(F.col("rings"), F.col("crs_code")).alias("coordinates"),
        F.when(F.col("crs_code").isNull(), F.lit("unrecognised spatial reference"))
        .when(~is_supported(F.col("crs_code")), F.concat(F.lit("unsupported CRS EPSG:"),
                                                          F.col("crs_code").cast("string")))
        .alias("error"),
    )


def datetimes(decoded: DataFrame) -> DataFrame:
    text, utc, err = render_datetime(F.col("center_dt"))
    return decoded.select("bucket", "key", text.alias("datetime"), utc.alias("datetime_utc"), err.alias("error"))


def bbox(decoded: DataFrame) -> DataFrame:
    return decoded.select("bucket", "key", stated_bbox().alias("bbox"))


def assets(decoded: DataFrame) -> DataFrame:
    return decoded.select("bucket", "key", F.explode("bands").alias("band", "href")).withColumn(
        "media_type", F.lit(GEOTIFF))


def item_body(site: Site) -> Column:
    """The STAC item (a GeoJSON Feature) as one JSON object."""
    props = F.struct(
        F.col("datetime"), F.lit(site.contact_name).alias("provider"),
        F.lit(site.license_name).cast("string").alias("license"),
        F.lit(site.copyright).cast("string").alias("copyright"),
        F.col("product_type"), F.lit(site.homepage).alias("homepage"))
    links = F.array(F.struct(F.col("self_href").alias("href"), F.lit("self").alias("rel")),
                    F.struct(F.col("parent_href").alias("href"), F.lit("parent").alias("rel")))
    asset_map = F.transform_values("assets", lambda k, v: F.struct(v.alias("href"), F.lit(GEOTIFF).alias("type")))
    return F.to_json(F.struct(
        F.col("id"), F.lit("Feature").alias("type"), F.col("bbox"),
        F.struct(F.lit("Polygon").alias("type"), F.col("coordinates")).alias("geometry"),
        props.alias("properties"), links.alias("links"), asset_map.alias("assets"),
    ), {"ignoreNullFields": "false"})


ITEM_COLUMNS = ["item_key", "id", "datetime", "product_type", "bbox", "coordinates", "self_href", "parent_href",
                "assets", "body"]


def build_items(decoded: DataFrame, site: Site, parent_key: Column, item_key: Column,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Items of decoded documents, given expressions for each key's parent catalog key and
    item key.  Columns named in ``keep`` are carried through."""
    code = crs_code(F.col("spatial_reference"))
    text, utc, dt_err = render_datetime(F.col("center_dt"))
    df = decoded.select(
        "*",
        item_key.alias("_item_key"), parent_key.alias("_parent_key"),
        code.alias("crs_code"), text.alias("datetime"), utc.alias("datetime_utc"), dt_err.alias("_dt_err"),
        stated_bbox().alias("bbox"),
    ).withColumn("coordinates", to_lon_lat(footprint_rings(), F.col("crs_code")))
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("crs_code").isNull(), F.lit("unrecognised spatial reference"))
        .when(~is_supported(F.col("crs_code")),
              F.concat(F.lit("unsupported CRS EPSG:"), F.col("crs_code").cast("string")))
        .when(F.col("_dt_err").isNotNull(), F.col("_dt_err"))
        .when(F.col("_parent_key").isNull(), F.lit("no parent catalog: template does not match the key"))
    )
    df = df.withColumn("_error", error)
    ok = F.col("_error").isNull()
    df = df.select(
        "bucket", "key", *keep,
        F.when(ok, F.lit("converted")).otherwise(F.lit("error")).alias("status"),
        F.col("_error").alias("error"),
        F.when(ok, F.col("_item_key")).alias("item_key"),
        F.when(ok, F.col("id")).alias("id"),
        F.when(ok, F.col("datetime")).alias("datetime"),
        F.when(ok, F.col("datetime_utc")).alias("datetime_utc"),
        F.when(ok, F.col("product_type")).alias("product_type"),
        F.when(ok, F.col("bbox")).alias("bbox"),
        F.when(ok, F.col("coordinates")).alias("coordinates"),
        F.when(ok, site.href(F.col("_item_key"))).alias("self_href"),
        F.when(ok, site.href(F.col("_parent_key"))).alias("parent_href"),
        F.when(ok, F.col("bands")).alias("assets"),
    )
    return df.withColumn("body", F.when(F.col("status") == "converted", item_body(site)))
