"""From upload to catalog: broken links, what users can reach, and where publishing stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.paths import item_key
from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.functions.urls import decode_listing_key
from tilecat.operators.percentiles import nearest_rank
from tilecat.session import cut_lineage
from tilecat.sources.catalog_objects import catalog_bodies, scan_links, unreadable_catalogs
from tilecat.sources.events import decode_events
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.reports import utc_date
from tilecat.sources.tables import read_table


def _listed_keys(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Decoded keys of the bucket's listing; copies of a row stay."""
    return read_table(spark, root, "bucket_inventory").filter(F.col("bucket") == bucket).select(
        decode_listing_key(F.col("key")).alias("key"))


def catalog_orphan_links(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                         error_path: str | None = None) -> DataFrame:
    """Links of stored catalog documents whose targets are not in the bucket.

    Documents without readable links give no rows; with ``error_path`` they are written there
    with a reason.
    """
    bodies = catalog_bodies(spark, root, bucket)
    if error_path:
        unreadable_catalogs(bodies).write.mode("errorifexists").parquet(error_path)
    links = cut_lineage(scan_links(bodies, Site.load(spark, root).domain))
    held = _listed_keys(spark, root, bucket).unionByName(
        read_table(spark, root, "catalog_objects").filter(F.col("bucket") == bucket).select("key"))
    # every document links to the root catalog, so targets are made distinct before they meet the listing
    gone = links.select("target").distinct().join(held.withColumnRenamed("key", "target"), "target", "left_anti")
    return links.join(gone, "target", "left_semi").select("catalog_key", "rel", "href", "target")


def link_depths(links: DataFrame, documents: DataFrame, start: str) -> DataFrame:
    """Fewest links from ``start`` to each document (``key``, ``depth``) that a chain of links reaches.

    One join for each step from the start; only links between documents take part.
    """
    steps = cut_lineage(links.join(documents.withColumnRenamed("key", "target"), "target", "left_semi").select(
        F.col("catalog_key").alias("key"), "target").distinct())
    reached, depth = cut_lineage(documents.filter(F.col("key") == start).withColumn("depth", F.lit(0))), 0
    while not reached.filter(F.col("depth") == depth).isEmpty():
        found = reached.filter(F.col("depth") == depth).join(steps, "key").select(
            F.col("target").alias("key")).distinct().join(reached, "key", "left_anti")
        depth += 1
        reached = cut_lineage(reached.unionByName(found.withColumn("depth", F.lit(depth))))
    return reached


def catalog_reachability(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Catalogs and items of the bucket with their distance from the root catalog, null when unreachable.

    ``via`` is the document one step nearer the root that links to the key, the smallest key when
    several do.
    """
    site = Site.load(spark, root)
    start = site.root_catalog.removeprefix(site.domain + "/")
    bodies = catalog_bodies(spark, root, bucket)
    links = cut_lineage(scan_links(bodies, site.domain).filter(F.col("rel").isin("child", "item")).select(
        "catalog_key", "target").distinct())
    documents = cut_lineage(bodies.select(F.col("catalog_key").alias("key")).distinct())
    reached = link_depths(links, documents, start)
    nearest = links.join(reached.withColumnRenamed("key", "catalog_key"), "catalog_key").groupBy(
        F.col("target").alias("key")).agg(F.min(F.struct((F.col("depth") + 1).alias("depth"), "catalog_key")).alias("_near"))
    items = _listed_keys(spark, root, bucket).filter(F.endswith("key", F.lit("_STAC.json"))).distinct()
    rows = documents.withColumn("kind", F.lit("catalog")).unionByName(items.withColumn("kind", F.lit("item")))
    started = reached.filter(F.col("depth") == 0).select("key", F.lit(True).alias("_start"))
    first = F.coalesce("_start", F.lit(False))
    return rows.join(nearest, "key", "left").join(started, "key", "left").select(
        "key", "kind", F.when(first, 0).otherwise(F.col("_near.depth")).alias("depth"),
        F.when(~first, F.col("_near.catalog_key")).alias("via"))


def publication_steps(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Every dataset key of the bucket with the steps it has passed: announced, converted, listed."""
    registry = Registry.load(spark, root)
    inventory = inventory_scan(spark, root).filter(F.col("bucket") == bucket)
    key = F.col("key")
    datasets = inventory.filter(F.endswith(key, F.lit(".yaml"))).select(
        "key", registry.dataset_ordinal(key).alias("product_ordinal"), item_key(key).alias("item_key"),
        "last_modified").filter(F.col("product_ordinal").isNotNull())
    announced = decode_events(read_table(spark, root, "object_events")).filter(
        F.col("reason").isNull() & (F.col("bucket") == bucket)).select("key").distinct().withColumn("announced", F.lit(True))
    items = inventory.filter(F.endswith(key, F.lit("_STAC.json"))).select(
        key.alias("item_key"), F.col("last_modified").alias("item_modified"), F.lit(True).alias("converted"))
    links = scan_links(catalog_bodies(spark, root, bucket), Site.load(spark, root).domain)
    listed = links.filter(F.col("rel") == "item").select(F.col("target").alias("item_key")).distinct().withColumn(
        "linked", F.lit(True))
    passed = datasets.join(announced, "key", "left").join(items, "item_key", "left").join(listed, "item_key", "left")
    converted = F.coalesce("converted", F.lit(False))
    return passed.select(
        "key", "item_key", "product_ordinal", registry.name_of(F.col("product_ordinal")).alias("product"),
        F.trunc(utc_date(F.col("last_modified")), "month").alias("month"),
        F.coalesce("announced", F.lit(False)).alias("announced"), converted.alias("converted"),
        (converted & F.coalesce("linked", F.lit(False))).alias("listed"),
        ((F.unix_micros("item_modified") - F.unix_micros("last_modified")) / F.lit(1_000_000.0)).alias("delay"))


def publication_report(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                       lacking_path: str | None = None) -> DataFrame:
    """Datasets per product and month of upload: how many were announced, converted and listed, and how fast.

    With ``lacking_path`` every dataset that is not converted or not listed is written there with
    the step it lacks.
    """
    steps = cut_lineage(publication_steps(spark, root, bucket))
    if lacking_path:
        lacks = F.when(~F.col("converted"), F.lit("conversion")).otherwise(F.lit("listing"))
        steps.filter(~F.col("listed")).select("key", "item_key", "product", "month", lacks.alias("lacks")).write.mode(
            "errorifexists").parquet(lacking_path)
    group = ["product_ordinal", "month"]
    counts = steps.groupBy(*group, "product").agg(
        F.count(F.lit(1)).alias("datasets"), *[F.count_if(F.col(c)).alias(c) for c in ("announced", "converted", "listed")])
    delays = nearest_rank(steps.filter(F.col("delay") >= 0), group, "delay", {"p50_seconds": 0.5, "p95_seconds": 0.95})
    same = [counts[c].eqNullSafe(delays[c]) for c in group]  # the month of an undated listing row is null
    return counts.join(delays, same[0] & same[1], "left").select(
        counts["product_ordinal"], "product", counts["month"], "datasets", "announced", "converted", "listed",
        "p50_seconds", "p95_seconds")
