"""Mends stored leaf catalogs that miss items of the bucket or list items that are gone."""

from __future__ import annotations

import json
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.operators import catalog as ops
from tilecat.plans.catalog import parent_key_expr
from tilecat.session import cut_lineage
from tilecat.sinks.objects import put_objects
from tilecat.sources.catalog_objects import catalog_bodies, scan_links, unreadable_catalogs
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.tables import read_table

LOG = logging.getLogger(__name__)

ITEM_SUFFIX = "_STAC.json"


def mended(body: str, gone: list[str], new: list[str]) -> str:
    """A catalog document without its item links ``gone`` and with item links ``new`` behind all others."""
    document, left_out = json.loads(body), set(gone)
    document["links"] = [x for x in document["links"] if not (
        isinstance(x, dict) and x.get("rel") == "item" and x.get("href") in left_out)]
    document["links"] += [{"href": href, "rel": "item"} for href in new]
    return json.dumps(document, ensure_ascii=False)


@F.pandas_udf(T.StringType())
def _mended(bodies: pd.Series, gone: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([mended(b, g, n) for b, g, n in zip(bodies, gone, new)], dtype=object)


def link_changes(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Item links to add and to remove: ``catalog_key``, ``item_key``, ``action`` and the ``href`` as written.

    An item belongs to the leaf that its product's last key template names; items without one are let be.
    """
    registry, site = Registry.load(spark, root), Site.load(spark, root)
    keys = inventory_scan(spark, root).where(F.col("bucket") == bucket).select("key").distinct()
    leaf = parent_key_expr(registry, F.col("key"), registry.item_ordinal(F.col("key")))
    items = cut_lineage(keys.where(F.endswith("key", F.lit(ITEM_SUFFIX))).select(F.col("key").alias("item_key"), leaf.alias("leaf")))
    links = cut_lineage(scan_links(catalog_bodies(spark, root, bucket), site.domain).where("rel = 'item'").select(
        "catalog_key", F.col("target").alias("item_key"), "href"))
    add = items.where("leaf IS NOT NULL").select(F.col("leaf").alias("catalog_key"), "item_key").join(
        links, ["catalog_key", "item_key"], "left_anti").select(
        "catalog_key", "item_key", F.lit("add").alias("action"), site.href(F.col("item_key")).alias("href"))
    stored = keys.union(read_table(spark, root, "catalog_objects").where(F.col("bucket") == bucket).select("key"))
    held = stored.select(F.col("key").alias("item_key"), F.lit(True).alias("held")).distinct()
    known = links.join(held, "item_key", "left").join(items, "item_key", "left")
    remove = known.where(F.col("held").isNull() | (F.col("leaf") != F.col("catalog_key"))).select(
        "catalog_key", "item_key", F.lit("remove"), "href")
    return add.union(remove)


def _new_leaves(changes: DataFrame, products: DataFrame, registry: Registry, site: Site) -> DataFrame:
    """Documents (``catalog_key``, ``body``) of leaves that have no readable one, from the items to add."""
    keys = changes.where("action = 'add'").select(
        F.lit("").alias("bucket"), F.regexp_replace("item_key", f"{ITEM_SUFFIX}$", ".yaml").alias("key"))
    edges = ops.catalog_edges(ops.catalog_prefixes(keys, registry)).where("kind = 'leaf'")
    return ops.catalog_documents(ops.catalog_links(edges), products, registry, site).select("catalog_key", "body")


def catalog_item_repair(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET, output_root: str | None = None,
                        error_path: str | None = None) -> DataFrame:
    """Which item links of the bucket's stored catalogs to add or remove.

    With ``output_root`` the changed documents are written there, all other links and fields kept, and leaves
    without a readable document get a new one.  Documents that could not be written go to ``error_path`` when
    given, and their number is logged.  Without ``output_root`` nothing is written.
    """
    changes = cut_lineage(link_changes(spark, root, bucket))
    if output_root:
        registry, site = Registry.load(spark, root), Site.load(spark, root)
        bodies = catalog_bodies(spark, root, bucket)
        readable = bodies.join(unreadable_catalogs(bodies), "catalog_key", "left_anti").groupBy("catalog_key").agg(F.min("body").alias("body"))

        def hrefs(action: str):
            return F.array_sort(F.collect_set(F.when(F.col("action") == action, F.col("href"))))

        wanted = changes.groupBy("catalog_key").agg(hrefs("remove").alias("gone"), hrefs("add").alias("new"))
        old = wanted.join(readable, "catalog_key").select("catalog_key", _mended("body", "gone", "new").alias("body"))
        made = _new_leaves(changes.join(readable, "catalog_key", "left_anti"), read_table(spark, root, "products"), registry, site)
        written = cut_lineage(put_objects(old.union(made).withColumnRenamed("catalog_key", "key"), output_root))
        failed = written.where("NOT ok")
        if error_path:
            failed.write.mode("errorifexists").parquet(error_path)
        LOG.info("catalogs mended: %s, not written: %s", written.where("ok").count(), failed.count())
    return changes.select("catalog_key", "item_key", "action").distinct()
