"""The catalogs above the collections: one for each product suite, and the root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.site import Site
from tilecat.operators.catalog import STAC_VERSION
from tilecat.plans.catalog import collection_documents
from tilecat.session import cut_lineage
from tilecat.sinks.objects import write_objects

LOG = logging.getLogger(__name__)


def suites_and_root(collections: DataFrame, site: Site) -> tuple[DataFrame, DataFrame]:
    """Documents of the suites that ``collections`` name as parents and of the root, and the suites that a collection stands for.

    A collection at a suite's key stays, and the suite gets no document.
    """
    start = len(site.domain) + 2
    rows = collections.select(site.href(F.col("catalog_key")).alias("href"), "parent_href")
    suites = rows.where(F.col("parent_href") != site.root_catalog).groupBy(F.col("parent_href").alias("href")).agg(
        F.array_sort(F.collect_set("href")).alias("children"))
    taken = suites.join(rows, "href", "left_semi").select(F.substring("href", start, 1 << 30).alias("catalog_key"))
    suites = suites.join(rows, "href", "left_anti").select("href", F.lit("suite").alias("kind"), F.lit(site.root_catalog).alias("parent_href"), "children")
    top = rows.where(F.col("parent_href") == site.root_catalog).select("href").union(suites.select("href"))
    root = top.agg(F.array_sort(F.collect_set("href")).alias("children")).select(
        F.lit(site.root_catalog).alias("href"), F.lit("root").alias("kind"), F.lit(None).cast("string").alias("parent_href"), "children")
    above = F.when(F.col("kind") == "suite", F.array("href", "parent_href", F.lit(site.root_catalog))).otherwise(
        F.array("href", F.lit(site.root_catalog)))
    rels = F.when(F.col("kind") == "suite", F.array(*map(F.lit, ("self", "parent", "root")))).otherwise(F.array(F.lit("self"), F.lit("root")))
    docs = suites.union(root).select(
        F.substring("href", start, 1 << 30).alias("catalog_key"), "kind", "parent_href",
        F.lit(site.license_short_name).cast("string").alias("license"), site.spatial_lit().alias("spatial"),
        site.temporal_lit().alias("temporal"), F.concat(above, "children").alias("link_hrefs"),
        F.concat(rels, F.transform("children", lambda _: F.lit("child"))).alias("link_rels"))
    name = F.regexp_replace("catalog_key", "/?catalog\\.json$", "")
    ident = F.when(F.col("kind") == "root", "root").otherwise(name)
    text = F.when(F.col("kind") == "root", "All collections").otherwise(F.concat(F.lit("Collections of "), name))
    links = F.transform(F.arrays_zip("link_hrefs", "link_rels"), lambda z: F.struct(z["link_hrefs"].alias("href"), z["link_rels"].alias("rel")))
    body = F.to_json(F.struct(F.lit(STAC_VERSION).alias("stac_version"), ident.alias("id"), text.alias("description"), "license",
                              F.struct("spatial", "temporal").alias("extent"), links.alias("links")))
    return docs.withColumn("body", body), taken


def root_suite_catalogs(spark: SparkSession, root: str, output_root: str | None = None, taken_path: str | None = None) -> DataFrame:
    """The root catalog and the suite catalogs, so that every collection can be reached from the root.

    With ``output_root`` the documents are written there, suites before the root that links to them; without it
    nothing is.  Suites whose key a collection has are written to ``taken_path`` when given.
    """
    docs, taken = suites_and_root(cut_lineage(collection_documents(spark, root)), Site.load(spark, root))
    if taken_path:
        taken.write.mode("errorifexists").parquet(taken_path)
    if output_root:
        docs = cut_lineage(docs)
        for kind in ("suite", "root"):
            result = write_objects(docs.where(F.col("kind") == kind).select(F.col("catalog_key").alias("key"), "body"), output_root)
            if result["failed"]:
                raise OSError(f"{result['failed']} {kind} catalogs could not be written below {output_root}")
            LOG.info("%s catalogs written: %s", kind, result)
    return docs
