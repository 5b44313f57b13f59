"""Stored catalog documents (``catalog.json`` objects) and the objects their links name."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.functions.paths import base_name, parent_dir
from tilecat.sources.inventory import DEFAULT_BUCKET
from tilecat.sources.tables import read_table


def catalog_bodies(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """``catalog_key`` and ``body`` of the bucket's stored catalog documents; copies of a row stay."""
    return read_table(spark, root, "catalog_objects").filter(
        (F.col("bucket") == bucket) & (base_name(F.col("key")) == "catalog.json")).select(
        F.col("key").alias("catalog_key"), "body")


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments applied; ``..`` never leaves the host's root."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(
        F.concat(done, F.array(part))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(kept, "/")).otherwise(path)


def link_target(href: Column, catalog_key: Column, domain: str) -> Column:
    """Object key that a link of a document names; null for other hosts.

    The link is resolved as a URL relative to the document's own.  Nothing is decoded.
    """
    origin = re.match(r"[^:/]+://[^/]*", domain)[0]
    own = F.concat(F.lit(domain[len(origin):] + "/"), catalog_key)
    url = (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
           .when(F.startswith(href, F.lit("//")), F.concat(F.lit(origin.partition("//")[0]), href))
           .when(F.startswith(href, F.lit("/")), F.concat(F.lit(origin), _without_dots(href)))
           .when(href.rlike("^([#?]|$)"), F.concat(F.lit(origin), own, href))
           .otherwise(F.concat(F.lit(origin), _without_dots(F.concat(parent_dir(own), F.lit("/"), href)))))
    return F.when(F.startswith(url, F.lit(domain + "/")), F.substring(url, len(domain) + 2, 1 << 30))


def scan_links(documents: DataFrame, domain: str) -> DataFrame:
    """Distinct ``(catalog_key, rel, href, target)`` links to objects served under ``domain``.

    Links without a text ``href`` and to other hosts are left out; a missing ``rel`` is null.
    Bodies are read where they lie, and only links are shuffled.
    """
    link = F.try_parse_json("link")
    is_text = F.schema_of_variant(F.try_variant_get(link, "$.href", "variant")) == "STRING"
    links = documents.select("catalog_key", F.explode(_links(F.col("body"))).alias("link")).filter(is_text).select(
        "catalog_key", F.try_variant_get(link, "$.rel", "string").alias("rel"),
        F.try_variant_get(link, "$.href", "string").alias("href"))
    return links.withColumn("target", link_target(F.col("href"), F.col("catalog_key"), domain)).filter(
        F.col("target").isNotNull()).distinct()


def unreadable_catalogs(documents: DataFrame) -> DataFrame:
    """Documents whose links cannot be read, with the reason."""
    body = F.col("body")
    reason = F.when(body.isNull(), F.lit("no body")).when(
        F.get_json_object(body, "$").isNull(), F.lit("malformed JSON")).otherwise(F.lit("no links array"))
    return documents.filter(_links(body).isNull()).select("catalog_key", reason.alias("reason")).distinct()


def _links(body: Column) -> Column:
    """The elements of a document's ``links`` array as JSON text; null when there is none."""
    return F.from_json(body, "links array<string>")["links"]
