"""Catalog tree operators.

A dataset key expands into one directory prefix per template level ``p0 .. pn``.  The
collection is ``p0`` without its last segment; each ``pi`` (i < n) is a mid-level catalog
linking to ``p(i+1)``; ``pn`` is the leaf catalog listing the item.  Edges are distinct
rows ``(kind, prefix, parent, target)`` and every document is an aggregate of its edges,
so the whole tree is one shuffle on the catalog prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecat.functions.paths import base_name, item_key, parent_dir
from tilecat.functions.registry import Registry
from tilecat.functions.site import Site

STAC_VERSION = "0.6.0"


def product_yaml_filter(inventory: DataFrame, registry: Registry) -> DataFrame:
    """Keys ending in ``.yaml`` that start with some product prefix as plain text."""
    key = F.col("key")
    return inventory.filter(F.endswith(key, F.lit(".yaml")) & registry.starts_with_any(key)).select(
        "bucket", "key", "last_modified")


def dataset_key_test(key: Column, registry: Registry) -> Column:
    """A dataset document key: ends in ``.yaml`` and lies below (not at) a product prefix."""
    return F.endswith(key, F.lit(".yaml")) & registry.dataset_ordinal(key).isNotNull()


def dataset_key_filter(keys: DataFrame, registry: Registry) -> DataFrame:
    """Distinct (bucket, key) rows that are dataset documents, with the matching product ordinal."""
    key = F.col("key")
    return (
        keys.select("bucket", "key")
        .filter(F.endswith(key, F.lit(".yaml")))
        .withColumn("product_ordinal", registry.dataset_ordinal(key))
        .filter(F.col("product_ordinal").isNotNull())
        .dropDuplicates(["bucket", "key"])
    )


def product_match(keys: DataFrame, registry: Registry) -> DataFrame:
    """Registry product of each key under the item rule and the catalog rule."""
    key = F.col("key")
    return keys.select("bucket", "key").withColumn("item_ordinal", registry.item_ordinal(key)).withColumn(
        "catalog_ordinal", registry.catalog_ordinal(key)
    ).select(
        "bucket", "key",
        "item_ordinal", registry.name_of(F.col("item_ordinal")).alias("item_product"),
        "catalog_ordinal", registry.name_of(F.col("catalog_ordinal")).alias("catalog_product"),
    )


def catalog_prefixes(keys: DataFrame, registry: Registry, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prefix of every template level of each key's product (catalog rule); misses get an error.

    Columns named in ``keep`` are carried through.
    """
    key = F.col("key")
    raw = keys.select("bucket", "key", *keep).withColumn("product_ordinal", registry.catalog_ordinal(key)).withColumn(
        "_p", registry.prefixes(key, F.col("product_ordinal")))
    bad = F.col("_p").isNull() | (F.size("_p") == 0) | F.exists("_p", lambda x: x.isNull())
    return raw.select(
        "bucket", "key", "product_ordinal",
        F.when(~bad, F.col("_p")).alias("prefixes"),
        *keep,
        F.when(F.col("product_ordinal").isNull(), F.lit("no product matches the key"))
        .when(bad, F.lit("catalog template does not match the key"))
        .alias("error"),
    )


def _edge(kind: str, prefix: Column, parent: Column, target: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), prefix.alias("prefix"), parent.cast("string").alias("parent"),
                    target.alias("target"))


def key_edges(prefixes: DataFrame) -> DataFrame:
    """Tree links of every key with non-null prefixes, collection down to item, keeping the key."""
    p = F.col("prefixes")
    n = F.size(p)
    p0 = F.element_at(p, 1)
    coll = parent_dir(p0)

    def cat(c: Column) -> Column:
        return F.concat(c, F.lit("/catalog.json"))

    def parent_of(i: Column) -> Column:
        return F.when(i == 0, cat(coll)).otherwise(cat(F.element_at(p, i)))

    mids = F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(0), n - 2),
                    lambda i: _edge("catalog", F.element_at(p, i + 1), parent_of(i), cat(F.element_at(p, i + 2)))),
    ).otherwise(F.array().cast("array<struct<kind:string,prefix:string,parent:string,target:string>>"))
    edges = F.concat(
        F.array(_edge("collection", coll, F.lit(None), cat(p0))),
        mids,
        F.array(_edge("leaf", F.element_at(p, -1), parent_of(n - 1), item_key(F.col("key")))),
    )
    return prefixes.filter(p.isNotNull()).select("bucket", "key", F.inline(edges))


def catalog_edges(prefixes: DataFrame) -> DataFrame:
    """Distinct tree links ``(kind, prefix, parent, target)`` of all keys."""
    return key_edges(prefixes).select("kind", "prefix", "parent", "target").distinct()


def catalog_groups(edges: DataFrame) -> DataFrame:
    """Every catalog of the tree with its distinct links and parents: the tree's one shuffle."""
    return edges.groupBy("kind", "prefix").agg(
        F.sort_array(F.collect_set("parent")).alias("parents"), F.sort_array(F.collect_set("target")).alias("links"))


def catalog_links(edges: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Distinct links of every mid-level and leaf catalog; parent is the smallest when several."""
    g = groups if groups is not None else catalog_groups(edges.filter(F.col("kind").isin("catalog", "leaf")))
    return g.filter(F.col("kind").isin("catalog", "leaf")).select(
        "kind", "prefix", F.element_at("parents", 1).alias("parent"), "links",
        F.size("links").cast("bigint").alias("n_links"))


def collection_children(edges: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Distinct top-level catalogs under each collection."""
    g = groups if groups is not None else catalog_groups(edges.filter(F.col("kind") == "collection"))
    return g.filter(F.col("kind") == "collection").select(
        "prefix", F.col("links").alias("children"), F.size("links").cast("bigint").alias("n_children"))


def catalog_parent_conflicts(edges: DataFrame) -> DataFrame:
    """Catalogs that would get two or more distinct parents."""
    return (
        edges.filter(F.col("kind").isin("catalog", "leaf"))
        .groupBy("kind", "prefix")
        .agg(F.sort_array(F.collect_set("parent")).alias("parents"))
        .withColumn("n_parents", F.size("parents").cast("bigint"))
        .filter(F.col("n_parents") >= 2)
    )


def _links_json(hrefs: Column, rels: Column) -> Column:
    return F.transform(hrefs, lambda h, i: F.struct(h.alias("href"), F.element_at(rels, i + 1).alias("rel")))


def catalog_documents(links: DataFrame, products: DataFrame, registry: Registry, site: Site) -> DataFrame:
    """STAC catalog documents of mid-level and leaf catalogs.

    The description comes from matching the catalog's own prefix with the catalog rule,
    which can pick a different product than the keys below it.
    """
    desc = F.broadcast(products.select(F.col("ordinal").alias("_ord"), F.col("description")))
    docs = links.withColumn("_ord", registry.catalog_ordinal(F.col("prefix"))).join(desc, "_ord", "left")
    catalog_key = F.concat(F.col("prefix"), F.lit("/catalog.json"))
    self_href = site.href(catalog_key)
    parent_href = site.href(F.col("parent"))
    rel = F.when(F.col("kind") == "catalog", F.lit("child")).otherwise(F.lit("item"))
    docs = docs.select(
        catalog_key.alias("catalog_key"),
        "kind",
        F.col("prefix").alias("id"),
        F.lit(STAC_VERSION).alias("stac_version"),
        "description",
        parent_href.alias("parent_href"),
        F.concat(F.array(self_href, parent_href, F.lit(site.root_catalog)),
                 F.transform("links", lambda t: site.href(t))).alias("link_hrefs"),
        F.concat(F.array(F.lit("self"), F.lit("parent"), F.lit("root")),
                 F.transform("links", lambda t: rel)).alias("link_rels"),
    )
    body = F.to_json(
        F.struct(
            F.col("stac_version"), F.col("id"), F.col("description"),
            _links_json(F.col("link_hrefs"), F.col("link_rels")).alias("links"),
        ),
        {"ignoreNullFields": "false"},
    )
    return docs.withColumn("body", body)


def _non_empty_array(c: Column) -> Column:
    return F.when(c.isNotNull() & (F.size(c) > 0), c)


def collection_documents(children: DataFrame, products: DataFrame, registry: Registry, site: Site) -> DataFrame:
    """STAC collection documents with product metadata, licence, extent fallback and parent."""
    meta = F.broadcast(products.select(
        F.col("ordinal").alias("_ord"), F.col("name").alias("_name"), F.col("description"),
        F.col("product_suite").alias("_suite"), F.col("extent").alias("_extent"),
        F.col("keywords").alias("_keywords"), F.col("version").alias("_version"),
        F.col("providers").alias("_providers"),
    ))
    c = F.col("prefix")
    docs = children.withColumn("_ord", registry.catalog_ordinal(c)).join(meta, "_ord", "left")
    catalog_key = F.concat(c, F.lit("/catalog.json"))
    first_segment = F.substring_index(c, "/", 1)
    one_segment = ~F.contains(c, F.lit("/"))
    no_suite = F.col("_suite").isNull() | (F.col("_suite") == "")
    parent_href = F.when(no_suite | one_segment, F.lit(site.root_catalog)).otherwise(
        site.href(F.concat(first_segment, F.lit("/catalog.json"))))
    spatial = F.coalesce(F.col("_extent.spatial"), site.spatial_lit())
    temporal = F.coalesce(F.col("_extent.temporal"), site.temporal_lit())
    self_href = site.href(catalog_key)
    docs = docs.select(
        catalog_key.alias("catalog_key"),
        F.col("_name").alias("id"),
        F.col("description"),
        F.lit(site.license_short_name).cast("string").alias("license"),
        _non_empty_array(F.col("_keywords")).alias("keywords"),
        F.when(F.col("_version") != "", F.col("_version")).alias("version"),
        _non_empty_array(F.col("_providers")).alias("_providers"),
        spatial.alias("spatial"),
        temporal.alias("temporal"),
        parent_href.alias("parent_href"),
        F.concat(F.array(self_href, parent_href, F.lit(site.root_catalog)),
                 F.transform("children", lambda t: site.href(t))).alias("link_hrefs"),
        F.concat(F.array(F.lit("self"), F.lit("parent"), F.lit("root")),
                 F.transform("children", lambda t: F.lit("child"))).alias("link_rels"),
    )
    body = F.to_json(F.struct(
        F.lit(STAC_VERSION).alias("stac_version"), "id", "description", "keywords", "version", "license",
        F.col("_providers").alias("providers"),
        F.struct("spatial", "temporal").alias("extent"),
        _links_json(F.col("link_hrefs"), F.col("link_rels")).alias("links"),
    ))
    return docs.select(
        "catalog_key", "id", "description", "license", "keywords", "version",
        F.when(F.col("_providers").isNotNull(), F.to_json("_providers")).alias("providers_json"),
        "spatial", "temporal", "parent_href", "link_hrefs", "link_rels", body.alias("body"),
    )


def tree_documents(collections: DataFrame, catalogs: DataFrame) -> DataFrame:
    """All documents of a tree in one table: collections, mid-level catalogs and leaves."""
    cols = ["catalog_key", "kind", "id", "parent_href", "link_hrefs", "link_rels", "body"]
    return collections.withColumn("kind", F.lit("collection")).select(*cols).unionByName(catalogs.select(*cols))


def is_catalog_object(key: Column) -> Column:
    return base_name(key) == "catalog.json"
