"""Mended catalogs list the bucket's items, and a second run finds nothing to do."""

from __future__ import annotations

import json
import os
from urllib.parse import urljoin

import pytest

from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.plans.catalog import parent_key_expr
from tilecat.plans.repair import ITEM_SUFFIX, catalog_item_repair, mended
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.tables import SCHEMAS, read_table


def test_other_links_and_fields_stay():
    body = json.dumps({"id": "é", "links": [{"rel": "item", "href": "a"}, {"rel": "child", "href": "a"}, "odd", {"rel": "item", "href": "b"}], "x": 1})
    assert json.loads(mended(body, ["a"], ["c"])) == {
        "id": "é", "links": [{"rel": "child", "href": "a"}, "odd", {"rel": "item", "href": "b"}, {"href": "c", "rel": "item"}], "x": 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_matches_a_direct_comparison(spark, request, folder, tmp_root):
    root = request.getfixturevalue(folder)
    domain, registry = Site.load(spark, root).domain, Registry.load(spark, root)
    keys = inventory_scan(spark, root).where(f"bucket = '{DEFAULT_BUCKET}'")
    leaves = {r.key: r.leaf for r in keys.select("key", parent_key_expr(
        registry, keys["key"], registry.item_ordinal(keys["key"])).alias("leaf")).collect()}
    stored = [r for r in read_table(spark, root, "catalog_objects").collect() if r.bucket == DEFAULT_BUCKET]
    held, links = {*leaves, *(r.key for r in stored)}, set()
    for r in stored:
        try:
            found = json.loads(r.body)["links"]
        except (TypeError, ValueError, KeyError):
            continue
        for x in found if r.key.rsplit("/", 1)[-1] == "catalog.json" else []:
            url = urljoin(f"{domain}/{r.key}", x["href"]) if isinstance(x.get("href"), str) else ""
            if x.get("rel") == "item" and url.startswith(domain + "/"):
                links.add((r.key, url[len(domain) + 1:]))
    items = {k: leaf for k, leaf in leaves.items() if k.endswith(ITEM_SUFFIX)}
    want = {(leaf, k, "add") for k, leaf in items.items() if leaf and (leaf, k) not in links}
    want |= {(c, k, "remove") for c, k in links if k not in held or items.get(k) not in (None, c)}
    got = [tuple(r) for r in catalog_item_repair(spark, root, output_root=f"{tmp_root}/out", error_path=f"{tmp_root}/errors").collect()]
    assert len(got) == len(want) > 0 and set(got) == want
    assert spark.read.parquet(f"{tmp_root}/errors").count() == 0

    new = {}
    for key in {r[0] for r in want}:
        with open(f"{tmp_root}/out/{key}") as f:
            new[key] = f.read()
    rows = [(DEFAULT_BUCKET, k, b) for k, b in new.items()] + [tuple(r) for r in stored if r.key not in new]
    for table in os.listdir(root):
        if table != "catalog_objects.parquet":
            os.symlink(f"{root}/{table}", f"{tmp_root}/{table}")
    spark.createDataFrame(rows, SCHEMAS["catalog_objects"]).write.parquet(f"{tmp_root}/catalog_objects.parquet")
    assert catalog_item_repair(spark, tmp_root).count() == 0
