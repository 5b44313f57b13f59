"""Audits and root catalogs against plain Python over the jobs' inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
from urllib.parse import urljoin

import pytest

from tests.helpers import SITE
from tilecat.functions.registry import Registry
from tilecat.functions.site import Site
from tilecat.plans import audits, catalog, items, root_catalogs
from tilecat.sources.inventory import DEFAULT_BUCKET, inventory_scan
from tilecat.sources.tables import read_table


def converted(spark, root):
    return [r for r in items.stac_items_from_corpus(spark, root).collect() if r.status == "converted"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_band_files(spark, request, folder):
    root = request.getfixturevalue(folder)
    domain = Site.load(spark, root).domain
    named = {}
    for r in converted(spark, root):
        if r.bucket == DEFAULT_BUCKET:
            for href in r.assets.values():
                if href is not None and urljoin(r.self_href, href).startswith(domain + "/"):
                    named.setdefault(urljoin(r.self_href, href)[len(domain) + 1:], set()).add(r.key)
    held = {r.key: r.size for r in inventory_scan(spark, root).collect() if r.bucket == DEFAULT_BUCKET}
    want = {(k, "missing", len(v), None) for k, v in named.items() if k not in held}
    want |= {(k, "unused", 0, size) for k, size in held.items() if k not in named and k.endswith((".TIF", ".tif", ".tiff"))}
    got = [tuple(r) for r in audits.band_file_audit(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want and (want or folder != "odd")


def test_product_extents(spark, sf001, tmp_root):
    site = Site.load(spark, sf001)
    products = {r.ordinal: r for r in read_table(spark, sf001, "products").collect()}
    ordered = sorted(products.values(), key=lambda p: p.ordinal)
    times = {(r.bucket, r.key): r.datetime_utc for r in items.item_datetime(spark, sf001).collect()}

    def when(text):
        return None if text is None else dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)

    want = {}
    for r in converted(spark, sf001):
        p = next(p for p in ordered if p.prefix in r.key)
        box = p.extent.spatial if p.extent and p.extent.spatial is not None else site.default_spatial
        start, end = map(when, p.extent.temporal if p.extent and p.extent.temporal is not None else site.default_temporal)
        lons, lats = zip(*[v for ring in r.coordinates for v in ring])
        at = times[r.bucket, r.key]
        row = want.setdefault(p.ordinal, [p.name, 0, 999, 999, -999, -999, at, at, 0, 0])
        row[1] += 1
        row[2:6] = min(row[2], *lons), min(row[3], *lats), max(row[4], *lons), max(row[5], *lats)
        row[6:8] = min(row[6], at), max(row[7], at)
        row[8] += min(lons) < box[0] - 1e-7 or min(lats) < box[1] - 1e-7 or max(lons) > box[2] + 1e-7 or max(lats) > box[3] + 1e-7
        row[9] += bool(start and at < start or end and at > end)
    got = {r[0]: list(r)[1:] for r in audits.product_extent_audit(spark, sf001, f"{tmp_root}/outside").collect()}
    assert got == want
    outside = spark.read.parquet(f"{tmp_root}/outside")
    assert outside.where("outside_space").count() == sum(r[8] for r in want.values())
    assert outside.where("outside_time").count() == sum(r[9] for r in want.values())


def test_suites_and_root_link_to_all_collections(spark):
    top, base = SITE.root_catalog, SITE.domain
    rows = [("a/x/catalog.json", f"{base}/a/catalog.json"), ("a/b/catalog.json", f"{base}/a/catalog.json"), ("c/catalog.json", top),
            ("c/d/catalog.json", f"{base}/c/catalog.json")]
    docs, taken = root_catalogs.suites_and_root(spark.createDataFrame(rows, "catalog_key string, parent_href string"), SITE)
    got = {r.catalog_key: r for r in docs.collect()}
    assert set(got) == {"a/catalog.json", "catalog.json"} and [r.catalog_key for r in taken.collect()] == ["c/catalog.json"]
    suite, root = got["a/catalog.json"], got["catalog.json"]
    assert (suite.kind, suite.parent_href, root.kind, root.parent_href) == ("suite", top, "root", None)
    assert suite.link_hrefs == [f"{base}/a/catalog.json", top, top, f"{base}/a/b/catalog.json", f"{base}/a/x/catalog.json"]
    assert suite.link_rels == ["self", "parent", "root", "child", "child"]
    assert root.link_hrefs == [top, top, f"{base}/a/catalog.json", f"{base}/c/catalog.json"]
    assert [x["rel"] for x in json.loads(root.body)["links"]] == root.link_rels == ["self", "root", "child", "child"]
    none, _ = root_catalogs.suites_and_root(spark.createDataFrame([], "catalog_key string, parent_href string"), SITE)
    assert [(r.kind, r.link_rels) for r in none.collect()] == [("root", ["self", "root"])]


def test_written_catalogs_reach_every_collection(spark, sf001, tmp_root):
    docs = root_catalogs.root_suite_catalogs(spark, sf001, tmp_root).collect()
    reached, waiting = set(), ["catalog.json"]
    domain = Site.load(spark, sf001).domain
    while waiting:
        key = waiting.pop()
        reached.add(key)
        if os.path.exists(f"{tmp_root}/{key}"):
            with open(f"{tmp_root}/{key}") as f:
                waiting += [x["href"][len(domain) + 1:] for x in json.load(f)["links"] if x["rel"] == "child"]
    assert {r.catalog_key for r in catalog.collection_documents(spark, sf001).collect()} | {r.catalog_key for r in docs} == reached


def test_a_filter_on_items_parses_no_document_again(spark, sf001):
    plan = items.converted_items(spark, sf001, Registry.load(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan and plan.count("ArrowEvalPython") == 1
