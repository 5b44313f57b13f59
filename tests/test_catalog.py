"""Catalog tree: template matching, edges, documents, incremental updates and writing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from hypothesis import strategies as st

from tests.helpers import SITE, UTC, inventory_df, registry
from tilecat.operators import catalog as ops
from tilecat.operators.batches import request_batches
from tilecat.plans import catalog as plans
from tilecat.plans.catalog import encode_bodies, write_tree
from tilecat.sources.inventory import listing_to_keys, scan_inventory, scan_key_lists


def _tree(spark, products, keys):
    pdf, reg = registry(spark, products)
    inv = scan_inventory(inventory_df(spark, keys))
    edges = ops.catalog_edges(ops.catalog_prefixes(ops.product_yaml_filter(inv, reg), reg))
    cat = ops.catalog_documents(ops.catalog_links(edges), pdf, reg, SITE)
    col = ops.collection_documents(ops.collection_children(edges), pdf, reg, SITE)
    return ops.tree_documents(col, cat)


def test_three_keys_give_five_documents(spark):
    keys = [
        "test-prefix/dir/x_-5/y_-23/2010/02/13/LS5_TM_FC_3577_-5_-23_20100213012240.yaml",
        "test-prefix/dir/x_-5/y_-23/2011/03/01/LS5_TM_FC_3577_-5_-23_20110301000000.yaml",
        "test-prefix/dir/x_4/y_2/2012/01/01/LS5_TM_FC_3577_4_2_20120101000000.yaml",
    ]
    docs = {r.catalog_key: r for r in _tree(spark, [(0, "fc", "test-prefix/dir", ["x_{x}", "x_{x}/y_{y}"])],
                                              keys).collect()}
    assert len(docs) == 5
    coll = docs["test-prefix/dir/catalog.json"]
    assert coll.kind == "collection" and len(coll.link_hrefs) == 5 and coll.link_rels.count("child") == 2
    assert sorted(r.kind for r in docs.values()) == ["catalog", "catalog", "collection", "leaf", "leaf"]
    leaf = docs["test-prefix/dir/x_-5/y_-23/catalog.json"]
    assert leaf.link_rels == ["self", "parent", "root", "item", "item"]
    assert leaf.parent_href == "https://data.example.test/test-prefix/dir/x_-5/catalog.json"
    body = json.loads(leaf.body)
    assert body["stac_version"] == "0.6.0" and body["id"] == "test-prefix/dir/x_-5/y_-23"
    assert body["links"][3]["href"].endswith("LS5_TM_FC_3577_-5_-23_20100213012240_STAC.json")


def test_template_families(spark):
    products = [
        (0, "p", "<p>", ["x_{x}", "x_{x}/y_{y}"]),
        (1, "c", "coastal", ["lon_{lon}", "lon_{lon}/lat_{lat}"]),
        (2, "m", "mangrove_cover", ["mangrove_cover/{x}_{y}"]),
        (3, "n", "L2/nrt/ARD", ["L2/nrt/ARD", "L2/nrt/ARD/{year:4}-{month:2}-{day:2}"]),
    ]
    _, reg = registry(spark, products)
    keys = spark.createDataFrame([
        ("b", "<p>/x_-12/y_-12/2018/02/22/f.yaml"),
        ("b", "coastal/lon_114/lat_-22/f.yaml"),
        ("b", "mangrove_cover/-11_-20/f.yaml"),
        ("b", "L2/nrt/ARD/2024-10-14/S2A_ARD/ARD-METADATA.yaml"),
        ("b", "<p>/X_3/Y_4/f.yaml"),
        ("b", "<p>/p.odc-product.yaml"),
    ], "bucket string, key string")
    got = {r.key: (r.prefixes, r.error) for r in ops.catalog_prefixes(keys, reg).collect()}
    assert got["<p>/x_-12/y_-12/2018/02/22/f.yaml"][0] == ["<p>/x_-12", "<p>/x_-12/y_-12"]
    assert got["coastal/lon_114/lat_-22/f.yaml"][0] == ["coastal/lon_114", "coastal/lon_114/lat_-22"]
    assert got["mangrove_cover/-11_-20/f.yaml"][0] == ["mangrove_cover/-11_-20"]
    assert got["L2/nrt/ARD/2024-10-14/S2A_ARD/ARD-METADATA.yaml"][0] == ["L2/nrt/ARD", "L2/nrt/ARD/2024-10-14"]
    assert got["<p>/X_3/Y_4/f.yaml"][0] == ["<p>/x_3", "<p>/x_3/y_4"]
    prefixes, error = got["<p>/p.odc-product.yaml"]
    assert prefixes is None and error is not None


def test_first_product_in_registry_order_wins(spark):
    _, reg = registry(spark, [(3, "short", "water/v3", ["x_{x}"]), (4, "long", "water/v3/filtered", ["x_{x}"])])
    keys = spark.createDataFrame([("b", "water/v3/filtered/x_1/f.yaml")], "bucket string, key string")
    row = ops.product_match(keys, reg).collect()[0]
    assert row.item_ordinal == 3 and row.catalog_ordinal == 3


def test_dataset_key_filter_excludes_definitions_and_upper_case(spark):
    _, reg = registry(spark, [(0, "p", "prod/v1", ["x_{x}"])])
    keys = spark.createDataFrame([("b", "prod/v1/x_1/a.yaml"), ("b", "prod/v1/def.yaml"), ("b", "prod/v1/x_1/A.YAML"),
                                  ("b", "prod/v1/x_1/a.yaml")], "bucket string, key string")
    assert [r.key for r in ops.dataset_key_filter(keys, reg).collect()] == ["prod/v1/x_1/a.yaml"]


def test_tree_laws_on_tables(spark, sf001):
    docs = plans.catalog_tree_full(spark, sf001).collect()
    selves = {d.link_hrefs[0] for d in docs}
    for d in docs:
        if d.kind in ("catalog", "leaf"):
            assert d.parent_href in selves
        for href, rel in zip(d.link_hrefs, d.link_rels):
            if rel == "child":
                assert href in selves
    assert plans.catalog_parent_conflicts(spark, sf001).count() == 0


def test_incremental_equals_full_rebuild(spark, sf001):
    cutoff = dt.datetime(2025, 1, 1, tzinfo=UTC)
    full = {(r.catalog_key, r.kind): r.body for r in plans.catalog_tree_full(spark, sf001).collect()}
    touched = plans.catalog_tree_incremental(spark, sf001, cutoff=cutoff).collect()
    assert touched
    for r in touched:
        assert full[(r.catalog_key, r.kind)] == r.body
    names = {(r.catalog_key, r.kind) for r in plans.touched_catalogs(spark, sf001, cutoff=cutoff).collect()}
    assert names == {(r.catalog_key, r.kind) for r in touched}


def test_incremental_with_nothing_new_is_empty(spark, sf001):
    assert plans.catalog_tree_incremental(spark, sf001, cutoff="2999-01-01T00:00:00").count() == 0


def test_write_tree_writes_bodies_at_keys(spark, sf001, tmp_root):
    docs = plans.catalog_tree_full(spark, sf001)
    out = os.path.join(tmp_root, "tree")
    result = write_tree(docs, out)
    rows = docs.collect()
    assert result == {"written": len(rows), "failed": 0}
    for r in rows[:20]:
        with open(os.path.join(out, r.catalog_key), encoding="utf-8") as fh:
            assert fh.read() == r.body


def test_dry_run_writes_nothing(spark, sf001, tmp_root):
    plans.catalog_tree_full(spark, sf001).count()
    assert os.listdir(tmp_root) == []


def test_request_batches_invariants(spark):
    rows = [("hot", f"k{i:04d}") for i in range(95)] + [("cold", f"c{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "bucket string, key string")
    out = request_batches(df, 10, shards=4).collect()
    assert sorted((r.bucket, r.key) for r in out) == sorted(rows)
    batches = {}
    for r in out:
        batches.setdefault(r.batch_no, []).append(r)
    assert sorted(batches) == list(range(len(batches)))
    for members in batches.values():
        assert 1 <= len(members) <= 10
        assert sorted(m.position for m in members) == list(range(len(members)))
        assert len({m.bucket for m in members}) == 1


def test_key_lists(spark):
    # Made-up backfill files for the test.
    rows = [("backfill/contents-1.txt", 1, "  a/b c.yaml \t\r"), ("backfill/contents-1.txt", 2, " \t "),
            ("backfill/contents-1.txt", 3, "# comment"), ("backfill/listing-1.txt", 1, "s3://tilearchive-public/x/y.yaml"),
            ("backfill/listing-1.txt", 2, "s3://other/x/y.yaml"), ("backfill/listing-1.txt", 3, "x/y.yaml"),
            ("backfill/listing-1.txt", 4, "s3://tilearchive-public/x/y_STAC.json ")]
    df = spark.createDataFrame(rows, "list_name string, line_no bigint, line string")
    assert [(r.line_no, r.key) for r in scan_key_lists(df).orderBy("line_no").collect()] == [
        (1, "a/b c.yaml"), (3, "# comment")]
    got = {r.line_no: (r.key, r.reject) for r in listing_to_keys(df).collect()}
    assert got == {1: ("x/y.yaml", None), 2: (None, "other_bucket"), 3: (None, "not_url"), 4: (None, "no_match")}


KEY_TEXT = st.text(alphabet=st.sampled_from(list("ab/_-.~ +%é*Z9")), min_size=1, max_size=30)


def test_event_body_spacing(spark):
    df = spark.createDataFrame([("b", "a b/é.yaml")], "bucket string, key string")
    assert encode_bodies(df).collect()[0].body == (
        '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "a+b/%C3%A9.yaml"}}}]}')


def test_root_paths_reach_root_or_stop(spark, sf001):
    rows = plans.catalog_root_paths(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.depth == len(r.path) - 1
        assert r.reaches_root == (r.path[-1] == "https://data.tilearchive.example/catalog.json")


def test_outdated_items_finds_items_older_than_yaml(spark, tmp_root):
    from tests.helpers import products_df
    from tilecat.sources.tables import SCHEMAS

    root = os.path.join(tmp_root, "tables")
    products_df(spark, [(0, "p", "prod/v1", ["x_{x}"])]).write.parquet(os.path.join(root, "products.parquet"))
    spark.createDataFrame([(SITE.domain, SITE.root_catalog, SITE.homepage, SITE.contact_name,
                            (SITE.license_name, SITE.license_short_name, SITE.copyright), ([1.0], [None]))],
                          SCHEMAS["site_config"]).write.parquet(os.path.join(root, "site_config.parquet"))
    t1, t2 = dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2021, 1, 1, tzinfo=UTC)
    inventory_df(spark, [("prod/v1/x_1/a.yaml", t2), ("prod/v1/x_1/a_STAC.json", t1),
                         ("prod/v1/x_1/b.yaml", t1), ("prod/v1/x_1/b_STAC.json", t2)]).write.parquet(
        os.path.join(root, "bucket_inventory.parquet"))
    rows = plans.outdated_items(spark, root).collect()
    assert [(r.key, r.item_key) for r in rows] == [("prod/v1/x_1/a.yaml", "prod/v1/x_1/a_STAC.json")]
    growth = {(r.month.year, r.objects) for r in plans.inventory_growth(spark, root).collect()}
    assert growth == {(2020, 2), (2021, 2)}


def test_collection_documents_parent_extent_and_optional_fields(spark):
    products = [
        (0, "suited", "veg/vc/v1", ["x_{x}"], {"product_suite": "veg", "extent": ([1.0, 2.0, 3.0, 4.0], None),
                                                 "keywords": [], "version": "", "providers": None}),
        (1, "plain", "soil", ["soil/{x}_{y}"], {"extent": None, "keywords": ["a"], "version": "2.0"}),
    ]
    pdf, reg = registry(spark, products)
    inv = scan_inventory(inventory_df(spark, ["veg/vc/v1/x_1/a.yaml", "soil/1_2/b.yaml"]))
    edges = ops.catalog_edges(ops.catalog_prefixes(ops.product_yaml_filter(inv, reg), reg))
    docs = {r.catalog_key: r for r in ops.collection_documents(ops.collection_children(edges), pdf, reg, SITE).collect()}
    veg, soil = docs["veg/vc/v1/catalog.json"], docs["soil/catalog.json"]
    assert veg.parent_href == "https://data.example.test/veg/catalog.json"
    assert soil.parent_href == SITE.root_catalog
    assert veg.spatial == [1.0, 2.0, 3.0, 4.0] and veg.temporal == [None, None]
    assert soil.spatial == list(SITE.default_spatial)
    body = json.loads(veg.body)
    assert "keywords" not in body and "version" not in body and "providers" not in body
    assert body["extent"]["temporal"] == [None, None] and body["license"] == "EX-1"
    assert json.loads(soil.body)["keywords"] == ["a"]


def test_inventory_diff_statuses(spark, sf001):
    rows = plans.catalog_inventory_diff(spark, sf001).collect()
    needed = {r.catalog_key for r in plans.catalog_tree_full(spark, sf001).collect()}
    assert {r.catalog_key for r in rows if r.status in ("present", "missing")} == needed
    assert all(r.kind is None for r in rows if r.status == "stale")


def test_inventory_manifest_of_gzip_csv(spark, tmp_root):
    import gzip

    from tilecat.sources.inventory import read_inventory_manifest

    # A made-up inventory delivery: one manifest and two gzip CSV files.
    data = os.path.join(tmp_root, "inv", "data")
    os.makedirs(data)
    rows = [['"tilearchive-public"', '"prod/v1/x_1/a%20b.yaml"', '"12"', '"2020-01-02T03:04:05.000Z"'],
            ['"tilearchive-public"', '"prod/v1/x_1/c.tif"', '""', '"2021-01-02T03:04:05.000Z"']]
    for i, row in enumerate(rows):
        with gzip.open(os.path.join(data, f"part-{i}.csv.gz"), "wt") as fh:
            fh.write(",".join(row) + "\n")
    manifest = os.path.join(tmp_root, "inv", "manifest.json")
    with open(manifest, "w") as fh:
        json.dump({"fileFormat": "CSV", "fileSchema": "Bucket, Key, Size, LastModifiedDate",
                   "files": [{"key": f"data/part-{i}.csv.gz"} for i in range(2)]}, fh)
    listing = read_inventory_manifest(spark, manifest, os.path.join(tmp_root, "inv"))
    got = sorted((r.key, r.size, r.last_modified) for r in scan_inventory(listing).collect())
    assert got == [("prod/v1/x_1/a b.yaml", 12, dt.datetime(2020, 1, 2, 3, 4, 5)),
                   ("prod/v1/x_1/c.tif", None, dt.datetime(2021, 1, 2, 3, 4, 5))]


def test_tree_from_explicit_keys_and_key_list(spark, sf001):
    keys = [r.key for r in plans.product_yaml_filter(spark, sf001).filter(
        "bucket = 'tilearchive-public'").limit(3).collect()]
    docs = plans.catalog_tree_full(spark, sf001, keys=keys + ["not/a/product.yaml"]).collect()
    leaves = [d for d in docs if d.kind == "leaf"]
    assert leaves and sum(rel == "item" for d in leaves for rel in d.link_rels) == len(set(keys))
    lists = [r.list_name for r in plans.key_list_scan(spark, sf001).select("list_name").distinct().collect()]
    assert plans.catalog_tree_full(spark, sf001, list_name=lists[0]).count() > 0


def test_cut_off_is_strict_and_zone_less_means_utc(spark):
    from tilecat.sources.inventory import filter_modified_since

    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = scan_inventory(inventory_df(spark, [("a.yaml", t), ("b.yaml", t + dt.timedelta(seconds=1))]))
    assert [r.key for r in filter_modified_since(rows, "2024-01-01T00:00:00").collect()] == ["b.yaml"]
    assert [r.key for r in filter_modified_since(rows, "2024-01-01T10:00:00+10:00").collect()] == ["b.yaml"]
    assert filter_modified_since(rows, None).count() == 2


def test_incremental_with_a_stored_edge_table(spark, sf001, tmp_root):
    store, columns = f"{tmp_root}/edges", ["catalog_key", "kind", "body"]

    def run(cutoff, **options):
        return sorted(map(tuple, plans.catalog_tree_incremental(spark, sf001, cutoff, **options).select(*columns).collect()))

    def files():
        return {os.path.join(folder, n) for folder, _, names in os.walk(store) for n in names if n.endswith(".parquet")}

    early, late = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2025, 6, 1, tzinfo=UTC)
    assert run(early, edge_store=store) == run(early)
    everything = sorted(map(tuple, plans.catalog_edges(spark, sf001).collect()))
    assert sorted(map(tuple, plans.stored_edges(spark, store).collect())) == everything
    before = files()
    assert run(late, edge_store=store) == run(late) and files() == before  # its links are known already


def test_incremental_reads_and_writes_touched_partitions_only(spark, sf001, tmp_root):
    store = f"{tmp_root}/edges"
    edges = plans.catalog_edges(spark, sf001)
    plans.add_edges(edges, store)
    touched = edges.select("kind", "prefix").orderBy("prefix", "kind").limit(2)
    some = plans.stored_edges(spark, store, touched)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(edge_bucket" in plan or "PartitionFilters: [edge_bucket" in plan
    wanted = edges.join(touched, ["kind", "prefix"], "left_semi").select(*edges.columns)
    assert wanted.exceptAll(some).count() == 0 and some.count() < edges.count()
    before = {d: len(os.listdir(f"{store}/{d}")) for d in os.listdir(store) if "=" in d}
    plans.add_edges(touched.selectExpr("kind", "prefix", "'p' AS parent", "'new' AS target"), store)
    grown = {d for d in before if len(os.listdir(f"{store}/{d}")) > before[d]}
    assert 1 <= len(grown) <= 2


def test_catalogs_that_cannot_be_written_are_an_error(spark, sf001, tmp_root):
    store = f"{tmp_root}/edges"
    cutoff = dt.datetime(2024, 1, 1, tzinfo=UTC)
    plans.catalog_tree_incremental(spark, sf001, "2999-01-01", edge_store=store)
    with open(f"{tmp_root}/out", "w"):  # a file where the output folder should be
        pass
    before = plans.stored_edges(spark, store).count()
    with pytest.raises(OSError, match="could not be written"):
        plans.catalog_tree_incremental(spark, sf001, cutoff, store, f"{tmp_root}/out", error_root=f"{tmp_root}/errors")
    assert spark.read.parquet(f"{tmp_root}/errors/write_errors").count() > 0
    assert plans.stored_edges(spark, store).count() == before
