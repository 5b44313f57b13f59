"""Items: document decoding, footprints, reprojection, datetimes, events, stream and upsert."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import SITE, registry
from tilecat.functions.times import item_datetime
from tilecat.operators.percentiles import ceil_rank, nearest_rank
from tilecat.plans import items as plans
from tilecat.plans.items import items_of_documents
from tilecat.sources.dataset_docs import decode_document
from tilecat.sources.tables import SCHEMAS
from tilecat.streaming.item_table import item_table_upsert

# A made-up dataset document shaped like the archive's dataset YAML.
DOC = """
id: 11111111-2222-3333-4444-555555555555
product_type: fractional_cover
extent:
  center_dt: 2010-02-13T01:22:40.123456
  coord:
    ll: {lat: -21.31462525, lon: 127.14550158}
    lr: {lat: -21.3, lon: 128.1}
    ul: {lat: -20.88487932, lon: 127.16311303}
    ur: {lat: -20.8, lon: 128.2}
grid_spatial:
  projection:
    spatial_reference: EPSG:3577
    geo_ref_points:
      ll: {x: -500000.0, y: -2300000.0}
      lr: {x: -400000.0, y: -2300000.0}
      ul: {x: -500000.0, y: -2252066.023539048}
      ur: {x: -400000.0, y: -2252066.023539048}
image:
  bands:
    BS: {path: LS5_BS.tif}
    NPV: {path: LS5_NPV.tif}
    PV: {path: LS5_PV.tif}
    UE: {path: LS5_UE.tif}
"""


def test_decode_document_keeps_text_and_numbers():
    rec = decode_document(DOC)
    assert rec["error"] is None
    assert rec["center_dt"] == "2010-02-13T01:22:40.123456"
    assert rec["geo_ref_points"][0] == [-500000.0, -2300000.0]
    assert rec["coord"][3] == [128.2, -20.8]
    assert rec["valid_data"] is None
    assert rec["bands"] == {"BS": "LS5_BS.tif", "NPV": "LS5_NPV.tif", "PV": "LS5_PV.tif", "UE": "LS5_UE.tif"}


def test_decode_document_errors():
    assert decode_document("id: [unclosed")["error"].startswith("malformed")
    assert decode_document("- a list")["error"]
    assert "image" in decode_document(DOC.replace("image:", "picture:"))["error"]


def _utm_forward(lon, lat, zone):
    """Independent forward transverse Mercator (Krueger alpha series), for the round trip only."""
    a, f = 6378137.0, 1 / 298.257223563
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    al = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180, 13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
          61 * n ** 3 / 240 - 103 * n ** 4 / 140, 49561 * n ** 4 / 161280]
    phi, lam = np.radians(lat), np.radians(lon - (zone * 6 - 183))
    c = 2 * np.sqrt(n) / (1 + n)
    t = np.sinh(np.arctanh(np.sin(phi)) - c * np.arctanh(c * np.sin(phi)))
    xi, eta = np.arctan2(t, np.cos(lam)), np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    e = 500000 + 0.9996 * big_a * (eta + sum(al[j] * np.cos(2 * (j + 1) * xi) * np.sinh(2 * (j + 1) * eta) for j in range(4)))
    nn = 10000000 + 0.9996 * big_a * (xi + sum(al[j] * np.sin(2 * (j + 1) * xi) * np.cosh(2 * (j + 1) * eta) for j in range(4)))
    return float(e), float(nn)


def test_item_datetime_forms(spark):
    cases = {
        "2010-02-13T01:22:40": "2010-02-13T01:22:40+00:00",
        "2010-02-13 01:22:40.999": "2010-02-13T01:22:40+00:00",
        "2010-02-13T01:22:40Z": "2010-02-13T01:22:40+00:00",
        "2010-02-13T11:22:40+10:00": "2010-02-13T11:22:40+10:00",
        "2010-02-13T01:22:40-03:00": "2010-02-13T01:22:40-03:00",
        "13/02/2010": None,
        "2010-13-45T01:22:40": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    text, utc, err = item_datetime(F.col("t"))
    got = {r.t: (r.d, r.u, r.e) for r in df.select("t", text.alias("d"), utc.alias("u"), err.alias("e")).collect()}
    for k, want in cases.items():
        assert got[k][0] == want
        assert (got[k][2] is None) == (want is not None)
    assert got["2010-02-13T11:22:40+10:00"][1] == dt.datetime(2010, 2, 13, 1, 22, 40)


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["dataset_docs"])


def test_item_known_case(spark):
    pdf, reg = registry(spark, [(0, "fc", "test-prefix/dir", ["x_{x}", "x_{x}/y_{y}"])])
    key = "test-prefix/dir/x_-5/y_-23/2010/02/13/LS5_TM_FC_3577_-5_-23_20100213012240.yaml"
    row = items_of_documents(_docs(spark, [("b", key, DOC)]), reg, SITE).collect()[0]
    assert row.status == "converted", row.error
    assert row.item_key == key.replace(".yaml", "_STAC.json")
    assert row.datetime == "2010-02-13T01:22:40+00:00"
    assert row.parent_href == "https://data.example.test/test-prefix/dir/x_-5/y_-23/catalog.json"
    ring = row.coordinates[0]
    assert len(ring) == 5 and ring[0] == ring[-1]
    body = json.loads(row.body)
    assert body["type"] == "Feature" and sorted(body["assets"]) == ["BS", "NPV", "PV", "UE"]
    assert body["geometry"]["type"] == "Polygon"
    assert [link["rel"] for link in body["links"]] == ["self", "parent"]
    assert body["properties"]["provider"] == "Example Operations"


def test_item_errors_are_rows(spark):
    _, reg = registry(spark, [(0, "fc", "test-prefix/dir", ["x_{x}", "x_{x}/y_{y}"])])
    rows = [("b", "test-prefix/dir/x_1/y_2/a.yaml", DOC.replace("EPSG:3577", "EPSG:2193")),
            ("b", "test-prefix/dir/x_1/y_2/b.yaml", "id: [broken"),
            ("b", "test-prefix/dir/x_1/y_2/c.yaml", DOC.replace("2010-02-13T01:22:40.123456", "yesterday")),
            ("b", "test-prefix/dir/nowhere/d.yaml", DOC)]
    got = {r.key.rsplit("/", 1)[1]: r for r in items_of_documents(_docs(spark, rows), reg, SITE).collect()}
    assert {k: r.status for k, r in got.items()} == {k: "error" for k in ("a.yaml", "b.yaml", "c.yaml", "d.yaml")}
    assert all(r.error and r.body is None for r in got.values())


def _messages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["object_events"])


def _msg(mid, key, count=1, minute=0, bucket="tilearchive-public"):
    t = dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
    body = json.dumps({"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}]})
    return (mid, t, t + dt.timedelta(seconds=1), count, body)


def _stream_inputs(spark, tmp_root):
    """Made-up registry, site, documents and queue messages written as tables and queue files."""
    root = os.path.join(tmp_root, "tables")
    pdf, _ = registry(spark, [(0, "fc", "test-prefix/dir", ["x_{x}", "x_{x}/y_{y}"])])
    pdf.write.parquet(os.path.join(root, "products.parquet"))
    spark.createDataFrame([(SITE.domain, SITE.root_catalog, SITE.homepage, SITE.contact_name,
                            (SITE.license_name, SITE.license_short_name, SITE.copyright), ([1.0, 2.0], [None, None]))],
                          SCHEMAS["site_config"]).write.parquet(os.path.join(root, "site_config.parquet"))
    keys = [f"test-prefix/dir/x_{i}/y_-{i}/d{i}.yaml" for i in range(6)]
    docs = [("tilearchive-public", k, DOC) for k in keys[:5]] + [("tilearchive-public", keys[0], DOC)]
    _docs(spark, docs).write.parquet(os.path.join(root, "dataset_docs.parquet"))
    msgs = [_msg(f"m{i}", keys[i % 6], minute=i) for i in range(12)]
    msgs += [_msg("m1", keys[1], count=2, minute=30), ("bad", msgs[0][1], msgs[0][2], 5, "{not json"),
             _msg("tif", "test-prefix/dir/x_1/y_-1/d1_B1.tif", minute=40)]
    return root, msgs


def _write_queue(spark, queue, msgs, start):
    for i in range(0, len(msgs), 3):
        part = _messages(spark, msgs[i:i + 3])
        part.coalesce(1).write.mode("overwrite").json(os.path.join(queue, f"f{start + i:05d}"))


def test_item_table_upsert_is_order_and_repeat_free(spark, sf001):
    one = item_table_upsert(spark, sf001, batches=1)
    three = item_table_upsert(spark, sf001, batches=3)
    cols = one.columns
    assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, three.select(*cols).collect()))
    events = plans.stac_items_from_events(spark, sf001).filter("status = 'converted'")
    assert one.count() == events.count()


def test_nearest_rank_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.normal(size=500)] + [("small", float(v)) for v in (3.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.p50, r.p95) for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("hot", "small"):
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == (vals[ceil_rank(0.5, len(vals)) - 1], vals[ceil_rank(0.95, len(vals)) - 1])


def test_latency_and_dead_letters_on_tables(spark, sf001):
    stats = plans.event_latency_stats(spark, sf001).collect()
    assert all(r.p50 <= r.p95 <= r.max_lag for r in stats)
    dead = plans.stac_dead_letters(spark, sf001).collect()
    assert all(r.dead == (r.attempts >= 5) for r in dead)
    assert not math.isnan(sum(r.messages for r in stats))


def test_footprint_prefers_valid_data_and_closes_corners(spark):
    from tilecat.operators.items import footprint

    g = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
    vd = [[[0.0, 0.0], [0.5, 0.0], [0.5, 0.5], [0.0, 0.0]]]
    df = spark.createDataFrame([("b", "a", g, vd), ("b", "c", g, []), ("b", "d", g, None)],
                               "bucket string, key string, geo_ref_points array<array<double>>, "
                               "valid_data array<array<array<double>>>")
    got = {r.key: (r.source, r.rings) for r in footprint(df).collect()}
    assert got["a"] == ("valid_data", vd)
    corners = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]
    assert got["c"] == ("corners", corners) and got["d"] == ("corners", corners)


def test_footprint_bounds_and_gap(spark):
    from tilecat.plans.items import footprint_bounds

    rings = [[[1.0, -3.0], [2.0, -1.0], [1.5, -4.0]], [[0.5, -2.0]]]
    df = spark.createDataFrame([(rings,)], "c array<array<array<double>>>")
    assert df.select(footprint_bounds(F.col("c")).alias("b")).collect()[0].b == [0.5, -4.0, 2.0, -1.0]


def test_footprint_extent_check_on_tables(spark, sf001):
    rows = plans.footprint_extent_check(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.flagged == (r.max_gap_deg > 0.01)
        assert r.footprint_bounds[0] <= r.footprint_bounds[2] and r.footprint_bounds[1] <= r.footprint_bounds[3]


def test_unquoted_scalars_keep_their_text():
    doc = DOC.replace("id: 11111111-2222-3333-4444-555555555555", "id: 000123").replace(
        "product_type: fractional_cover", "product_type: 0o17")
    rec = decode_document(doc)
    assert rec["error"] is None and rec["id"] == "000123" and rec["product_type"] == "0o17"
    assert rec["geo_ref_points"][0] == [-500000.0, -2300000.0]


def test_item_table_is_the_same_after_any_splits(spark, sf001, tmp_root):
    from tilecat.sources.tables import read_table
    from tilecat.streaming.item_table import merge_events

    table = f"{tmp_root}/items_table"
    rows = sorted(map(str, item_table_upsert(spark, sf001, table, batches=2).collect()))
    assert sorted(map(str, item_table_upsert(spark, sf001, table, batches=3).collect())) == rows
    records = [r for r in plans.event_decode(spark, sf001).collect() if r.reason is None]
    for r in item_table_upsert(spark, sf001).collect():
        mine = [x.received_at for x in records if (x.bucket, x.key) == (r.bucket, r.key)]
        assert (r.first_seen, r.last_seen, r.deliveries) == (min(mine), max(mine), len(mine))

    def files():
        return {os.path.join(d, n) for d, _, names in os.walk(table) for n in names if n.endswith(".parquet")}

    before = files()
    one = next(r.message_id for r in records if r.key.endswith(".yaml"))
    merge_events(spark, table, read_table(spark, sf001, "object_events").filter(F.col("message_id") == one), sf001)
    assert 0 < len(before - files()) <= 4 and len(before & files()) > 10


def test_item_table_upsert_twice_changes_nothing(spark, sf001, tmp_root):
    table = os.path.join(tmp_root, "upserted")
    first = item_table_upsert(spark, sf001, table_root=table, batches=2)
    rows = sorted(map(str, first.collect()))
    assert rows and sorted(map(str, item_table_upsert(spark, sf001, table_root=table, batches=2).collect())) == rows
