"""Monitoring: capabilities layers, freshness, invocation durations and cost."""

from __future__ import annotations

import base64
import datetime as dt

from pyspark.sql import functions as F

from tilecat.plans.monitoring import durations, freshness, nrt_children
from tilecat.sources.capabilities import parse_layers, scan_layers
from tilecat.sources.tables import SCHEMAS

# A made-up capabilities document: two groups titled Near Real-Time, a layer without Dimension.
XML = """<?xml version="1.0"?><WMS_Capabilities xmlns="http://www.opengis.net/wms"><Capability><Layer><Title>Root</Title>
<Layer><Title>Near Real-Time</Title>
  <Layer><Name>a</Name><Title>A</Title><Dimension name="time">2024-01-01, 2024-01-03,
  2024-01-02 </Dimension><Dimension name="elevation">0,1</Dimension></Layer>
  <Layer><Name>b</Name><Title>B</Title></Layer>
</Layer>
<Layer><Title>Near Real-Time</Title><Layer><Name>c</Name><Title>C</Title></Layer></Layer>
</Layer></Capability></WMS_Capabilities>"""


def test_parse_layers_in_document_order():
    rec = parse_layers(XML)
    assert rec["error"] is None
    names = [(l["depth"], l["title"], l["parent_index"]) for l in rec["layers"]]
    assert names == [(1, "Near Real-Time", None), (2, "A", 0), (2, "B", 0), (1, "Near Real-Time", None), (2, "C", 3)]
    assert rec["layers"][1]["dim_name"] == "time" and rec["layers"][2]["dim_text"] is None
    assert parse_layers("<WMS_Capabilities><Capab")["error"].startswith("malformed")


def test_nrt_freshness(spark):
    t = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    caps = spark.createDataFrame([(1, "ows", "u", t, 200, XML), (2, "ows", "u", t, 503, "<html/>")],
                                 SCHEMAS["capabilities"])
    layers, rejects = scan_layers(caps)
    assert [r.fetch_id for r in rejects.collect()] == [2]
    kids = nrt_children(layers).orderBy("layer_index").collect()
    assert [k.name for k in kids] == ["a", "b"]
    rep = {r.name: r for r in freshness(layers).collect()}
    assert rep["a"].latest == "2024-01-02"
    assert rep["a"].age_seconds == 8 * 86400.0
    assert rep["b"].latest_at is None and rep["b"].age_seconds is None
    later = {r.name: r.age_seconds for r in freshness(layers, as_of="2024-01-12T00:00:00").collect()}
    assert later["a"] == 10 * 86400.0


def _log(text):
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_durations(spark):
    good = ("START RequestId: x\n[INFO] Duration: 5 things\nEND RequestId: x\n"
            "REPORT RequestId: x\tDuration: 625.67 ms\tBilled Duration: 700 ms\tMemory Size: 128 MB\t\n")
    billed_first = "REPORT RequestId: y\tBilled Duration: 100 ms\tDuration: 12.5 ms\t\n"
    rows = [("a", "f", 128, dt.datetime(2020, 1, 1), _log(good)), ("b", "f", 128, dt.datetime(2020, 1, 1), _log("START\n")),
            ("c", "f", 256, dt.datetime(2020, 1, 1), None), ("d", "f", 256, dt.datetime(2020, 1, 1), _log(billed_first))]
    df = spark.createDataFrame(rows, SCHEMAS["invocation_logs"])
    got = {r.invocation_id: (r.duration_ms, r.billed_ms) for r in durations(df).collect()}
    assert got == {"a": (625.67, 700.0), "b": (None, None), "c": (None, None), "d": (12.5, 100.0)}


def test_cost_rounds_units_after_averaging(spark):
    from tilecat.plans.monitoring import PRICE_PER_UNIT

    df = spark.createDataFrame([(128, 625.67)], "memory_mb int, mean_ms double")
    r = df.select(F.ceil(F.col("mean_ms") / 100).alias("u")).collect()[0]
    assert r.u == 7 and abs(r.u * PRICE_PER_UNIT[128] * 1e6 - 1.456) < 1e-12


def test_cost_csv_reproduces_published_row(spark, tmp_root):
    import os

    from tilecat.plans.monitoring import invocation_cost_report

    # Made-up log tails whose mean duration at 128 MB is 625.67 ms; 640 MB has no price.
    def row(i, mb, ms):
        text = f"START\nREPORT RequestId: r{i}\tDuration: {ms} ms\tBilled Duration: 700 ms\t\n"
        return (f"i{i}", "item-builder", mb, dt.datetime(2020, 1, 1), _log(text))

    root = os.path.join(tmp_root, "t")
    rows = [row(0, 128, "600.00"), row(1, 128, "651.34"), row(2, 640, "100.00")]
    spark.createDataFrame(rows, SCHEMAS["invocation_logs"]).write.parquet(os.path.join(root, "invocation_logs.parquet"))
    target = os.path.join(tmp_root, "cost.csv")
    rep = {r.memory_mb: r for r in invocation_cost_report(spark, root, csv_path=target).collect()}
    assert rep[128].units == 7 and abs(rep[128].cost_per_million - 1.456) < 1e-9
    assert rep[640].cost_per_million is None
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == ["Memory Size,Duration (in ms),Price Per 1M Invocations (in $)", "128MB,625.67,1.46", "640MB,100.00,"]
