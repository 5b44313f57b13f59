"""Usage table: report flattening, key rules, rounding, centroids, geolocation and CSV."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tilecat.operators import usage as ops
from tilecat.plans import usage as plans
from tilecat.sinks.csv import publish_single_csv
from tilecat.sources.reports import flatten_reports, newest_good_snapshots
from tilecat.sources.tables import SCHEMAS

T0 = dt.datetime(2019, 4, 1, 5, tzinfo=dt.timezone.utc)


def _reports(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["access_reports"])


def _page(key, files, fetched=T0, status=200, page=0):
    kind = key.split("/")[1]
    period = key.rsplit("/", 1)[1][:-5]
    return (key, kind, period, fetched, status, page, json.dumps({"Files": files}))


def test_known_usage_row(spark):
    folder = "item_v2/v2.0.1/relative/ITEM_REL_271_114.36_-22.31.tif"
    df = spark.createDataFrame([("201903", folder, 7, 2500000000)], "month string, folder string, hits bigint, bytes bigint")
    lat, lon = ops.lat_lon(F.col("folder"))
    r = df.select(ops.month_date_text(F.col("month")).alias("date"), ops.product_of(F.col("folder")).alias("p"),
                  ops.spatial_id(F.col("folder")).alias("s"), lat.alias("lat"), lon.alias("lon"),
                  ops.gigabytes(F.col("bytes")).alias("gb")).collect()[0]
    assert (r.date, r.p, r.s, r.lat, r.lon, str(r.gb)) == (
        "01-March-2019", "item_v2/v2.0.1", "271", "-22.31", "114.36", "2.50")


@pytest.mark.parametrize("folder,sid,lat,lon", [
    ("L2/sentinel-2-nrt/S2MSIARD/2019-01-07/S2B_OPER_MSI_ARD_TL_EPAE_20190107T041234_A000073_T54LVH_N02.07/NBAR/NBAR_B03.TIF",
     "54LVH", "<none>", "<none>"),
    ("L2/sentinel-2-nrt/S2MSIARD/2019-01-07/S2B_X_T54LVH_N02.07/OTHER/OTHER_B03.TIF", "<none>", "<none>", "<none>"),
    ("hltc/v1/composite/HLTC_X_12_130.5_-12.25.tif", "12", "-12.25", "130.5"),
    ("hltc/HLTC_X_12_130.5_-12.25.tif", "<none>", "<none>", "<none>"),
    ("nidem/v1/NIDEM_33_131.1_-12.2.tif", "33", "-12.2.tif", "131.1"),
    ("bare-earth/summary/v2/L8/x_6/y_-34/2020/TILE.tif", "6,-34", "<none>", "<none>"),
    ("WOfS/WOFLs/X_6/Y_-29/TILE_6_-29.tif", "6,-29", "<none>", "<none>"),
    ("fractional-cover/fc/v2/ls8/no_tile/TILE.tif", None, "<none>", "<none>"),
    ("projects/v2/derived/P.tif", " ", " ", " "),
    ("weathering-intensity/W.tif", " ", " ", " "),
    ("mangrove_cover/-11_-20/M.tif", "<none>", "<none>", "<none>"),
    ("item_v2/ITEM.tif", None, None, None),
])
def test_family_rules(spark, folder, sid, lat, lon):
    df = spark.createDataFrame([(folder,)], "folder string")
    la, lo = ops.lat_lon(F.col("folder"))
    r = df.select(ops.spatial_id(F.col("folder")).alias("s"), la.alias("lat"), lo.alias("lon")).collect()[0]
    assert (r.s, r.lat, r.lon) == (sid, lat, lon)


def test_gigabytes_round_half_up_on_integers(spark):
    df = spark.createDataFrame([(5_000_000,), (4_999_999,), (1_005_000_000,), (2_675_000_000,), (None,)], "b bigint")
    assert [None if r.g is None else str(r.g) for r in df.select(ops.gigabytes(F.col("b")).alias("g")).collect()] == [
        "0.01", "0.00", "1.01", "2.68", None]


def test_flatten_reports_reads_loose_numbers(spark):
    pages = _reports(spark, [_page("stats/month/201903.json", {"a.tif": [7, "2500"], "b.tif": ["n/a", 3, 1],
                                                                "c.TIFF": [1, 1]})])
    got = {r.folder: (r.hits, r.bytes, r.month) for r in flatten_reports(pages).collect()}
    assert got == {"a.tif": (7, 2500, "201903"), "b.tif": (None, 3, "201903"), "c.TIFF": (1, 1, "201903")}
    assert [r.folder for r in ops.raster_filter(flatten_reports(pages)).collect()] == ["a.tif", "b.tif"]


def test_newest_good_snapshot_wins(spark):
    late = T0 + dt.timedelta(days=1)
    rows = [_page("stats/month/201903.json", {"a.tif": [1, 1]}, T0),
            _page("stats/month/201903.json", {"a.tif": [5, 5]}, late, page=0),
            _page("stats/month/201903.json", {"a.tif": [9, 9]}, late + dt.timedelta(days=1), status=503)]
    kept = newest_good_snapshots(_reports(spark, rows)).collect()
    assert [r.fetched_at.day for r in kept] == [late.day]


def test_completed_months_need_two(spark, tmp_root):
    rows = [_page("stats/month/201903.json", {"a.tif": [1, 1]})]
    with pytest.raises(plans.TooFewMonthsError):
        plans.months_of(newest_good_snapshots(_reports(spark, rows)))


def test_centroid_is_area_weighted(spark):
    ring = [[0.0, 0.0], [4.0, 0.0], [4.0, 1.0], [0.0, 3.0]]
    df = spark.createDataFrame([("albers", 0, 0, "t", ring)], "grid_name string, feature_no bigint, ordinal bigint, "
                                                             "name string, ring array<array<double>>")
    r = ops.tile_centroids(df).collect()[0]
    closed = ring + [ring[0]]
    a = sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(closed, closed[1:])) / 2
    cx = sum((x0 + x1) * (x0 * y1 - x1 * y0) for (x0, y0), (x1, y1) in zip(closed, closed[1:])) / (6 * a)
    cy = sum((y0 + y1) * (x0 * y1 - x1 * y0) for (x0, y0), (x1, y1) in zip(closed, closed[1:])) / (6 * a)
    assert abs(r.cx - cx) < 1e-12 and abs(r.cy - cy) < 1e-12
    assert abs(r.cx - sum(p[0] for p in ring) / 4) > 0.1
    assert (r.lon2, r.lat2) == (f"{cx:.2f}", f"{cy:.2f}")


def test_geolocate_last_feature_wins(spark):
    rows = spark.createDataFrame([("201903", "f.tif", "15,-40", "<none>", "<none>"), ("201903", "g.tif", "x", "1", "2")],
                                 "month string, folder string, spatial_id string, lat string, lon string")
    cents = spark.createDataFrame([("albers", 1, 0, "15,-40", 1.0, 2.0, "1.00", "2.00"),
                                   ("mgrs", 2, 5, "15,-40", 3.0, 4.0, "3.00", "4.00")],
                                  "grid_name string, feature_no bigint, ordinal bigint, name string, cx double, "
                                  "cy double, lon2 string, lat2 string")
    got = {r.folder: (r.lat, r.lon, r.matched) for r in ops.geolocate(rows, cents).collect()}
    assert got == {"f.tif": ("4.00", "3.00", True), "g.tif": ("1", "2", False)}


def test_single_csv_keeps_blank_and_order(spark, tmp_root):
    df = spark.createDataFrame([(f"{i:03d}", " " if i % 2 else "<none>") for i in range(50)], "a string, b string")
    target = os.path.join(tmp_root, "out.csv")
    publish_single_csv(df.repartition(5).orderBy("a"), target, ["a", "b"], os.path.join(tmp_root, "parts"))
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "a,b" and len(lines) == 51
    assert lines[1:3] == ["000,<none>", "001, "]
    assert [ln.split(",")[0] for ln in lines[1:]] == [f"{i:03d}" for i in range(50)]


def test_monthly_report_csv_on_tables(spark, sf001, tmp_root):
    target = os.path.join(tmp_root, "usage.csv")
    df = plans.usage_monthly_report(spark, sf001, csv_path=target)
    with open(target, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,product,spatial_id,Lat,Lon,hits,bytes/GB,folder"
    assert len(lines) == df.count() + 1


def test_percentile_estimates_within_one_percent(spark, sf01):
    monthly = plans.usage_monthly(spark, sf01).filter("hits is not null").withColumn(
        "product", ops.product_of(F.col("folder")))
    exact = {}
    for r in monthly.select("product", "hits").collect():
        exact.setdefault(r.product, []).append(r.hits)
    for r in plans.usage_hits_percentiles(spark, sf01).collect():
        vals = sorted(exact[r.product])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_tiles_estimate(spark, sf01):
    monthly = plans.usage_monthly(spark, sf01).withColumn("s", ops.spatial_id(F.col("folder")))
    exact = {r.month: r.n for r in monthly.filter("s is not null and s not in (' ', '<none>')").groupBy("month").agg(
        F.count_distinct("s").alias("n")).collect()}
    for r in plans.distinct_tiles_approx(spark, sf01).collect():
        e = exact[r.month]
        assert abs(r.approx_tiles - e) <= (1 if e < 20 else 0.05 * e)


def test_week_keys_iso_and_calendar_year(spark, tmp_root):
    from tilecat.sources.reports import report_periods

    root = os.path.join(tmp_root, "t")
    fetched = dt.datetime(2027, 1, 1, 12, tzinfo=dt.timezone.utc)
    _reports(spark, [_page("stats/week/202653.json", {}, fetched)]).write.parquet(
        os.path.join(root, "access_reports.parquet"))
    assert report_periods(spark, root).collect()[0].week_key == "202653"
    assert report_periods(spark, root, calendar_year=True).collect()[0].week_key == "202753"


def test_padded_number_text_is_not_a_whole_number(spark):
    pages = _reports(spark, [_page("stats/month/201903.json", {"a.tif": [" 40", "7 "], "b.tif": ["-3", 12]})])
    got = {r.folder: (r.hits, r.bytes) for r in flatten_reports(pages).collect()}
    assert got == {"a.tif": (None, None), "b.tif": (-3, 12)}
