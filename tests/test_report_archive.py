"""The report archive takes over new snapshots only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tilecat.plans import usage
from tilecat.sources import reports
from tilecat.sources.tables import read_table

SCHEMA = ("report_key string, period_kind string, period string, fetched_at timestamp, http_status int, "
          "page_id long, body string")


def page(period, day, page_id, body, status=200):
    return (f"stats/month/{period}.json", "month", period, dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), status, page_id, body)


def archived(spark, folder):
    return sorted((r.period, r.page_id, r.body) for r in reports.read_archive(spark, folder).collect())


def test_only_newer_snapshots_are_read_and_replaced(spark, tmp_root):
    folder = f"{tmp_root}/archive"
    first = [page("202601", 1, 1, "a"), page("202601", 1, 2, "b"), page("202602", 1, 3, "c"),
             page("202602", 2, 4, "half"), page("202602", 2, 5, None, 503)]
    table = spark.createDataFrame(first, SCHEMA)
    assert archived(spark, folder) == []
    assert reports.update_archive(table, folder)
    before = [("202601", 1, "a"), ("202601", 2, "b"), ("202602", 3, "c")]
    assert archived(spark, folder) == before

    # nothing new: not one body is looked at
    unread = table.withColumn("body", F.raise_error(F.lit("a body was read")).cast("string"))
    assert not reports.update_archive(unread, folder)

    # one report has a new snapshot, the other report's pages are neither read nor replaced
    late = spark.createDataFrame([page("202602", 3, 6, "d"), page("202601", 1, 1, "a")], SCHEMA)
    guarded = late.withColumn("body", F.when(F.col("period") == "202601", F.raise_error(F.lit("an old body was read")).cast(
        "string")).otherwise(F.col("body")))
    assert reports.update_archive(guarded, folder)
    assert archived(spark, folder) == [("202601", 1, "a"), ("202601", 2, "b"), ("202602", 6, "d")]


def test_no_good_snapshot_leaves_no_archive(spark, tmp_root):
    failed = spark.createDataFrame([page("202601", 1, 1, None, 404)], SCHEMA)
    assert not reports.update_archive(failed, f"{tmp_root}/none")
    assert archived(spark, f"{tmp_root}/none") == []


def test_usage_report_brings_the_archive_up_to_date(spark, sf001, tmp_root):
    usage.usage_monthly_report(spark, sf001, archive_root=f"{tmp_root}/archive")
    want = reports.newest_good_snapshots(read_table(spark, sf001, "access_reports"))
    assert archived(spark, f"{tmp_root}/archive") == sorted((r.period, r.page_id, r.body) for r in want.collect())
