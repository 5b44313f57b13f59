"""Archived download-statistics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.session import broadcast_if_small, cut_lineage, folder_exists, new_work_dir
from tilecat.sources.tables import read_table

FILES_SCHEMA = "Files map<string, string>"
ARCHIVE_COLUMNS = ["report_key", "period_kind", "period", "fetched_at", "page_id", "body"]
ARCHIVE_SCHEMA = "report_key string, fetched_at timestamp, page_id long, body string, period_kind string, period string"

#: Most files, and so writing tasks, of one archived period.
ARCHIVE_FILES = 16


def newest_fetches(reports: DataFrame) -> DataFrame:
    """``report_key`` and ``fetched_at`` of the newest fully successful snapshot of every report.

    A snapshot is the pages sharing ``report_key`` and ``fetched_at``; it is good when all of
    its pages have status 200.  Older or failed snapshots never change the result, and page bodies
    are not read.
    """
    snaps = reports.groupBy("report_key", "fetched_at").agg(
        F.min((F.col("http_status") == 200).cast("int")).alias("_good"))
    return snaps.filter(F.col("_good") == 1).groupBy("report_key").agg(F.max("fetched_at").alias("fetched_at"))


def pages_of(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The pages of some snapshots; page bodies are only read, never shuffled."""
    return reports.join(broadcast_if_small(snapshots), ["report_key", "fetched_at"], "left_semi").select(
        "report_key", "period_kind", "period", "fetched_at", "page_id", "body")


def newest_good_snapshots(reports: DataFrame) -> DataFrame:
    """Pages of the newest fully successful snapshot of every report."""
    return pages_of(reports, newest_fetches(reports))


def report_snapshot_archive(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Bring an archive up to date with the newest good snapshot of each weekly and monthly report, and read it.

    Without ``archive_root`` a new archive is made in the shared work folder.
    """
    archive_root = archive_root or new_work_dir(spark, "report-archive")
    update_archive(read_table(spark, root, "access_reports"), archive_root)
    return read_archive(spark, archive_root)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Pages of an archive; an archive that nobody has written yet has none."""
    if not folder_exists(spark, archive_root):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_root).select(*ARCHIVE_COLUMNS)


def update_archive(reports: DataFrame, archive_root: str) -> bool:
    """Archive the snapshots that are newer than the archived ones; says whether there were any.

    The archive itself tells how far it has come for each report.  Without newer snapshots no page
    body is read, and otherwise only files fetched since the oldest of them are.  Each period has one
    report, whose pages are replaced together.
    """
    have = read_archive(reports.sparkSession, archive_root).groupBy("report_key").agg(F.max("fetched_at").alias("have"))
    newer = cut_lineage(newest_fetches(reports).join(have, "report_key", "left").where(
        "have IS NULL OR fetched_at > have").select("report_key", "fetched_at"))
    since = newer.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    if since is None:
        return False
    recent = reports.where(F.col("fetched_at") >= F.timestamp_micros(F.lit(since)))
    archive_pages(pages_of(recent, newer), archive_root)
    return True


def archive_pages(pages: DataFrame, archive_root: str) -> None:
    """Write report pages by period, replacing only the periods among them; several tasks share one period."""
    (pages.repartition("period_kind", "period", F.pmod("page_id", F.lit(ARCHIVE_FILES))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period_kind", "period").parquet(archive_root))


def _whole_number(text):
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def flatten_reports(pages: DataFrame) -> DataFrame:
    """One row per entry of each page's ``Files`` object: folder, hits (slot 0), bytes (slot 1).

    Entries are read one by one; one that is no array has null counts.
    """
    files = F.from_json("body", FILES_SCHEMA)["Files"]
    rows = pages.select("report_key", "period_kind", "fetched_at", "page_id",
                        F.explode(files).alias("folder", "_entry")).withColumn(
        "_v", F.from_json("_entry", "array<string>"))
    return rows.select(
        "report_key", "period_kind",
        F.regexp_extract("report_key", r"([^/]*)\.json$", 1).alias("month"),
        "fetched_at", "page_id", "folder",
        _whole_number(F.try_element_at("_v", F.lit(1))).alias("hits"),
        _whole_number(F.try_element_at("_v", F.lit(2))).alias("bytes"),
    )


def usage_report_scan(spark: SparkSession, root: str) -> DataFrame:
    """Archived reports flattened into one row per file entry with hits and bytes."""
    return flatten_reports(newest_good_snapshots(read_table(spark, root, "access_reports")))


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def report_periods(spark: SparkSession, root: str, calendar_year: bool = False) -> DataFrame:
    """Each report fetch date with its ISO week key, month key and archive paths.

    The week key is the ISO week-numbering year and ISO week; ``calendar_year=True`` pairs the
    ISO week with the calendar year instead, as older archives were keyed.
    """
    dates = read_table(spark, root, "access_reports").select(utc_date(F.col("fetched_at")).alias("fetch_date")).distinct()
    year = F.year("fetch_date") if calendar_year else F.expr("extract(YEAROFWEEK FROM fetch_date)")
    week = F.concat(year.cast("string"), F.lpad(F.weekofyear("fetch_date").cast("string"), 2, "0"))
    month = F.date_format("fetch_date", "yyyyMM")
    return dates.select(
        "fetch_date", week.alias("week_key"), month.alias("month_key"),
        F.concat(F.lit("stats/week/"), week, F.lit(".json")).alias("week_path"),
        F.concat(F.lit("stats/month/"), month, F.lit(".json")).alias("month_path"),
    )
