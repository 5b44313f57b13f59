"""The archive's own files as rows of the input tables.

Everything a job needs to know about a file is in its path below the folder of its kind:

    objects/<bucket>/<object key>                          dataset documents (YAML)
    reports/<month or week>/<period>/<fetched>/<page>.json access reports, one page a file
    grids/<grid name>.geojson                              tile grids, features in grid order
    capabilities/<service>/<fetched>/<fetch id>.xml        map-service capabilities documents

``<fetched>`` is a UTC time such as ``20240501T120000.000000Z``.  The executors list the folders and read
the files, so the driver never holds the names of an archive's files; a file whose bytes are no UTF-8
text is set aside and stops nothing.  Files without a single byte are passed over, and so are names
that start with ``.`` or ``_``, as Spark's readers do.
"""

from __future__ import annotations

from collections import deque
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.session import cut_lineage, file_system, task_count

#: Form of the fetch times in paths.
FETCHED = "yyyyMMdd'T'HHmmss.SSSSSS'Z'"

GRID_FILE = ("features array<struct<properties: struct<label: string, MGRS: string>, "
             "geometry: struct<type: string, coordinates: array<array<array<double>>>>>>")


#: Folders that a task lists before it hands the others on; ten times as many in every further round.
FIRST_FOLDERS = 1000

#: Bytes of files that a task holds at a time, beside the last file.
READ_BYTES = 16 << 20


def _lister(address: str, pattern: str, most: int):
    """Lists folders and those in them, breadth first; after ``most`` folders the rest come out as rows to be listed."""
    def rows(batches):
        from pyarrow import fs

        store, top = file_system(address)
        top = top.rstrip("/")
        waiting = deque(path for batch in batches for path in batch.column("path").to_pylist())
        listed = 0
        while waiting and listed < most:
            listed += 1
            found = []
            for info in store.get_file_info(fs.FileSelector(f"{top}/{waiting[0]}".rstrip("/"))):
                name = info.base_name
                if name.startswith(".") or name.startswith("_") and "=" not in name:
                    continue
                path = f"{waiting[0]}/{name}".lstrip("/")
                if info.type == fs.FileType.Directory:
                    waiting.append(path)
                elif info.size != 0 and fnmatchcase(name, pattern):
                    found.append(path)
            waiting.popleft()
            yield pa.RecordBatch.from_pydict({"path": pa.array(found, pa.string()), "folder": pa.array([False] * len(found), pa.bool_())})
        yield pa.RecordBatch.from_pydict({"path": pa.array(waiting, pa.string()), "folder": pa.array([True] * len(waiting), pa.bool_())})

    return rows


def _reader(address: str):
    def rows(batches):
        store, top = file_system(address)
        paths, contents, held = [], [], 0
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with store.open_input_stream(f"{top.rstrip('/')}/{path}", compression=None) as file:
                contents.append(file.read())
            paths.append(path)
            held += len(contents[-1])
            if held >= READ_BYTES:
                yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.binary())})
                paths, contents, held = [], [], 0
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.binary())})

    return rows


def list_files(spark: SparkSession, address: str, pattern: str, most: int = FIRST_FOLDERS) -> DataFrame:
    """Paths below a folder of the files whose names match ``pattern``, listed by the executors."""
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        rows = cut_lineage(folders.mapInArrow(_lister(address, pattern, most), "path string, folder boolean"))
        found = rows.where("NOT folder").select("path")
        files = found if files is None else files.union(found)
        folders = rows.where("folder").select("path")
        if folders.isEmpty():
            return files
        folders = folders.repartition(task_count(spark), "path")
        most *= 10


def read_files(spark: SparkSession, root: str, kind: str, pattern: str) -> DataFrame:
    """Files of one kind whose names match ``pattern``: ``path`` below the kind's folder and ``body``.

    ``body`` is null for a file that holds no UTF-8 text.  A missing folder has no files.  Stores that Arrow
    does not know are read by Spark, which lists them on the driver.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{kind}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return spark.createDataFrame([], "path string, body string")
    address = files.makeQualified(folder).toString()
    if files.getScheme() in ("file", "hdfs", "s3", "s3a", "s3n", "gs"):
        rows = list_files(spark, address, pattern).repartition(task_count(spark), "path").mapInArrow(
            _reader(address), "path string, content binary")
    else:
        rows = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(
            folder.toString()).select(F.substr("path", F.lit(len(address.encode("utf-16-le")) // 2 + 2)).alias("path"), "content")
    return rows.select("path", F.try_validate_utf8(F.col("content").cast("string")).alias("body"))


def _part(number: int) -> Column:
    return F.get(F.split("path", "/"), F.lit(number))


def _fetched(number: int) -> Column:
    return F.try_to_timestamp(_part(number), F.lit(FETCHED))


def _stem(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\.[^./]*$", 1)


def document_files(spark: SparkSession, root: str) -> DataFrame:
    """Dataset documents: ``bucket``, ``key``, ``body``."""
    return read_files(spark, root, "objects", "*.yaml").select(
        _part(0).alias("bucket"), F.substr("path", F.length(_part(0)) + 2).alias("key"), "body")


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages of fetched access reports, with the columns of the access report table."""
    return read_files(spark, root, "reports", "*.json").select(
        F.concat(F.lit("stats/"), _part(0), F.lit("/"), _part(1), F.lit(".json")).alias("report_key"),
        _part(0).alias("period_kind"), _part(1).alias("period"), _fetched(2).alias("fetched_at"),
        F.lit(200).alias("http_status"), _stem(F.col("path")).try_cast("bigint").alias("page_id"), "body")


def grid_files(spark: SparkSession, root: str) -> DataFrame:
    """Features of the tile grids, with the columns of the tile grid table; numbers follow the file's order."""
    features = read_files(spark, root, "grids", "*.geojson").select(
        _stem(F.col("path")).alias("grid_name"), F.posexplode(F.from_json("body", GRID_FILE)["features"]).alias("at", "f"))
    return features.select("grid_name", F.col("at").cast("bigint").alias("feature_no"), "f.properties", "f.geometry")


def capability_files(spark: SparkSession, root: str) -> DataFrame:
    """Fetched capabilities documents, with the columns of the capabilities table but the address."""
    return read_files(spark, root, "capabilities", "*.xml").select(
        _stem(F.col("path")).try_cast("bigint").alias("fetch_id"), _part(0).alias("service"), F.lit(None).cast("string").alias("url"),
        _fetched(1).alias("fetched_at"), F.lit(200).alias("http_status"), F.col("body").alias("document"))


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Report and grid files that are not what their folder says: ``path`` and ``reason``."""
    reports = read_files(spark, root, "reports", "*.json").withColumn(
        "good", F.from_json("body", "Files map<string, string>")["Files"].isNotNull())
    grids = read_files(spark, root, "grids", "*.geojson").withColumn("good", F.from_json("body", GRID_FILE)["features"].isNotNull())
    rows = reports.select(F.concat(F.lit("reports/"), "path").alias("path"), "body", "good", F.lit("no Files object").alias("lacks")).union(
        grids.select(F.concat(F.lit("grids/"), "path"), "body", "good", F.lit("no list of features")))
    return rows.where(~F.coalesce("good", F.lit(False))).select(
        "path", F.when(F.col("body").isNull(), "not UTF-8 text").otherwise(F.col("lacks")).alias("reason"))
