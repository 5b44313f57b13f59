"""Session helpers: a configured local session, shared work folders and guarded broadcasts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows a dimension may have before it is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000

#: Input of one partition of a spread table, and the most partitions an estimate may ask for.
PARTITION_BYTES, MOST_PARTITIONS = 128 << 20, 200_000

#: Spark gives inputs of unknown size one beyond all real ones.
UNKNOWN_BYTES = 1 << 60


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tilecat") -> SparkSession:
    """Create or get a session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` when set.

    When a local session names no checkpoint folder, one below the SQL warehouse folder is
    registered; on a cluster that could be a disk of the driver's own, so the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_tilecat_work"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(uri: str):
    """The Arrow file system and path of an address: a mounted path, ``file:``, ``hdfs:``, ``s3:`` or ``gs:``."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "/", uri)))


def folder_exists(spark: SparkSession, address: str) -> bool:
    """Whether there is anything at an address that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def task_count(spark: SparkSession) -> int:
    """Fewest partitions of CPU-heavy Python stages: the shuffle partition setting, at least two per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def input_bytes(df: DataFrame) -> int:
    """The size of the files ``df`` reads, as far as Spark knows it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(s for s in sizes if s < UNKNOWN_BYTES)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols``: a partition for each 128 MB of input, :func:`task_count` at least.

    An explicit partition count is kept by adaptive execution, so a later Python stage runs on
    every core instead of on a few coalesced partitions.
    """
    by_size = min(-(-input_bytes(df) // PARTITION_BYTES), MOST_PARTITIONS)
    return df.repartition(max(task_count(df.sparkSession), by_size), *cols)


def finished_tries(spark: SparkSession, table: str) -> dict[str, str]:
    """For each batch folder of ``table``, the try that counts: the first by name of those that finished."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/*/try=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    tries = sorted((f.getPath().getParent().toString() for f in found), reverse=True)
    return {path.split("/")[-2]: path for path in tries}


def write_once(df: DataFrame, table: str, batch: str) -> bool:
    """Add ``df`` to ``table`` as ``batch`` (``name=value``) unless that batch finished before.

    Every try writes to a folder of its own, so what a crashed one left is never read.
    """
    if batch in finished_tries(df.sparkSession, table):
        return False
    df.write.parquet(f"{table.rstrip('/')}/{batch}/try={uuid.uuid4().hex}")
    return True


def read_finished(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All finished batches of ``table`` with their batch column; ``schema`` describes a table without any."""
    paths = list(finished_tries(spark, table).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).parquet(*paths).drop("try")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the row count; larger sides are shuffled."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, which survives executor loss."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
