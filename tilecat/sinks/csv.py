"""Publish a DataFrame as one CSV file with one header line.

The rows are written in parallel as headerless part files (in the DataFrame's order), then the
parts are concatenated, in order, behind the header into a temporary file that is renamed to
the target only once complete.  The copy streams through the Hadoop file system API, so it
works on any cluster file system and never holds the table in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _csv_line(fields: list[str]) -> str:
    out = []
    for f in fields:
        if any(ch in f for ch in ',"\n\r'):
            f = '"' + f.replace('"', '""') + '"'
        out.append(f)
    return ",".join(out) + "\n"


def publish_single_csv(df: DataFrame, target: str, header: list[str], parts_dir: str) -> str:
    """Write ``df`` as one CSV at ``target`` (header once, rows in order); returns ``target``.

    ``target`` must not exist yet; ``parts_dir`` is a fresh folder for the intermediate parts,
    which are removed once the file is complete.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts_path = jvm.org.apache.hadoop.fs.Path(parts_dir)
    fs = parts_path.getFileSystem(conf)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(target)):
        raise FileExistsError(f"{target} already exists")
    (df.write.mode("errorifexists").option("header", "false").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("emptyValue", "").csv(parts_dir))
    names = sorted(st.getPath().getName() for st in fs.listStatus(parts_path)
                   if st.getPath().getName().startswith("part-"))
    tmp = jvm.org.apache.hadoop.fs.Path(target + ".inprogress")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(_csv_line(header).encode("utf-8")))
        for name in names:
            src = fs.open(jvm.org.apache.hadoop.fs.Path(parts_path, name))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, conf, False)
            finally:
                src.close()
        out.hflush()
    finally:
        out.close()
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(tmp, dst):
        raise OSError(f"could not publish {target}")
    fs.delete(parts_path, True)
    return target
