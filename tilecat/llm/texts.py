"""Shared pieces of the text operators: reading, per-document Arrow maps and stored results.

Texts are handled as UTF-8 bytes.  ``bytes.split()`` cuts exactly at the ASCII white space
``[\\x20\\x09-\\x0D]``, so its result is the list of words the operators speak of.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tilecat.session import new_work_dir

#: Rows handed to Python code at once; whole batches of long texts would hold too much memory.
ROWS_AT_ONCE = 256

#: Distinct words whose tokens a Python worker remembers before it starts anew (some 100 MB).
REMEMBERED = 500_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table (doc_id, text, lang, source, n_chars) of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks and nothing before them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add (any letter case)."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, fields: list[T.StructField], start: Callable[[], Callable[[bytes], tuple]],
              text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``fields`` computed from the UTF-8 bytes of each text; null counts as empty.

    ``start`` runs once in every task and returns the function of one text.  Columns of the
    input with the name of a new field are replaced.  ``keep_text=False`` leaves the text out
    of the result, so that it does not travel back from Python.
    """
    base = without(df, [f.name for f in fields if f.name.lower() != text_column.lower()])
    position = base.columns.index(text_column)
    kept = [i for i, c in enumerate(base.columns) if i != position or keep_text]
    schema = T.StructType([base.schema[i] for i in kept] + fields)
    arrow_types = [_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = batch.column(position).cast(pa.binary()).to_pylist()
                columns = list(zip(*[compute(x or b"") for x in texts]))
                added = [pa.array(c, t) for c, t in zip(columns, arrow_types)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + added, names=names)

    return base.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "binary": pa.binary(), "boolean": pa.bool_()}[kind.simpleString()]


def tokenizer_file(name: str, folder: str | None) -> bytes:
    """The bytes of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The driver reads the file (about a megabyte) and tasks receive its bytes, so executors need
    no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def codes_of(words: list, known: dict, encode: Callable[[list], Iterable[bytes]]) -> list[bytes]:
    """The code of each word; ``encode`` is asked once for each word that is not ``known`` yet."""
    found = list(map(known.get, words))
    if None in found:
        new = list({w for w, code in zip(words, found) if code is None})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set(words))
        known.update(zip(new, encode(new)))
        found = list(map(known.get, words))
    return found
