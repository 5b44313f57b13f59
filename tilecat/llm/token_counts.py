"""Token totals by source, language and tokenizer version, kept up to date from changes alone.

A batch of changes holds signed documents: ``sign`` is 1 for an inserted document and -1 for a
deleted one; a revised document is its old row with -1 and its new row with 1.  A row may bring
its own ``n_tokens`` (a count known from before, or a corrected one), else the text is counted.
Only the batch is read: its signed sums are stored as one small delta, and the totals are the
sum of all deltas.

A batch commits once.  Each try writes to a folder of its own, and of a batch's finished tries
only the first by name counts, so repeating a batch, even at the same time, changes nothing.
"""

from __future__ import annotations

import base64
import re
import uuid
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.llm.texts import map_texts, read_documents, tokenizer_file
from tilecat.session import new_work_dir

#: How a text is split before its bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that no split may look back over: a run this long would exhaust the matcher's stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
KEYS = ("source", "lang", "tokenizer_version")
DELTA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


@lru_cache(maxsize=4)
def byte_encoding(ranks: bytes, split: str = SPLIT):
    """The byte-level encoding of a rank file, made once in each Python worker."""
    from tiktoken import Encoding

    pairs = (line.split() for line in ranks.splitlines() if line)
    return Encoding("byte-bpe", pat_str=split, special_tokens={},
                    mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(text: str, ranks: bytes) -> int:
    """Tokens of a text.  Long white space is counted apart, without its last character, which the next word takes."""
    encode, total, at = byte_encoding(ranks).encode_ordinary, 0, 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
        stop = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encode(text[at:run.start()])) + len(byte_encoding(ranks, r"\s+").encode_ordinary(text[run.start():stop]))
        at = stop
    return total + len(encode(text[at:]))


def count_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens`` to documents with a text; null and empty texts have none."""
    return map_texts(documents, [T.StructField("n_tokens", T.LongType())],
                     lambda: lambda text: (token_count(text.decode(), ranks),), keep_text=False)


def token_delta(changes: DataFrame, ranks: bytes, version: str) -> DataFrame:
    """Signed sums of a batch of changes (``source``, ``lang``, ``text``, ``sign``, optionally ``n_tokens``).

    A null source or language is a group of its own.  Rows with a null sign change nothing.
    """
    known = F.col("n_tokens").cast("long") if "n_tokens" in changes.columns else F.lit(None).cast("long")
    rows = changes.where("sign IS NOT NULL").select(
        "source", "lang", F.col("sign").cast("long").alias("sign"), known.alias("known"),
        F.when(known.isNull(), F.col("text")).alias("text"))
    counted = count_tokens(rows, ranks).withColumn("n", F.coalesce("known", "n_tokens") * F.col("sign"))
    return counted.groupBy("source", "lang", F.lit(version).alias("tokenizer_version")).agg(
        F.sum("sign").alias("n_documents"), F.sum("n").alias("n_tokens"))


def finished_batches(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch of a store."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/batch-*/try-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted((f.getPath().getParent().toString() for f in found), reverse=True)
    return {folder.split("/")[-2]: folder for folder in folders}


def commit_batch(delta: DataFrame, store: str, batch_id: str) -> bool:
    """Add a batch's delta to a store unless the batch is already there; says whether it was added."""
    batch = f"batch-{quote(batch_id, safe='')}"
    if batch in finished_batches(delta.sparkSession, store):
        return False
    delta.write.parquet(f"{store}/{batch}/try-{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches.

    Groups whose documents are all deleted again are left out.
    """
    folders = list(finished_batches(spark, store).values())
    deltas = spark.read.schema(DELTA).parquet(*folders) if folders else spark.createDataFrame([], DELTA)
    totals = deltas.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_documents <> 0 OR n_tokens <> 0")


def corpus_token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Load all documents as the first batch of a new store and give its totals."""
    store = new_work_dir(spark, "token-totals")
    delta = token_delta(read_documents(spark, folder).withColumn("sign", F.lit(1)),
                        tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), "byte_bpe_50k")
    commit_batch(delta, store, "first-load")
    return token_totals(spark, store)
