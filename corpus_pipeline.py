"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes a session, the documents that the stage before it kept, and the folder of the
input tables.  ``run`` applies all of them in order, writing each result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.llm import mixing, passages, pieces, quality, simhash
from tilecat.llm.texts import read_documents, stored, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects, harmful and poor ones."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.fit_on_documents(read_documents(spark, folder), quality.grades_of(labels))
    return quality.grade_documents(docs, model).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; those without an id all stay."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    dropped = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 50 words and more that an earlier document has."""
    cleaned = passages.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until each source has its share."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with the source offset at which each piece ends."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", None))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
