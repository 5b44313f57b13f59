"""Nearest vectors through a permutation index.

Vectors close to each other see a fixed set of pivots in a similar order.  The index stores, for
every vector, at which place each of its nearest pivots comes.  Blocks of the index turn that
into inverted files, one list of places for each pivot; a query reads the lists of its own nearest
pivots only and adds up how far the places differ (Spearman's footrule).  The best of each block
by footrule are measured exactly, and the nearest of all blocks win.

Equal vectors are indexed once with their smallest ids, so a vector that fills a third of the
table costs one row and crowds nobody out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.llm.texts import stored

#: Pivots are so many vectors with the smallest hashes; each vector keeps the places of its nearest ones.
PIVOTS, NEAREST_PIVOTS = 256, 128
#: Share and least number of a block's vectors that are measured exactly.
MEASURED_SHARE, MEASURED_LEAST = 0.05, 500
#: Queries sent to the index at once.
QUERY_BLOCK = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (``vec_id``, ``embedding`` as doubles) without null ids and null, zero or non-finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and pivot, the pivot's place by distance; pivots beyond the nearest ones share one place."""
    far = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    limit = min(NEAREST_PIVOTS, len(pivots))
    places = np.full(far.shape, limit, np.int16)
    np.put_along_axis(places, np.argsort(far, axis=1, kind="stable")[:, :limit], np.arange(limit, dtype=np.int16), axis=1)
    return places


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame, keep_ids: int = 11) -> tuple[DataFrame, np.ndarray]:
    """The stored index (``embedding``, its smallest ``keep_ids`` ids, ``places``) and the pivots.

    ``vectors`` come from :func:`usable` and have one length.  A search for k neighbours needs
    k + 1 ids of equal vectors.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= keep_ids)
    units = stored(few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    picked = units.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in picked])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = pivot_places(_matrix(batch.column(0)), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in places])],
                                                 names=["embedding", "ids", "places"])

    return stored(units.mapInArrow(run, "embedding array<double>, ids array<long>, places binary"), "index"), pivots


def _best(query: np.ndarray, own_id: int, near: np.ndarray, vectors: np.ndarray, ids: list[list[int]], k: int) -> list:
    """The ``k`` nearest (distance, id) among the rows ``near`` of a block, the query's own id left out."""
    distance = np.sqrt(((vectors[near] - query) ** 2).sum(1))
    first = np.array([ids[i][0] for i in near])
    rows = np.lexsort((first, distance))[:k + 1]
    return sorted((float(distance[r]), i) for r in rows for i in ids[near[r]] if i != own_id)[:k]


def search_index(index: DataFrame, pivots: np.ndarray, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query (``vec_id``, ``embedding``), the query's own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance; ties go to
    the smaller id.  Queries go to the index in blocks of bounded size.
    """
    spark = index.sparkSession
    blocks = max(-(-queries.count() // QUERY_BLOCK), 1)
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if asked:
            own_ids, points = [r["vec_id"] for r in asked], np.array([r["embedding"] for r in asked])
            found.append(stored(index.mapInArrow(_searcher(own_ids, points, pivots, k),
                                                 "query_id long, vec_id long, score double"), "nearest"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    near = found[0]
    for more in found[1:]:
        near = near.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).select(
        "query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _searcher(own_ids: list[int], points: np.ndarray, pivots: np.ndarray, k: int):
    asked = pivot_places(points, pivots)
    limit = min(NEAREST_PIVOTS, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, ids = _matrix(batch.column(0)), batch.column(1).to_pylist()
            places = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int16).reshape(len(vectors), -1)
            lists = np.ascontiguousarray(places.T)
            measured = max(int(MEASURED_SHARE * len(vectors)), MEASURED_LEAST, k + 1)
            rows = []
            for own_id, point, seen in zip(own_ids, points, asked):
                near = np.arange(len(vectors))
                if measured < len(vectors):
                    read = np.flatnonzero(seen < limit)
                    # lists that are not read differ by what is missing from those that are
                    footrule = (np.abs(lists[read] - seen[read, None]) + lists[read]).sum(0, dtype=np.int32)
                    near = np.argpartition(footrule, measured)[:measured]
                rows += [(own_id, i, d) for d, i in _best(point, own_id, near, vectors, ids, k)]
            if rows:
                query_ids, vec_ids, scores = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(vec_ids), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of the embeddings table."""
    vectors = usable(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    index, pivots = build_index(vectors)
    return search_index(index, pivots, vectors.where("vec_id % 100 = 0"))
