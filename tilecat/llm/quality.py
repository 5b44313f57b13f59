"""Quality grades by ordinal regression on hashed text.

People (or rules) rate texts on an ordered scale, here 0 harmful, 1 poor, 2 good.  A cumulative
link model gives each text one score, the sum of shared weights of the features it holds, and
sets ordered thresholds on it: the chance of a grade above ``k`` is the logistic of the score
minus threshold ``k``.  From these chances come the expected grade and the tail probability by
which texts are selected.

Features are the distinct words of a text and a few marks of its look (upper case, symbols,
repeated words, each as a rough share), all hashed into one table of weights.  The model is
fitted on a bounded sample of the rated texts; every text is then scored where it lies.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.llm.texts import map_texts, read_documents

#: The grade of good texts; see :func:`grades_of`.
BEST_GRADE = 2
#: Most rated texts the model is fitted on; those with the smallest hash of their id are taken.
FIT_ROWS = 10_000
#: Weights are kept for this many feature hashes.
HASHES = 1 << 18
#: Features get a weight if so many fitted texts have them and, for some threshold, the share of
#: those texts above it is so many standard errors off.
MIN_TEXTS, MIN_SIGMAS = 4, 4.0
#: Texts are kept from this chance of the best grade on.
KEEP_FROM = 0.5

SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?")
UPPER = bytes(range(65, 91))
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(c if c >= 128 or c < 33 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def text_features(text: bytes) -> np.ndarray:
    """The distinct feature hashes of one text."""
    words = text.translate(PLAIN).split()
    distinct = set(words)
    size = max(len(text), 1)
    shares = {b"upper": (size - len(text.translate(None, UPPER))) / size,
              b"symbols": (size - len(text.translate(None, SYMBOLS))) / size,
              b"repeats": 1 - len(distinct) / max(len(words), 1) if len(words) > 20 else 0,
              b"lines": text.count(b"\n") / size * 10}
    distinct.update(b"%s about 2^%d" % (name, max(round(math.log2(x)), -8)) for name, x in shares.items() if x > 0)
    distinct.add(b"words about 2^%d" % round(math.log2(len(words) + 1)))
    hashes = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct)) & (HASHES - 1)
    return np.unique(hashes.astype(np.int32))


@dataclass
class GradeModel:
    """Shared feature weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """The chances of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[features].sum(), -50, 50)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, penalty: float = 2e-4, rounds: int = 300,
               best: int = BEST_GRADE) -> GradeModel:
    """Fit weights and thresholds by full gradient steps on the penalised likelihood.

    There is a threshold below each grade up to ``best``, whether or not a text has it.
    """
    sizes = np.array([len(f) for f in features])
    columns, rows = np.concatenate(features), np.repeat(np.arange(len(features), dtype=np.int32), sizes)
    texts = np.bincount(columns, minlength=HASHES)
    n, levels = len(grades), max(best, int(grades.max(initial=1)))
    above = (grades[:, None] > np.arange(levels)).astype(float)
    telling = np.zeros(HASHES, bool)
    for higher in above.T:
        excess = np.bincount(columns, (higher - higher.mean())[rows], minlength=HASHES)
        telling |= np.abs(excess) > MIN_SIGMAS * (higher.std() + 1e-9) * np.sqrt(texts)
    kept = (telling & (texts >= MIN_TEXTS))[columns]
    used, columns = np.unique(columns[kept], return_inverse=True)
    rows = rows[kept]
    start = np.log((1 - above.mean(0)).clip(1e-3) / above.mean(0).clip(1e-3))
    # thresholds are a first value and positive steps, so they stay in order
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.diff(start).clip(0.1))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        steps = np.exp(values[len(used) + 1:])
        cuts = values[len(used)] + np.concatenate([[0], np.cumsum(steps)])
        score = np.bincount(rows, values[:len(used)][columns], minlength=n)
        p = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        # chance of the given grade = p[grade - 1] - p[grade], with p = 1 below and 0 above the scale
        edge = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], 1)
        low, high = edge[np.arange(n), grades], edge[np.arange(n), grades + 1]
        chance = (low - high).clip(1e-9)
        slope = np.zeros((n, levels + 2))
        slope[np.arange(n), grades] = low * (1 - low) / chance
        slope[np.arange(n), grades + 1] -= high * (1 - high) / chance
        by_cut = -slope[:, 1:-1]
        to_score = -by_cut.sum(1)
        down = np.concatenate([-np.bincount(columns, to_score[rows], minlength=len(used)) / n
                               + penalty * values[:len(used)], [-by_cut.sum() / n],
                               -by_cut.sum(0)[::-1].cumsum()[::-1][1:] / n * steps])
        mean, square = 0.9 * mean + 0.1 * down, 0.99 * square + 0.01 * down ** 2
        values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(HASHES)
    weights[used] = values[:len(used)]
    return GradeModel(weights, values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1:]))]))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades of rated documents: 0 harmful, 1 poor, 2 good.  Rows with a missing rating are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", grade.alias("grade"))


def fit_on_documents(documents: DataFrame, graded: DataFrame, rows: int = FIT_ROWS) -> GradeModel | None:
    """Fit a model on at most ``rows`` of the ``graded`` documents (doc_id, grade); None without any.

    The sample depends on the ids alone.  It is small enough to send to every task, so the texts
    are picked where they lie and only their feature hashes reach the driver.
    """
    sample = graded.groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    fields = [T.StructField("features", T.BinaryType())]
    found = map_texts(picked, fields, lambda: lambda text: (text_features(text).tobytes(),), keep_text=False).collect()
    if not found:
        return None
    found.sort(key=lambda r: r["doc_id"])
    return fit_grades([np.frombuffer(r["features"], np.int32) for r in found], np.array([r["grade"] for r in found]))


def grade_documents(documents: DataFrame, model: GradeModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``expected_grade``, ``good`` (chance of the best grade) and ``kept`` to documents with a text.

    Null and empty texts are graded like any other, on having no words.  Without a model every
    document is kept and its grades are null.
    """
    fields = [T.StructField("expected_grade", T.DoubleType()), T.StructField("good", T.DoubleType()),
              T.StructField("kept", T.BooleanType())]

    def one(text: bytes) -> tuple:
        if model is None:
            return None, None, True
        above = model.above(text_features(text))
        return float(above.sum()), float(above[-1]), bool(above[-1] >= keep_from)

    return map_texts(documents, fields, lambda: one)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and keep decision of every document, by a model fitted on the labels table."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    model = fit_on_documents(documents, grades_of(spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")))
    return grade_documents(documents, model).drop("text")
