"""Quality rules on repetition inside a text, by a suffix array of its words.

All suffixes of a text's words are sorted by rank doubling.  Neighbours in that order share the
longest prefixes, so a suffix's longest prefix in common with a neighbour is the longest run of
words starting there that the text holds at least twice.  The union of those runs is the
repeated part of the text.  A text fails when too much of it is repeated or one run is too long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tilecat.llm.texts import map_texts, read_documents

#: Window of the basic repetition rule, in words, and the percentage of words it may cover.
WINDOW, MAX_WINDOW_PERCENT = 8, 30
#: Fewest words of an acceptable text.
MIN_WORDS = 20
#: Runs of at least this many words count as repeated.
MIN_RUN = 5
#: Largest share of a text in repeated runs, and the longest repeated run.
MAX_SHARE, MAX_RUN = 0.4, 400
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_run_words", "longest_run")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the longest run of symbols starting there that also starts elsewhere."""
    n = len(symbols)
    levels, rank, width = [symbols], symbols, 1
    while n > 1:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        order = np.argsort(pairs := rank * (n + 1) + following, kind="stable")
        ordered = pairs[order]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if steps[-1] == n - 1:
            break
        levels.append(rank)
        width *= 2
        if width >= n:
            break
    else:
        return np.zeros(n, np.int64)
    # common prefix of neighbours: the widest equal blocks first
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        block = 1 << level
        inside = np.maximum(left, right) + block <= n
        same = inside & (levels[level][np.minimum(left, n - 1)] == levels[level][np.minimum(right, n - 1)])
        common += same * block
        left += same * block
        right += same * block
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> int:
    """How many of ``n`` positions lie in the union of the runs."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def measure(text: bytes) -> tuple:
    """The values of :data:`COUNTS` for one text."""
    words = text.split()
    joined = b"".join(words)
    numbers: dict[bytes, int] = {}
    longest = longest_repeats(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    windows, runs = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= MIN_RUN)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), covered(windows, WINDOW, len(words)) if len(windows) else 0,
            covered(runs, longest[runs], len(words)) if len(runs) else 0, int(longest.max(initial=0)))


def repetition_rules(documents: DataFrame, max_share: float = MAX_SHARE, max_run: int = MAX_RUN) -> DataFrame:
    """Add the :data:`COUNTS`, ``base_failed`` and ``kept`` to documents with a text.

    ``base_failed`` marks texts of fewer than 20 words (so null and empty ones) and those with
    over 30 percent of their words in 8-word windows that the text holds twice.  ``kept`` also
    asks that repeated runs cover at most ``max_share`` of the words and none exceeds ``max_run``.
    """
    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    measured = map_texts(documents, fields, lambda: measure)
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_WINDOW_PERCENT} * n_words"
    return measured.selectExpr(
        *[f"`{c}`" for c in measured.columns if c.lower() not in ("base_failed", "kept")], f"({failed}) AS base_failed",
        f"(NOT ({failed}) AND n_run_words <= {max_share}D * n_words AND longest_run <= {max_run}) AS kept")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition counts of every document and whether the rules keep it."""
    return repetition_rules(read_documents(spark, folder).select("doc_id", "text")).drop("text")
