"""Finds test items inside training documents through a positional inverted index.

The index holds one posting (term, document row, place) for every place where a document has a
word of some test item; each part of it is sorted by term, so a scan for rare terms skips the
lists of common ones.  A test item is looked up in windows of ten consecutive words:

1. Each window names its rarest terms.  Only their lists are read, and every posting is shifted
   by the term's place in the item, so that the words of one occurrence agree on one shift.
2. Windows whose rarest terms agree exactly may be phrases; the lists of all their words, read for
   these documents only, decide.  A run of ten agreeing words and more is an occurrence.
3. Windows whose rarest terms agree up to a few words are proximity matches: changed quotations.

Everything is a DataFrame expression.  A passage that a third of all documents share makes
postings in proportion to these documents and no pairs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.llm.texts import read_documents, stored
from tilecat.session import broadcast_if_small

#: Consecutive words of an item that make an occurrence.
WINDOW = 10
#: So many rarest terms of a window are looked up first.
RAREST = 3
#: Words by which the rarest terms of a proximity match may be out of step.
SLACK = 5
#: Shifts that are compared in one group.
GROUP = 1000

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def words_and_end(text: str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, then one empty word that marks the end."""
    inner = F.ltrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.split(F.when(inner == "", "").otherwise(F.concat(inner, F.lit(" "))),
                   "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def item_words(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words of test items (``item_id``, ``text``): ``item``, ``item_id``, ``at``, ``word`` and ``span``.

    ``item`` numbers the rows, as ids may repeat or be null; ``span`` is the length of the item's windows,
    all its words if it has fewer than ``window``.  Items without a word have no rows.
    """
    numbered = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words_and_end("text").alias("words"))
    n = F.size("words") - 1
    return stored(numbered.select("item", "item_id", F.least(n, F.lit(window)).alias("span"),
                                  F.posexplode(F.slice("words", 1, n)).alias("at", "word")).withColumn(
        "word", ascii_lower(F.col("word"))), "item-words")


def build_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The stored index of ``documents`` (``doc_id``, ``text``) for the words of ``vocabulary`` (``term``, ``word``).

    Columns are ``term``, ``row``, ``place`` and ``doc_id``.  Term -1 has one posting for each row, null and
    empty texts included, behind its last word: its place is the number of words.
    """
    ends = documents.sparkSession.createDataFrame([(-1, "")], "term long, word string")
    terms = broadcast_if_small(vocabulary.select("term", "word").union(ends).withColumn("key", F.lower("word")))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_and_end("text").alias("words"))
    places = rows.select("row", "doc_id", F.posexplode("words").alias("place", "found"))
    # lower() is fast and merges at least what ascii_lower() does, which then decides
    same = (F.lower("found") == F.col("key")) & (ascii_lower(F.col("found")) == F.col("word"))
    return stored(places.join(terms, same).select("term", "row", "place", "doc_id").sortWithinPartitions("term"), "postings")


def item_windows(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Windows that can occur: ``item``, ``first``, their rarest places ``rare`` (the rarest first).

    ``words`` have a ``term``; ``counts`` (``term``, ``n``) hold the lengths of the lists.
    """
    known = words.join(broadcast_if_small(counts), "term")
    size = F.max("at").over(Window.partitionBy("item")) + 1
    starts = F.sequence(F.greatest(F.col("at") - F.col("span") + 1, F.lit(0)), F.least("at", F.col("size") - F.col("span")))
    # an item's size comes from all its words, also those that no document has
    sizes = words.select("item", "at", size.alias("size"))
    each = known.join(sizes, ["item", "at"]).select("item", "span", "at", "n", F.explode(starts).alias("first"))
    found = each.groupBy("item", "first", "span").agg(F.array_sort(F.collect_list(F.struct("n", "at"))).alias("by_count"))
    return found.where(F.size("by_count") == F.col("span")).select(
        "item", "first", F.slice("by_count.at", 1, RAREST).alias("rare"))


def close_windows(index: DataFrame, words: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where the rarest terms of a window stand in step: ``row``, ``item``, ``first``, ``shift``, ``exact``.

    ``shift`` is the item's start in the document as its rarest term tells it.
    """
    alone = F.size("rare") == 1
    looked_up = windows.select("item", F.explode("rare").alias("at"), alone.alias("alone")).groupBy("item", "at").agg(
        F.max("alone").alias("alone")).join(words.select("item", "at", "term"), ["item", "at"])
    lists = index.join(broadcast_if_small(looked_up), "term").select(
        "row", "item", "at", "alone", (F.col("place") - F.col("at")).alias("shift"))
    # terms near the border of a group of shifts are listed on both sides
    sides = F.array_distinct(F.array(*[F.floor((F.col("shift") + d) / GROUP) for d in (-SLACK, SLACK)]))
    groups = lists.withColumn("side", F.explode(sides)).groupBy("row", "item", "side").agg(
        F.collect_list(F.struct("at", "shift")).alias("terms"), F.max("alone").alias("alone"))
    several = groups.where((F.size("terms") > 1) | F.col("alone"))
    rarest = windows.withColumn("at", F.element_at("rare", 1))
    started = several.select("row", "item", "terms", F.inline("terms")).join(broadcast_if_small(rarest), ["item", "at"])

    def in_step(slack: int) -> Column:
        return F.forall("rare", lambda at: F.exists(
            "terms", lambda t: (t["at"] == at) & (F.abs(t["shift"] - F.col("shift")) <= slack)))

    return started.where(in_step(SLACK)).select("row", "item", "first", "shift", in_step(0).alias("exact")).distinct()


def phrase_runs(index: DataFrame, words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Runs of words that a document shares with an item, as long as a window and more: ``row``, ``item``, ``start``, ``n``.

    ``candidates`` (``row``, ``item``, ``first``, ``shift``) say which windows to read in full.
    """
    spans = words.select("item", "span").distinct()
    wanted = candidates.join(broadcast_if_small(spans), "item").select(
        "row", "item", "span", "shift", F.explode(F.sequence("first", F.col("first") + F.col("span") - 1)).alias("at")).distinct()
    wanted = wanted.join(broadcast_if_small(words.select("item", "at", "term")), ["item", "at"]).withColumn(
        "place", F.col("shift") + F.col("at"))
    rows = broadcast_if_small(candidates.select("row").distinct())
    lists = index.where("term >= 0").select("row", "place", "term").join(rows, "row", "left_semi")
    agreeing = wanted.join(lists, ["row", "place", "term"])
    before = F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("place"))
    return agreeing.withColumn("run", F.col("place") - before).groupBy("row", "item", "shift", "span", "run").agg(
        F.min("place").alias("start"), F.count(F.lit(1)).alias("n")).where("n >= span").select("row", "item", "start", "n")


def mark_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document (``doc_id``, ``text``) has of the test items (``item_id``, ``text``).

    One row for each input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``item_ids``
    and ``near_item_ids``, the items with an occurrence and those with proximity matches only, as sorted
    strings.  Null texts have no words; items without an id count in ``n_hit`` and are not listed.
    """
    words = item_words(items, window)
    vocabulary = stored(words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    words = stored(words.join(broadcast_if_small(vocabulary), "word"), "item-terms")
    index = build_index(documents, vocabulary)
    lists = index.where("term >= 0")
    windows = stored(item_windows(words, lists.groupBy("term").agg(F.count(F.lit(1)).alias("n"))), "windows")
    close = stored(close_windows(lists, words, windows), "close-windows")
    runs = stored(phrase_runs(index, words, close.where("exact")), "runs")

    ids = broadcast_if_small(words.select("item", F.col("item_id").cast("string").alias("id")).distinct())
    hit = runs.select("row", F.explode(F.sequence("start", F.col("start") + F.col("n").cast("int") - 1)).alias("place"))
    hits = hit.distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    found = runs.select("row", "item", F.lit(True).alias("phrase")).union(close.select("row", "item", F.lit(False))).distinct()
    listed = found.join(ids, "item").groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("id")))).alias("item_ids"),
        F.array_sort(F.collect_set("id")).alias("all_ids"))
    none = F.array().cast("array<string>")
    texts = index.where("term = -1").select("row", "doc_id", F.col("place").cast("long").alias("n_words"))
    return texts.join(hits, "row", "left").join(listed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("all_ids", "item_ids"), none).alias("near_item_ids"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark table, with the items concerned."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    marked = mark_contaminated(read_documents(spark, folder), items)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"))
