"""Removes passages that an earlier document already has, word for word.

A word goes when it lies in a window of 50 words whose sequence also starts in a document with a
smaller id.  The search narrows down in steps, so that only recurring text is ever compared:

1. Every text names some of its 20-word phrases, chosen by their hashes alone: any two equal
   windows name the same phrase.  Whole copies of a text count as one text from here on.
2. Phrases named by several documents are confirmed as recurring, and their words are read from
   the first document that has them.
3. All documents are dealt into shards.  Each shard compiles the recurring phrases that its texts
   named into an Aho-Corasick automaton and streams its documents through it, which finds every
   place of every phrase.  A phrase reaches a shard once, however many documents have it.
4. The windows around those places are compared by 96-bit hashes, grouped to the smallest
   document that has them.  Later documents lose the words these windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from ahocorasick import KEY_SEQUENCE, STORE_INTS, Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from tilecat.llm.texts import ROWS_AT_ONCE, map_texts, read_documents, stored, unused_name, without

WINDOW = 50
PHRASE = 20
#: Texts that share one automaton, on average.
SHARD_TEXTS = 400
#: Odd multipliers of the two window hashes.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def run_hashes(codes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` codes, built from runs of doubled lengths."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, width = np.zeros(n, np.uint64), 0, codes, 1
    while True:
        if length & width:
            total = total * np.uint64(pow(factor, width, 1 << 64)) + block[done:done + n]
            done += width
        if done == length:
            return total ^ (total >> np.uint64(32))
        block = block[:-width] * np.uint64(pow(factor, width, 1 << 64)) + block[width:]
        width *= 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def named_phrases(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the phrases with the least hash in some window of the text."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = run_hashes(word_codes(words), PHRASE, FACTORS[0])
    width = window - PHRASE + 1
    least = sliding(hashes, width, np.minimum)
    # a phrase is named if it is the least of any window that holds it
    edge = np.zeros(width - 1, np.uint64)
    reach = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    places = np.flatnonzero(reach == hashes)
    return hashes[places].view(np.int64), places.astype(np.int32)


def phrase_automaton(phrases: list[bytes], numbers: dict[bytes, int]) -> Automaton:
    """Finds the ends of all phrases in texts whose words are coded by ``numbers``, which gains the phrases' words."""
    automaton = Automaton(STORE_INTS, KEY_SEQUENCE)
    for phrase in phrases:
        automaton.add_word(tuple([numbers.setdefault(w, len(numbers) + 1) for w in phrase.split()]), 1)
    automaton.make_automaton()
    return automaton


def recurring_windows(words: list[bytes], ends: list[int], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and two hashes of the windows that hold a phrase, from the last words of the phrases found."""
    at, n = np.array(ends, np.int64), len(words) - window + 1
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(at + 1 - window, 0, n), 1)
    np.add.at(change, np.clip(at + 2 - PHRASE, 0, n), -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    codes = word_codes(words)
    first, second = (run_hashes(codes, window, f)[starts] for f in FACTORS)
    return starts.astype(np.int32), first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _stream_shard(window: int):
    """Windows to compare in the texts of one shard (doc_id, text_hash, text), given its phrases and the copies to skip."""
    names = ["doc_id", "text_hash", "place", "first", "second"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = [pa.table([pa.array([], t) for t in types], names=names)]
        numbers: dict[bytes, int] = {}
        phrases = known["phrase_words"].cast(pa.binary()).drop_null().to_pylist()
        if not phrases:
            return found[0]
        automaton = phrase_automaton(phrases, numbers)
        seen = set(zip(known["doc_id"].to_pylist(), known["text_hash"].to_pylist()))
        for batch in texts.select(["doc_id", "text_hash", "text"]).to_batches(ROWS_AT_ONCE):
            for doc_id, text_hash, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2).cast(pa.binary())):
                if (doc_id, text_hash) in seen:
                    continue
                seen.add((doc_id, text_hash))
                words = text.as_py().split()
                ends = [end for end, _ in automaton.iter(tuple([numbers.get(w, 0) for w in words]))]
                if ends and len(words) >= window:
                    windows = recurring_windows(words, ends, window)
                    n = len(windows[0])
                    found.append(pa.table([pa.array(np.full(n, doc_id)), pa.array(np.full(n, text_hash)),
                                           *map(pa.array, windows)], names=names))
        return pa.concat_tables(found)
    return run


def _phrase_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of phrases (``named``: hash and first word) of each text, joined by a space."""
    for batch in batches:
        for text, named in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            words = text.as_py().split()
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["phrase"] for p in named], pa.int64()),
                 pa.array([b" ".join(words[p["place"]:p["place"] + PHRASE]) for p in named], pa.binary()).cast(pa.string())],
                names=["phrase", "phrase_words"])


def repeated_places(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents (``doc_id``, ``text``) repeat an earlier one: ``doc_id``, ``text_hash``, ``places``.

    ``places`` are the first words of the repeated windows; null means every window of the text.
    """
    fields = [T.StructField("text_hash", T.LongType()), T.StructField("text_check", T.LongType()),
              T.StructField("phrases", T.ArrayType(T.LongType())), T.StructField("places", T.ArrayType(T.IntegerType()))]

    def one(text: bytes) -> tuple:
        phrases, places = named_phrases(text.split(), window)
        checks = (np.array([xxh64_intdigest(text, s) for s in (42, 1)], np.uint64)).view(np.int64)
        return int(checks[0]), int(checks[1]), phrases, places

    named = map_texts(documents.where("doc_id IS NOT NULL"), fields, lambda: one, keep_text=False)
    named = stored(named.where("size(phrases) > 0"), "phrases")

    text = ["text_hash", "text_check"]
    originals = named.groupBy(*text).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = named.join(originals.where("first_id < last_id"), text).where("doc_id > first_id").select(
        "doc_id", "text_hash", F.lit(None).cast("array<int>").alias("places"))

    once = stored(named.groupBy(*text).agg(F.min("doc_id").alias("doc_id"), F.first("phrases").alias("phrases"),
                                           F.first("places").alias("places")), "texts-once")
    shards = once.count() // SHARD_TEXTS + 1
    shard = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(shards)).alias("shard")
    each = once.select("doc_id", "text_hash", F.explode(F.arrays_zip("phrases", "places")).alias("p")).select(
        "doc_id", "text_hash", F.col("p.phrases").alias("phrase"), F.col("p.places").alias("place"))
    recurring = each.groupBy("phrase").agg(F.min(F.struct("doc_id", "text_hash", "place")).alias("from"),
                                           F.max("doc_id").alias("high")).where("from.doc_id < high")
    sources = recurring.groupBy("from.doc_id", "from.text_hash").agg(
        F.collect_list(F.struct("phrase", "from.place")).alias("named"))

    texts = documents.where(F.col("doc_id").isNotNull() & (F.length("text") >= 2 * window - 1)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    phrases = stored(texts.join(sources, ["doc_id", "text_hash"]).select("text", "named").mapInArrow(
        _phrase_words, "phrase long, phrase_words string").dropDuplicates(["phrase"]), "phrases-found")
    known = each.select(shard, "phrase").distinct().join(phrases, "phrase").select(
        "shard", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("text_hash"), "phrase_words").union(
        copies.select(shard, "doc_id", "text_hash", F.lit(None).cast("string")))
    windows = stored(texts.select(shard, "*").groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(
        _stream_shard(window), "doc_id long, text_hash long, place int, first long, second int"), "windows")
    earliest = windows.groupBy("first", "second").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    repeated = windows.join(earliest.where("low < high"), ["first", "second"]).where("doc_id > low")
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")).union(copies)


def _kept_words(words: list[bytes], places: np.ndarray, window: int) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    change[places] += 1
    change[places + window] -= 1
    return [w for w, gone in zip(words, np.cumsum(change[:-1]).tolist()) if not gone]


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with the words of repeated windows taken out of ``text``; adds ``n_words`` and ``n_removed``.

    Windows are judged on the input.  Changed texts are their kept words joined by one space,
    others stay as they are.  Null ids neither lose words nor make others lose them, rows of one
    id do not shorten each other, and null texts have no words.
    """
    rows = without(documents, ["n_words", "n_removed"])
    marks = stored(repeated_places(rows.select("doc_id", "text"), window), "repeated")
    # several rows may share id and text, and then share their mark
    marks = marks.dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.struct(F.lit(True), "places").alias(
            unused_name(rows, "mark")))
    joined = rows.join(marks, (rows["doc_id"] == marks["_id"]) & (F.xxhash64(rows["text"]) == marks["_hash"]), "left")
    columns, at = rows.columns, rows.columns.index("text")
    schema = T.StructType([*rows.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            marks = batch.column(len(columns))
            for text, mark, places in zip(batch.column(at).cast(pa.binary()).to_pylist(), marks.is_valid().to_pylist(),
                                          marks.field(1)):
                words = (text or b"").split()
                kept = words
                if mark:
                    every = np.arange(len(words) - window + 1)
                    kept = _kept_words(words, places.values.to_numpy() if places.is_valid else every, window)
                    text = b" ".join(kept)
                texts.append(text)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            own = [batch.column(i) for i in range(len(columns))]
            own[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*own, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             names=schema.names)

    return joined.select(*[rows[f"`{c}`"] for c in columns], marks[marks.columns[-1]]).mapInArrow(run, schema)


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    cleaned = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    ends = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "), "^ | $", "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(ends.cast("binary"), 256).alias("kept_sha256"))
