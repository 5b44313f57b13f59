"""Mixes sources to target word counts by entropy balancing.

Each document gets a rate, the number of copies the mix should hold on average.  Among all rates
that give every source its target, the mix takes those closest in entropy to "every document
once", with no rate above ``max_copies``.  Such rates are exponentially tilted by document size,
with one multiplier for each source, and the multipliers solve a convex problem whose slope is the
gap between taken and wanted words.  Newton steps find them: each is one aggregation over counts
of documents by source and size, kept inside a shrinking bracket.

Rates are then rounded to whole copies.  Every document keeps the whole part of its rate; the rest
of a source's target is filled with one more copy each, in an order drawn by the documents' hashes
so that larger fractions come earlier.  What does not fit is passed over and smaller documents get
their turn, so a source ends within a few words of its target.

All steps are DataFrame expressions, and equal inputs give equal mixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecat.llm.texts import read_documents, stored

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and the most copies of one document.
MIX_SHARE, MAX_COPIES = 1.5, 2
#: Newton steps stop at this relative gap.
TOLERANCE = 1e-9
#: Slices of the drawing order that are summed before one slice is looked at row by row.
SLICES = 1 << 14
#: How often documents passed over make room for smaller ones.
FILL_TURNS = 4


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_key() -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def sizes_of(documents: DataFrame, *more: Column) -> DataFrame:
    """What the mix needs to know of each document: ``doc_id``, ``text_hash``, ``key`` (source) and ``size`` in words."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), source_key().alias("key"),
                            word_count().alias("size"), *more)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source.

    Targets follow the weights, but none exceeds ``max_copies`` times its source; what is cut off
    goes to the others by weight.  So all targets are their weight times one common level, or the
    source's limit where that is lower.
    """
    every = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.col("key") == "", "key"))
    # one row for each source
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).select(
        "key", "source_size", F.element_at(F.array(*map(F.lit, weights)), (number - 1) % len(weights) + 1).alias("weight"),
        (F.sum("source_size").over(every) * mix_share).alias("total"), (F.col("source_size") * max_copies).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    limited = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.col("total") - limited) / rest)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    level = open_level.over(every)["level"]
    return levels.select("key", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(
        level * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def rate(max_copies: int) -> Column:
    """Copies of a document on average, from its ``size`` and its source's ``tilt`` and ``mean_size``."""
    tilted = F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size"))
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(max_copies / (1 + (max_copies - 1) * tilted))


def _newton(counts: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """One step: sum the words each source would get, and move its multiplier by gap over slope."""
    got = F.col("size") * F.col("n") * F.col("rate")
    slope = got * F.col("size") / F.col("mean_size") * (1 - F.col("rate") / max_copies)
    sums = counts.join(state.where("NOT full"), "key").withColumn("rate", rate(max_copies)).groupBy("key").agg(
        F.sum(got).alias("got"), F.sum(slope).alias("slope"))
    low = F.when(F.col("got") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("got") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
    step = F.col("tilt") + (F.col("target") - F.col("got")) / F.col("slope")
    moved = state.join(sums, "key", "left").withColumns({"low": low, "high": high}).withColumn(
        "tilt", F.when(F.col("got").isNull(), F.col("tilt")).when((step > F.col("low")) & (step < F.col("high")), step)
        .otherwise((F.col("low") + F.col("high")) / 2))
    gap = F.coalesce(F.abs(F.col("got") - F.col("target")) / F.col("target"), F.lit(0.0))
    return moved.withColumn("gap", gap).drop("got", "slope")


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``tilt``, ``mean_size`` and ``full`` (all at ``max_copies``) to its target."""
    counts = stored(sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "size-counts")
    means = counts.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    state = targets.join(means, "key", "left").withColumns({
        "full": (F.col("source_size") == 0) | (F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)),
        "tilt": F.lit(0.0), "low": F.lit(-1e6), "high": F.lit(1e6), "gap": F.lit(1.0)})
    for _ in range(40):
        state = stored(_newton(counts, _newton(counts, state, max_copies), max_copies), "multipliers")
        if (state.agg(F.max("gap")).first()[0] or 0) <= TOLERANCE:
            break
    # fewer digits than the sums are exact to, so that reruns agree
    return state.select("key", "source_size", "target", "mean_size", "full", F.round("tilt", 7).alias("tilt"))


def with_draws(rows: DataFrame, max_copies: int) -> DataFrame:
    """Add the ``whole`` part of each rate and the place (``draw``, 0 to 1) in the order for one more copy.

    Only rows that agree in id and text share a place, and are then taken or left together.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text_hash"), 11) + 0.5) / float(1 << 53)
    part = F.col("rate") - F.floor("rate")
    return rows.withColumn("rate", rate(max_copies)).withColumns({
        "whole": F.when(F.col("size") > 0, F.floor("rate")).otherwise(0),
        "draw": F.when((part > 0) & (F.col("size") > 0), chance / (chance + part))}).drop("rate")


def drawn() -> Column:
    """Whether a document gets one more copy in any turn of its source's ``turns``."""
    return F.coalesce(F.exists("turns", lambda t: (F.col("size") <= t["room"]) & (F.col("draw") < t["stop"])), F.lit(False))


def _fill(sizes: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """One turn: give one more copy each, in drawing order, to documents that fit into the room left."""
    waiting = with_draws(sizes.join(state, "key"), max_copies).where("draw IS NOT NULL AND size <= room").where(~drawn())
    waiting = waiting.select("key", "room", "size", "draw", F.floor(F.col("draw") * SLICES).alias("slice"))
    in_order = Window.partitionBy("key").orderBy("slice")
    slices = waiting.groupBy("key", "room", "slice").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(in_order))
    fits = F.when(F.col("upto") <= F.col("room"), F.col("upto"))
    edges = slices.groupBy("key").agg(F.min(F.when(F.col("upto") > F.col("room"), F.col("slice"))).alias("slice"),
                                      F.coalesce(F.max(fits), F.lit(0)).alias("before"))
    one_by_one = waiting.join(edges, ["key", "slice"]).withColumn(
        "upto", F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("draw")))
    stops = one_by_one.groupBy("key").agg(F.min(F.when(F.col("upto") > F.col("room"), F.col("draw"))).alias("stop"),
                                          F.max(fits).alias("filled"))
    turn = F.array(F.struct("room", F.coalesce("stop", F.lit(2.0)).alias("stop")))
    return state.join(edges.drop("slice"), "key", "left").join(stops, "key", "left").withColumn(
        "turns", F.concat("turns", turn)).withColumn(
        "room", F.col("room") - F.coalesce("filled", "before", F.lit(0))).drop("before", "filled", "stop")


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
             max_copies: int = MAX_COPIES) -> DataFrame:
    """What decides the copies of each source's documents, from the ``sizes_of`` all documents."""
    state = balance(sizes, source_targets(sizes, weights, mix_share, max_copies), max_copies)
    whole = with_draws(sizes.join(state, "key"), max_copies).groupBy("key").agg(
        F.sum(F.col("whole") * F.col("size")).alias("whole_words"))
    state = state.join(whole, "key").withColumns({
        "room": F.round(F.col("target") - F.col("whole_words")).cast("long"),
        "turns": F.expr("CAST(array() AS array<struct<room: bigint, stop: double>>)")}).drop("whole_words")
    for _ in range(FILL_TURNS):
        state = stored(_fill(sizes, stored(state, "mix"), max_copies), "mix")
    return state


def apply_mix(rows: DataFrame, plan: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` words to the ``sizes_of`` documents."""
    decided = with_draws(rows.join(plan, "key"), max_copies).withColumn(
        "copies", (F.col("whole") + drawn().cast("int")).cast("int"))
    return decided.withColumn("taken", F.col("copies") * F.col("size")).drop(
        "key", "text_hash", "whole", "draw", "turns", "room", "tilt", "mean_size", "full")


def mix_sources(documents: DataFrame) -> DataFrame:
    """Repeat or drop documents so that every source comes near its target.

    The result has the columns of ``documents``, with one row for each copy.  Documents without
    words are left out, documents without a source are a source of their own.
    """
    sized = sizes_of(documents, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    plan = plan_mix(stored(sized.drop("row"), "sizes"))
    copies = apply_mix(sized, plan).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    sizes = stored(sizes_of(read_documents(spark, folder)), "sizes")
    return apply_mix(sizes, plan_mix(sizes)).select("doc_id", "size", "source_size", "target", "taken", "copies")
