"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of all rates
that give each source its target of words and none more than ``MAX_REPEATS`` copies, the
chosen ones are closest to 1 in relative entropy. They have the form
``min(MAX_REPEATS, exp(tilt * size))`` with one tilt for each source, which Newton steps on
the convex dual find. Documents of one source and size share a rate, so the steps run over
counts of sizes, not over documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from ledgerflow.llm.staging import staged

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Documents of one source and size are ranked in cells of about this many.
CELL = 256


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Share ``share`` times all words out by weight: ``source, source_size, target`` from ``source, source_size``.

    Sources take the weights in turn, in code point order with null last. No target exceeds
    ``MAX_REPEATS`` times its source; the excess goes to the others by weight. With one row
    for each source, the running sums may run in one task.
    """
    turn = F.pmod(F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)).withColumn("most", MAX_REPEATS * F.col("source_size"))
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)).cast("double"))
             / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing)))
    first_level = share * F.sum("source_size").over(everything) / F.sum("weight").over(everything)
    levels = weighed.withColumn("level", F.coalesce(level, first_level))
    # The level at the first source that can take its share holds for all after it.
    water = levels.withColumn("water", F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
    return water.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("water") * F.col("weight"), F.col("most"))).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's tilt: ``source, source_size, target, tilt``, from counts ``source, size, n`` of documents.

    ``tilt`` is null where every document takes all its copies. A Newton step that leaves the
    interval known to hold the tilt is replaced by halving that interval.
    """
    least = sizes.where("size > 0").groupBy("source").agg(F.min("size").alias("least"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    state = targets.join(least, same(targets, least), "left").drop(least["source"]).select(
        "source", "source_size", "target", F.lit(0.0).alias("tilt"),
        F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / F.col("least")).alias("low"), (F.log(F.lit(float(MAX_REPEATS))) / F.col("least")).alias("high"),
        (F.col("target") < MAX_REPEATS * F.col("source_size") * (1 - TOLERANCE)).alias("open"))
    state = staged(state.withColumn("tilt", F.when(F.col("open"), F.col("tilt"))), "tilts")
    for _ in range(MAX_STEPS):
        active = state.where("open")
        if active.isEmpty():
            break
        rate = F.exp(F.col("tilt") * F.col("size"))
        free = rate < MAX_REPEATS
        words = F.col("n") * F.col("size")
        sums = sizes.join(active.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s"))).groupBy("s").agg(
            F.sum(words * F.least(rate, F.lit(float(MAX_REPEATS)))).alias("got"), F.sum(F.when(free, words * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        stepped = state.join(sums, F.col("source").eqNullSafe(F.col("s")) & F.col("open"), "left")
        miss = F.col("got") - F.col("target")
        low, high = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")), F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.col("slope")
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(miss) <= TOLERANCE * F.col("target")
        state = staged(stepped.select(
            "source", "source_size", "target", F.when(F.col("open") & ~done, moved).otherwise(F.col("tilt")).alias("tilt"),
            F.when(F.col("open"), low).otherwise(F.col("low")).alias("low"), F.when(F.col("open"), high).otherwise(F.col("high")).alias("high"),
            (F.col("open") & ~done).alias("open")), "tilts")
    return state.select("source", "source_size", "target", "tilt")


def round_copies(sizes: DataFrame, tilts: DataFrame, repairs: int = 3) -> DataFrame:
    """Whole copies for each source and size: ``source, size, n, source_size, target, copies``.

    Running sums of the rates, from the largest size down, are rounded, which keeps each
    source near its target; each repair then moves one copy of the size that brings it nearest.
    """
    most = (F.col("n") * MAX_REPEATS).cast("long")
    joined = sizes.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rate = F.coalesce(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(MAX_REPEATS))), F.lit(float(MAX_REPEATS)))
    down, own = W.partitionBy("source").orderBy(F.desc("size")), W.partitionBy("source")
    rounded = joined.withColumn("expected", F.col("n") * rate).withColumn("sum", F.sum("expected").over(down))
    rounded = rounded.withColumn("copies", F.greatest(F.lit(0), F.least(most, (F.round("sum") - F.round(F.col("sum") - F.col("expected"))).cast("long"))))
    for _ in range(repairs):
        miss = F.col("target") - F.sum(F.col("size") * F.col("copies")).over(own)
        moves = rounded.withColumn("miss", miss).withColumn("by", F.when((F.col("miss") > 0) & (F.col("copies") < most), 1).when((F.col("miss") < 0) & (F.col("copies") > 0), -1))
        after = F.when(F.col("by").isNotNull() & (F.col("size") > 0), F.struct(F.abs(F.col("miss") - F.col("by") * F.col("size")).alias("left"), "size"))
        best = moves.withColumn("best", F.min(after).over(own))
        chosen = (F.col("best.size") == F.col("size")) & (F.col("best.left") < F.abs("miss"))
        rounded = best.withColumn("copies", F.col("copies") + F.when(chosen, F.col("by")).otherwise(0)).drop("miss", "by", "best")
    return rounded.select("source", "size", "n", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` needs ``doc_id, text, source``; a document's size is its number of words, 0 for a
    null text, which the mix may take or leave. ``copies`` is 0 to ``MAX_REPEATS``. Which
    documents of one source and size get the odd copies follows from a hash of ``doc_id``, so
    reruns agree; repeated rows are separate documents. Other columns are ignored.
    """
    sized = staged(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    sizes = staged(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    plan = round_copies(sizes, balance(sizes, source_targets(sources, weights, share))).select(
        F.struct(F.col("source").alias("s"), F.col("size").alias("z")).alias("group"), "n", "source_size", "target",
        F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("odd"))
    # A source or size may hold any number of documents: cells bound what is ranked together.
    cell = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / CELL))
    celled = sized.join(plan, F.col("source").eqNullSafe(F.col("group.s")) & (F.col("size") == F.col("group.z"))).withColumn("cell", cell)
    counts = celled.groupBy("source", "size", "cell").agg(F.count("*").alias("in_cell"), F.first("n").alias("n"), F.first("odd").alias("odd"))
    until = F.sum("in_cell").over(W.partitionBy("source", "size").orderBy("cell")).cast("decimal(19,0)")
    upto = lambda count: F.floor(count * F.col("odd").cast("decimal(19,0)") / F.col("n").cast("decimal(19,0)")).cast("long")
    shares = counts.withColumn("until", until).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("cell").alias("c"),
        (upto(F.col("until")) - upto(F.col("until") - F.col("in_cell"))).alias("odd_in_cell"))
    placed = celled.join(shares, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("cell") == F.col("c")))
    rank = F.row_number().over(W.partitionBy("source", "size", "cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return placed.select("doc_id", "source", "size", "source_size", "target", (F.col("each") + (rank <= F.col("odd_in_cell")).cast("int")).cast("int").alias("copies"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
