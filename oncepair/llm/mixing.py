"""Mixing sources to target weights.

The mix is a sequence of slots, each filled with one block of a source's words.
Golden-ratio points, which spread evenly over any stretch of the sequence, are
mapped through the cumulative target shares to say which source fills a slot.
The n-th slot of a source takes the n-th block of its documents, shuffled and
laid end to end, and starts over when they run out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncepair.llm.ordering import bucket_count, running_total
from oncepair.llm.saved import saved

WORD = r"[^\x20\x09-\x0D]+"
# Fewer slots would let a source miss its share by a noticeable part; longer
# blocks would put too much of one source in a row.
LEAST_SLOTS = 65_536
LONGEST_BLOCK = 4_096
SLOTS_PER_BUCKET = 1 << 16
# Sources are named in a recipe; their totals are handled on the driver.
MOST_SOURCES = 100_000


def target_sizes(sizes: list[int], weights: list[float], repeats: float) -> list[float]:
    """Share the sum of all sizes by weight, at most `repeats` times each size.

    What a full source cannot take goes to the others by weight, until none is
    above its limit.
    """
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / (sum(weights[i] for i in open_) or 1)
        full = [i for i in open_ if unit * weights[i] > repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def slot_schedule(spark, shares: list[float], slots: int) -> DataFrame:
    """Columns slot, source_no and block: the source of every slot, and how many it had before."""
    bounds = np.cumsum(shares)[:-1] / sum(shares)

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        # Multiples of the golden ratio's fraction, kept in 64 bits.
        turns = slot.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        points = (turns >> np.uint64(11)).astype(np.float64) / 2**53
        return pd.Series(np.searchsorted(bounds, points, side="right"), dtype="int32")

    plan = spark.range(slots).select(
        F.col("id").alias("slot"), source_of("id").alias("source_no"), F.lit(1).alias("one"))
    return running_total(plan, "block", "one", F.floor(F.col("slot") / SLOTS_PER_BUCKET),
                         ["slot"], ["source_no"]).drop("one")


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]],
        repeats: int = 3, doc_id: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """Fill the mix with pieces of documents.

    `weigh` gets the sources in code point order, null last, and returns their
    weights. One row for each piece: row (unique to each document), doc_id,
    size (its document's words), source_size and target (words of its source,
    there and wanted), start (words of its source that come before the document),
    copy (0 for the first time the document is used), first_word and words (the
    piece), slot. The last block of a source ends at its target, so it gets exactly
    that many words, rounded; the few slots that the schedule lacks for that
    follow at its end. A document of which nothing is taken has one row with 0
    words and null slot; this holds for null and empty texts. Repeated rows are
    documents of their own. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(doc_id, text).alias("shuffled"),
        F.monotonically_increasing_id().alias("row")), "mixing")
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("docs")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = target_sizes(sizes, weigh([r["source"] for r in totals]), repeats)
    length = min(LONGEST_BLOCK, max(1, sum(sizes) // LEAST_SLOTS))
    slots = -(-sum(sizes) // length)

    named = spark.createDataFrame(
        [(i, r["source"], s, t, round(t)) for i, (r, s, t) in enumerate(zip(totals, sizes, targets))],
        "source_no int, source string, source_size long, target double, wanted long")
    placed = running_total(
        sized.join(F.broadcast(named), sized["source"].eqNullSafe(named["source"]))
        .drop("source"), "start", "size",
        F.pmod("shuffled", F.lit(bucket_count(sum(r["docs"] for r in totals)))),
        ["shuffled", "row"], ["source_no"])

    # Where each use of a document lies in the endless repetition of its source.
    copies = placed.withColumn("copy", F.explode_outer(F.when(
        (F.col("size") > 0) & (F.col("start") < F.col("wanted")),
        F.sequence(F.lit(0), F.floor((F.col("wanted") - F.col("start") - 1) / F.col("source_size")).cast("int")))))
    copies = (copies.withColumn("from", F.col("start") + F.col("copy") * F.col("source_size"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), "wanted")))
    pieces = copies.withColumn("block", F.explode_outer(F.when(
        F.col("copy").isNotNull(),
        F.sequence(F.floor(F.col("from") / length), F.floor((F.col("to") - 1) / length)))))
    first = F.greatest("from", F.col("block") * length)
    last = F.least("to", (F.col("block") + 1) * length)
    schedule = (slot_schedule(spark, targets, slots) if slots
                else spark.createDataFrame([], "slot long, source_no int, block long"))
    found = pieces.join(schedule, ["source_no", "block"], "left")
    # Slots beyond the schedule, for the blocks that a source still lacks.
    late = F.lit(slots) + F.col("block") * len(totals) + F.col("source_no")
    return found.select(
        "row", "doc_id", "size", "source_size", "target", "start", "copy",
        (first - F.col("from")).alias("first_word"),
        F.coalesce(last - first, F.lit(0)).alias("words"),
        F.when(F.col("block").isNotNull(), F.coalesce("slot", late)).alias("slot"))


def words_taken(pieces: DataFrame) -> DataFrame:
    """One row for each document: its words in the mix, and where the schedule puts them.

    Columns doc_id, size, source_size, target, taken, start, first_slot (null if
    nothing is taken) and slots, the number of slots that hold a part of it.
    """
    return (pieces.groupBy("row", "doc_id", "size", "source_size", "target", "start")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"),
                 F.count_distinct("slot").alias("slots"))
            .select("doc_id", "size", "source_size", "target", "taken", "start", "first_slot", "slots"))
