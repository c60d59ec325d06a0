"""Mix sources to wanted shares of the words, by choosing how often each document is taken.

Entropy balancing looks for the document rates that stay as close as they can to taking each
document once, while every source gives its target number of words and no document is taken
more often than allowed. The answer has the form min(limit, exp(tilt * size)), with one tilt
for each source. Newton steps find all tilts at once. Documents of a source with equal sizes
have equal rates, so the steps work on the number of documents of each size.

Rates are then turned into whole copies, from the longest documents to the shortest, so that
what is left over by the long ones is made up for by short ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.order import numbered
from latewatch.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source is balanced when its expected words are this close to its target.
NEAR_WORDS = 0.5
#: How often the words that rounding leaves over are dealt again, to ever smaller documents.
CORRECTIONS = 4


def source_targets(sources: DataFrame, limit: int = 3) -> DataFrame:
    """`sources` (weight, words) with the `target` words of each.

    The targets share all words by weight, but none exceeds `limit` times what its source
    has; what is over goes to the others by weight.
    """
    capped = F.col("words") * limit <= F.col("_level") * F.col("weight")
    level, n_capped = 0.0, None
    while True:
        now = sources.withColumn("_level", F.lit(level))
        n, total, given, open_weight = now.agg(
            F.count_if(capped), F.sum("words"), F.sum(F.when(capped, F.col("words") * limit)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if n == n_capped or not open_weight:
            target = F.least(F.col("words") * float(limit), F.col("weight") * F.lit(level))
            return sources.withColumn("target", target)
        level, n_capped = (total - (given or 0)) / open_weight, n


def balanced_rates(sizes: DataFrame, sources: DataFrame, limit: int = 3) -> DataFrame:
    """`sizes` (source, size, n) with the `rate` at which documents of each size are taken.

    `sources` has source, words, n_docs and target. Each step sums the words that the present
    tilts give and their slope, over all sources at once. A step that leaves the interval in
    which the answer lies goes to its middle instead.
    """
    held = sizes.where("size > 0").groupBy("source").agg(F.min("size").alias("least"))
    state = sources.join(held, "source").withColumn("mean", F.col("words") / F.col("n_docs"))
    share, unit = F.col("target") / F.col("words"), F.col("least") / F.col("mean")
    full = F.col("target") >= F.col("words") * limit
    state = state.select(
        "source",
        "target",
        "mean",
        full.alias("full"),
        F.when(share < 1, F.log(share) / unit).otherwise(F.lit(0.0)).alias("low"),
        F.when(share < 1, F.lit(0.0)).otherwise(math.log(limit) / unit).alias("high"),
        F.lit(0.0).alias("tilt"),
        full.alias("done"),
    )
    state = stored(state, "tilts")
    exponent = F.col("tilt") * F.col("size") / F.col("mean")
    free = exponent < math.log(limit)
    rate = F.when(free, F.exp(exponent)).otherwise(float(limit))
    given = F.col("n") * F.col("size") * rate
    slope = F.when(free, given * F.col("size") / F.col("mean")).otherwise(0.0)
    while state.where("not done").limit(1).count():
        found = sizes.where("size > 0").join(state, "source").groupBy(state.columns).agg(F.sum(given).alias("given"), F.sum(slope).alias("slope"))
        over = F.col("given") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        # Newton's step for the logarithm of the words, which a tilt changes almost evenly
        step = F.col("tilt") + F.try_divide(F.log(F.try_divide("target", "given")) * F.col("given"), F.col("slope"))
        near = (F.abs(F.col("given") - F.col("target")) < NEAR_WORDS) | (F.col("high") - F.col("low") < 1e-15 * F.abs("tilt"))
        done = F.col("done") | near
        found = found.withColumns({"low": low, "high": high, "_step": step, "done": done, "_was": F.col("tilt")})
        inside = (F.col("_step") > F.col("low")) & (F.col("_step") < F.col("high"))
        tilt = F.when(F.col("done"), F.col("_was")).when(inside, F.col("_step")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(found.withColumn("tilt", tilt).select(state.columns), "tilts")
    balanced = sizes.join(state.select("source", "mean", "tilt", "full", "target"), "source", "left")
    return balanced.select(*sizes.columns, "target", F.when(F.col("full"), float(limit)).when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def whole_copies(rates: DataFrame, limit: int = 3) -> DataFrame:
    """`rates` (source, size, n, rate, target) with the whole `copies` that all n documents get together.

    Sums run from large sizes to small ones. A source has few sizes: the square root of twice
    its words at most.
    """
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("source")
    most = F.col("n") * limit
    wanted = F.col("n") * F.col("rate")
    before = F.coalesce(F.sum(wanted).over(larger), F.lit(0.0))
    out = rates.withColumn("copies", F.least(most, F.floor(before + wanted + 0.5) - F.floor(before + 0.5)))
    for _ in range(CORRECTIONS):
        left = F.coalesce("target", F.lit(0.0)) - F.sum(F.col("copies") * F.col("size")).over(everything)
        out = out.withColumn("_left", left)
        room = F.when(F.col("_left") > 0, most - F.col("copies")).otherwise(F.col("copies"))
        room = F.when((F.col("size") > 0) & (F.col("size") <= F.abs("_left")), room).otherwise(0)
        out = out.withColumn("_room", room)
        rest = F.abs("_left") - F.coalesce(F.sum(F.col("_room") * F.col("size")).over(larger), F.lit(0))
        more = F.greatest(F.lit(0), F.least("_room", F.floor(F.try_divide(rest, F.col("size")))))
        out = out.withColumn("copies", F.col("copies") + F.signum("_left").cast("int") * F.coalesce(more, F.lit(0)))
    return out.select(*rates.columns, "copies")


def mix_sources(docs: DataFrame, weights: Sequence[int], limit: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """doc_id, size, source_size, target, copies and taken of each document.

    Sources, by code point with null last, get the `weights` in turn, again and again. `size`
    counts a text's words (null: 0), `taken` is copies times size. A source's taken words
    differ from its target by less than its documents' sizes allow to even out. Which of
    equally long documents is taken once more depends on a hash of its id alone; rows that
    repeat an id count each. A document without words is never taken. Other columns of `docs`
    don't matter, and no rows give no rows.
    """
    # a name that is never null and sorts as wanted
    name = F.col(source).cast("string")
    named = F.struct(name.isNull().alias("missing"), F.coalesce(name, F.lit("")).alias("name"))
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    measured = stored(docs.select(F.col(key).alias("doc_id"), named.alias("source"), size.alias("size")), "document-sizes")
    sizes = stored(measured.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("n_docs")), "sources")
    turn = F.col("_turn") % len(weights) + 1
    weighed = numbered(totals, [], ["source"], "_turn").withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    targets = stored(source_targets(weighed.drop("_turn"), limit), "targets")

    copies = stored(whole_copies(balanced_rates(sizes, targets, limit), limit), "copies")
    placed = numbered(measured, ["source", "size"], [F.xxhash64("doc_id"), "doc_id"], "_place")
    given = F.when(F.col("size") > 0, F.floor(F.col("copies") / F.col("n")) + (F.col("_place") < F.col("copies") % F.col("n")).cast("int")).otherwise(0)
    mixed = placed.join(copies.select("source", "size", "n", "copies"), ["source", "size"]).withColumn("copies", given)
    mixed = mixed.join(targets.select("source", F.col("words").alias("source_size"), "target"), "source")
    return mixed.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
