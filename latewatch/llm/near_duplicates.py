"""Group documents whose sets of word shingles are nearly equal.

The similarity of two documents is the share of their shingles that both have; links are
confirmed on the full sets. The steps, each a Spark job over tables that grow with the
corpus and never with the square of a group:

1. One pass takes each document's shingles and their minima under many hash functions
   (MinHash). Runs of minima form bands; of all minima the low bits stay, packed.
2. Documents with equal sets become one node. Nodes that share a band are candidates.
3. In each band the node that shares most bands with others is the centre; every node is
   compared with its most similar centre. That links a group of copies with one
   comparison for each member.
4. Nodes that share a band but are still in different groups are described by what sets them
   apart from the band's centre. What two of them can have in common at most follows from
   that, so only the few pairs that may still be similar enough are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.bytes import Words, mix, slices
from latewatch.llm.components import connected_components
from latewatch.llm.store import stored

#: A pair at 0.8 shares no band with a chance of (1 - 0.8 ** 6) ** 48, one in two million.
BAND_ROWS = 6
BANDS = 48
KEPT_BITS = 2
#: How far the estimate from packed bits may lie under the threshold: five standard errors.
MARGIN = 0.14

_HASHES = BAND_ROWS * BANDS
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, _HASHES, dtype=np.uint32)
_LOW = 0x5555555555555555


class Shingles:
    """Distinct shingles of each text of a batch, sorted, text after text."""

    def __init__(self, column: pa.Array, size: int):
        words = Words(column)
        grams, _ = words.ngrams(size)
        count = np.diff(words.first)
        # a shorter text is one shingle of all its words
        short = {n: words.ngrams(n)[0] for n in set(count[count < size].tolist()) - {0}}
        parts = []
        for a, n in zip(words.first.tolist(), count.tolist()):
            if n >= size:
                parts.append(np.unique(grams[a : a + n - size + 1]))
            else:
                parts.append(short[n][a : a + 1] if n else grams[:0])
        self.size = np.array([len(p) for p in parts], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.all = np.concatenate(parts) if parts else grams[:0]

    def keys(self) -> pa.Array:
        """16 bytes that stand for each set, null for an empty one."""
        full = np.flatnonzero(self.size)
        key = np.zeros((len(self.size), 2), np.uint64)
        if len(full):
            for i, salt in enumerate((1, 2)):
                key[full, i] = np.add.reduceat(mix(self.all ^ mix(np.full(1, salt, np.uint64))), self.start[full])
        keys = [k.tobytes() for k in key]
        return pa.array(keys, pa.binary(), mask=self.size == 0)

    def minima(self) -> np.ndarray:
        """Least value of each hash function over each set, for sets that aren't empty."""
        full = np.flatnonzero(self.size)
        folded = (self.all >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(full), _HASHES), np.uint32)
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            out[:, i] = np.minimum.reduceat((folded ^ shift) * factor, self.start[full]) if len(full) else 0
        return out


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles = Shingles(batch.column("text"), size)
            least = shingles.minima()
            bands = np.zeros((len(least), BANDS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands + least[:, i::BAND_ROWS]) + np.arange(BANDS, dtype=np.uint64)
            mixed = least * np.uint32(0x85EBCA6B)
            low = (mixed ^ (mixed >> np.uint32(15))) >> np.uint32(16 - KEPT_BITS) & np.uint32((1 << KEPT_BITS) - 1)
            slot = np.arange(_HASHES) * KEPT_BITS
            packed = np.zeros((len(least), -(-_HASHES * KEPT_BITS // 64)), np.uint64)
            for i in range(_HASHES):
                packed[:, slot[i] // 64] |= low[:, i].astype(np.uint64) << np.uint64(slot[i] % 64)

            def lists(values: np.ndarray) -> pa.Array:
                at = np.concatenate([[0], np.cumsum((shingles.size > 0) * values.shape[1])]).astype(np.int32)
                return pa.ListArray.from_arrays(at, values.view(np.int64).ravel())

            yield pa.record_batch(
                [batch.column("doc_id"), shingles.keys(), pa.array(shingles.size), lists(bands), lists(packed)],
                ["doc_id", "set_key", "n_shingles", "bands", "bits"],
            )

    return sign


def _shingle_sets(size: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles = Shingles(batch.column("text"), size)
            own = np.array([a == b for a, b in zip(shingles.keys().to_pylist(), batch.column("set_key").to_pylist())], bool)
            at = np.append(shingles.start, len(shingles.all)).astype(np.int32)
            sets = pa.ListArray.from_arrays(at, shingles.all.view(np.int64))
            yield pa.record_batch([batch.column("node"), sets], ["node", "shingles"]).filter(pa.array(own))

    return take


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from the packed bits of two sets, less what unequal minima agree on by chance."""
    words = -(-_HASHES * KEPT_BITS // 64)
    differ = sum(
        (F.bit_count(F.expr(f"(x | shiftrightunsigned(x, 1)) & {_LOW}L".replace("x", f"({a}[{i}] ^ {b}[{i}])"))) for i in range(words)),
        F.lit(0),
    )
    chance = 1 / (1 << KEPT_BITS)
    return (1 - differ / _HASHES - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    similar = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Letters A-Z count as lower case. Documents are linked if at least `percent` of their
    shingles are common; `component_id` is the smallest doc_id that links lead to, and the
    document that has it is `kept`. A text of fewer words than a shingle is one shingle; one
    without words, or null, is linked with nothing. `doc_id` is a whole number. Rows that
    repeat a doc_id are judged each by its own text. Rows without doc_id may join a group, but
    are kept only if nobody in it has an id.
    """
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = stored(
        source.mapInArrow(
            _signatures(shingle_words), "doc_id long, set_key binary, n_shingles long, bands array<long>, bits array<long>"
        ),
        "signatures",
    )
    classes = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(classes, "set_key").where("doc_id = node")

    banded = nodes.select("node", "set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    busy = stored(banded.join(shared, "band").distinct(), "shared-bands")
    bits = stored(nodes.join(busy.select("node").distinct(), "node", "left_semi").select("node", "bits"), "shared-bits")
    wanted = busy.select("node", "set_key").distinct()
    sets = stored(
        source.join(wanted, F.col("doc_id") == F.col("node"))
        .select("node", "set_key", "text")
        .mapInArrow(_shingle_sets(shingle_words), "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingle-sets",
    )

    def with_bits(pairs: DataFrame) -> DataFrame:
        return pairs.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("_x")), "a").join(
            bits.select(F.col("node").alias("b"), F.col("bits").alias("_y")), "b"
        )

    likely = estimated_similarity("_x", "_y") >= percent / 100 - MARGIN
    weight = busy.groupBy("node").agg(F.sum("crowd").alias("weight"))
    centres = busy.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("least"))).alias("c"))
    centres = stored(centres.select("band", (-F.col("c.least")).alias("centre")), "centres")
    stars = busy.join(centres, "band").where("node <> centre")
    nearest = (
        with_bits(stars.select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
        .where(likely)
        .groupBy("a")
        .agg(F.max(F.struct(estimated_similarity("_x", "_y").alias("s"), "b")).alias("c"))
        .select("a", F.col("c.b").alias("b"))
    )
    links = stored(_confirmed(nearest, sets, percent), "links")
    grouped = connected_components(links)

    placed = busy.join(grouped, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_bands = placed.join(mixed.where("low <> high").select("band"), "band").join(centres, "band")
    hubs = grouped.select(F.col("node").alias("centre"), F.col("component").alias("hub"))
    spokes = open_bands.select("node", "component", "centre").distinct().join(hubs, "centre", "left")
    around = stored(_compared_with_centres(spokes, sets, percent), "differences")
    spoke_links = around.where("linked and node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    more = _confirmed(_open_pairs(around, percent), sets, percent)
    groups = connected_components(links.unionAll(spoke_links).unionAll(more))

    labelled = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").join(groups, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _compared_with_centres(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each node and centre: how many shingles both have, and those that only the node has.

    `linked` tells whether they are similar enough; the node then counts to the centre's component.
    """
    own = sets.select("node", "shingles")
    other = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("_c"))
    compared = spokes.join(own, "node").join(other, "centre").withColumn("outer", F.array_except("shingles", "_c"))
    size = F.size("shingles")
    inner = size - F.size("outer")
    linked = 100 * inner >= percent * (size + F.size("_c") - inner)
    component = F.when(linked, F.coalesce("hub", "centre")).otherwise(F.col("component"))
    return compared.select(
        "node", "centre", component.alias("component"), linked.alias("linked"), size.alias("size"), inner.alias("inner"), "outer"
    )


def _open_pairs(around: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components around one centre that may be similar enough.

    Each node's shingles outside the centre are put in order, rarest first. Let s be the first
    one that two nodes share. They have in common at most the lesser of their `inner` counts, and
    outside the centre at most the lesser of what is left of their lists from s on (`rest`). If
    that is too little for a link, s doesn't pair them. An entry at the end of each list, with
    no rest, pairs nodes that share nothing outside the centre.
    """
    outer = around.select("node", "centre", "component", "size", "inner", F.explode("outer").alias("shingle"))
    held = outer.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("holders"))
    rarest_last = Window.partitionBy("centre", "node").orderBy(F.desc("holders"), "shingle")
    listed = outer.join(held, ["centre", "shingle"]).withColumn("rest", F.row_number().over(rarest_last)).where("holders > 1")
    columns = ["centre", "shingle", "node", "component", "size", "inner", "rest"]
    ends = around.withColumns({"shingle": F.lit(0).cast("long"), "rest": F.lit(0)})
    entries = listed.select(columns).unionAll(ends.select(columns))
    # a partner has at least `percent` of the node's size
    entries = stored(entries.where(100 * (F.col("inner") + F.col("rest")) >= percent * F.col("size")), "shared-differences")

    # pairs within the largest component at a shingle need no look
    counted = entries.groupBy("centre", "shingle", "component").count()
    largest = counted.groupBy("centre", "shingle").agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("components"))
    few = entries.join(largest.where("components > 1"), ["centre", "shingle"]).where("component <> main")
    left = few.select("centre", "shingle", *[F.col(c).alias(f"{c}_a") for c in columns[2:]])
    common = F.least("inner_a", "inner") + F.least("rest_a", "rest")
    possible = (100 + percent) * common >= percent * (F.col("size_a") + F.col("size"))
    pairs = left.join(entries, ["centre", "shingle"]).where((F.col("component_a") != F.col("component")) & possible)
    return pairs.select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct()
