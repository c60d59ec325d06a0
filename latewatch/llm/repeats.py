"""Find every long passage that occurs more than once, anywhere in a corpus.

A passage of LEAST bytes is recognised by an anchor: of all runs of GRAM bytes in it, the one
with the least hash. Equal passages have equal anchors at equal places, so it is enough to
compare texts around anchors, about two in LEAST bytes. For each anchor the texts to its
right are sorted into a suffix array with the common prefixes of neighbours. A scan with a
stack yields the intervals of this array that have a prefix in common, from the longest to
the shortest. Within an interval the texts to the left tell which occurrences go on together
on that side too: these are the groups that repeat one passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.bytes import PrefixHash, mix, slices, utf8
from latewatch.llm.store import stored

LEAST = 400
GRAM = 32
#: Anchors with more different surroundings are compared by counting, not in one task.
CROWD = 20_000
HOT_SHARE = 1000


def _sliding(x: np.ndarray, width: int, best: np.ufunc, pad: int) -> np.ndarray:
    """Least (or greatest) of each `width` neighbours of x."""
    rows = np.full(-(-len(x) // width) * width, pad, np.uint64)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return best(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, at: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, PrefixHash]:
    """Places and hashes of the anchors of all passages of `least` bytes within one text."""
    hashes, none = PrefixHash(data), np.zeros(0, np.int64)
    if len(data) < least:
        return none, none.astype(np.uint64), hashes
    start, width = np.arange(len(data) - GRAM + 1), least - GRAM + 1
    gram = hashes.ranges(start, start + GRAM)
    lowest = _sliding(gram, width, np.minimum, (1 << 64) - 1)
    end = np.repeat(at[1:], np.diff(at))[: len(lowest)]
    lowest[np.arange(len(lowest)) + least > end] = 0  # would reach into the next text
    around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    place = np.flatnonzero(_sliding(around, width, np.maximum, 0) == gram)
    return place, gram[place], hashes


def _common(a: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bytes that each row (of given size) has in common with the row before it."""
    same = a[1:] == a[:-1]
    full = np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))
    return np.minimum(full, np.minimum(size[1:], size[:-1]))


def _rows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width), size


def intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(prefix length, first, last + 1) of each interval of a suffix array that shares a longer prefix than its surroundings.

    common[i] is what entries i and i + 1 share.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > length:
            longer, first = stack.pop()
            yield longer, first, i + 1
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def repeated_around(left: list[bytes], right: list[bytes], least: int = LEAST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of occurrences of an anchor that repeat at least `least` bytes.

    `left` are the texts before the anchor, backwards; `right` begin with it. Yields the
    length to the right, the members, and how far each agrees with another to the left.
    """
    order = np.array(sorted(range(len(right)), key=right.__getitem__))
    common = _common(*_rows([right[i] for i in order], max(map(len, right))))
    by_left = np.array(sorted(range(len(left)), key=left.__getitem__))
    rank = np.empty(len(left), np.int64)
    rank[by_left] = np.arange(len(left))
    shared = _common(*_rows([left[i] for i in by_left], max(1, *map(len, left))))
    # least of 1, 2, 4 ... neighbours of `shared`, so that any two ranks compare at once
    table = [shared]
    while len(table[-1]) > 1 << (len(table) - 1):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    for length, first, end in intervals(common):
        ranks = np.sort(rank[order[first:end]])
        gap = np.diff(ranks)
        level = np.frexp(gap.astype(float))[1] - 1
        both = np.empty(len(gap), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            both[at] = np.minimum(table[k][ranks[at]], table[k][ranks[at] + gap[at] - (1 << k)])
        together = both + length >= least
        if not together.any():
            continue
        edge = np.concatenate([[False], together, [False]])
        reach = np.maximum(np.append(0, np.where(together, both, 0)), np.append(np.where(together, both, 0), 0))
        for a, b in zip(np.flatnonzero(edge[1:] & ~edge[:-1]), np.flatnonzero(edge[:-1] & ~edge[1:])):
            yield length, by_left[ranks[a : b + 1]], reach[a : b + 1]


def _find_anchors(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = utf8(batch.column("text"))
            place, gram, hashes = anchors(data, at, least)
            row = np.searchsorted(at, place, side="right") - 1
            left = np.minimum(place - at[row], least - GRAM)
            right = np.minimum(at[row + 1] - place, least)
            around = mix(hashes.ranges(place - left, place + right) + (left * 4096 * 4096 + right).astype(np.uint64))
            columns = [batch.column(k).take(pa.array(row)) for k in ("k1", "k2")]
            columns += [pa.array(v.view(np.int64)) for v in (place - at[row], gram, around)]
            columns += [pa.array(v.astype(np.int32)) for v in (left, right)]
            yield pa.record_batch(columns, ["k1", "k2", "place", "gram", "around", "left", "right"])

    return find


def _cut_surroundings(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                data = text.as_py().encode()
                for w in wanted:
                    p = w["place"]
                    left = data[max(0, p - least + GRAM) : p][::-1]
                    out.append((w["gram"], w["around"], w["contexts"], left, data[p : p + least]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, kinds)]
            yield pa.record_batch(columns, ["gram", "around", "contexts", "before", "after"])

    return cut


def _compare(least: int):
    def reach(group: list[dict]) -> list[tuple[int, int, int, int]]:
        most = np.zeros((len(group), 2), np.int64)
        for length, members, left in repeated_around([g["before"] for g in group], [g["after"] for g in group], least):
            np.maximum.at(most[:, 0], members, left)
            np.maximum.at(most[:, 1], members, length)
        return [(g["gram"], g["around"], a, b) for g, (a, b) in zip(group, most.tolist()) if b]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:  # sorted by anchor, whose rows may go on in the next batch
            out = []
            for row in batch.to_pylist():
                if group and row["gram"] != group[0]["gram"]:
                    out += reach(group) if len(group) > 1 else []
                    group = []
                group.append(row)
            yield _reaches(out)
        yield _reaches(reach(group) if len(group) > 1 else [])

    return compare


def _reaches(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, kinds)], ["gram", "around", "left", "right"])


def _passages(least: int):
    """Every passage of `least` bytes around an anchor, as a hash and its place before the anchor."""

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "after", 1 << 16):
            for row in batch.to_pylist():
                text = np.frombuffer(row["before"][::-1] + row["after"], np.uint8)
                start = np.arange(max(0, len(text) - least + 1))
                before = len(row["before"]) - start
                passage = mix(PrefixHash(text).ranges(start, start + least) + before.astype(np.uint64))
                same = [pa.array(np.full(len(start), row[k]), pa.int64()) for k in ("gram", "around")]
                yield pa.record_batch([*same, pa.array(before.astype(np.int32)), pa.array(passage.view(np.int64))], ["gram", "around", "before", "passage"])

    return list_all


def _count_crowded(texts: DataFrame, least: int) -> DataFrame:
    """What `_compare` finds, for anchors with very many surroundings: by counting all passages."""
    listed = texts.mapInArrow(_passages(least), "gram long, around long, before int, passage long")
    twice = listed.groupBy("gram", "passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return listed.join(twice, ["gram", "passage"]).groupBy("gram", "around").agg(
        F.max("before").alias("left"), (least - F.min("before")).alias("right")
    )


def _with_reach(found: DataFrame, spots: DataFrame, reaches: DataFrame) -> DataFrame:
    """Give each anchor its reach `r`.

    Surroundings that hold more than one in HOT_SHARE of all repeated anchors, so fewer than
    HOT_SHARE of them, are sent to every task; their anchors then never meet in one.
    """
    reach = reaches.select("gram", "around", F.struct("left", "right").alias("r"))
    total = spots.agg(F.sum("n")).first()[0] or 0
    hot = spots.where(F.col("n") * HOT_SHARE > total).select("gram", "around")
    hot_reach = reach.join(F.broadcast(hot), ["gram", "around"], "left_semi")
    others = found.join(F.broadcast(hot), ["gram", "around"], "left_anti").join(reach, ["gram", "around"])
    return found.join(F.broadcast(hot_reach), ["gram", "around"]).unionByName(others)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data, merged = text.as_py().encode(), []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and span[0] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span[1])
                else:
                    merged.append({"start": span[0], "end": span[1]})
            edges = [0, *(edge for span in merged for edge in (span["start"], span["end"])), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), merged, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        sizes, spans, digests, kept = zip(*out)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(digests), pa.array(kept, pa.string())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept_sha256", "kept_text"])


def repeated_passages(docs: DataFrame, least: int = LEAST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes of each text that belong to a passage of `least` bytes found elsewhere too.

    Returns doc_id, n_bytes, `spans` (byte ranges, apart from each other), the SHA-256 of the
    bytes outside them, and these as text (a character cut in two becomes a mark for that). "Elsewhere" is any other place, in the same text or another row;
    passages don't cross texts. A null text is empty, and rows that repeat each other are
    copies. `least` is at least twice GRAM.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.col(key).alias("doc_id"), body.alias("text"))
    source = source.select(F.xxhash64("doc_id", "text").alias("k1"), F.hash("doc_id", "text").alias("k2"), "doc_id", "text")
    found = stored(
        source.select("k1", "k2", "text").mapInArrow(
            _find_anchors(least), "k1 long, k2 int, place long, gram long, around long, left int, right int"
        ),
        "anchors",
    )
    spots = found.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("k1", "k2", "place")).alias("at"), F.max("left").alias("left"), F.max("right").alias("right")
    )
    crowds = spots.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("all")).where("all > 1")
    spots = stored(spots.join(crowds, "gram"), "anchor-contexts")

    wanted = spots.where("contexts > 1").groupBy("at.k1", "at.k2").agg(
        F.collect_list(F.struct("at.place", "gram", "around", "contexts")).alias("wanted")  # no more than a text has anchors
    )
    texts = source.join(wanted, ["k1", "k2"]).select("text", "wanted")
    texts = stored(
        texts.mapInArrow(_cut_surroundings(least), "gram long, around long, contexts long, before binary, after binary"), "surroundings"
    )
    few = texts.where(F.col("contexts") <= CROWD).repartition("gram").sortWithinPartitions("gram")
    found_reaches = (
        few.mapInArrow(_compare(least), "gram long, around long, left int, right int")
        .unionByName(_count_crowded(texts.where(F.col("contexts") > CROWD), least))
        .unionByName(spots.where("n > 1").select("gram", "around", "left", "right"))
        .groupBy("gram", "around")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    reaches = stored(found_reaches, "reaches")
    span: Column = F.struct((F.col("place") - F.col("r.left")).alias("start"), (F.col("place") + F.col("r.right")).alias("end"))
    spans = (
        _with_reach(found.select("k1", "k2", "place", "gram", "around"), spots, reaches)
        .groupBy("k1", "k2")
        .agg(F.collect_set(span).alias("spans"))  # no more than a text has anchors
    )
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.join(spans, ["k1", "k2"], "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string, kept_text string"
    )
