"""Find documents that hold passages of a benchmark, edited ones too.

Seeds are the benchmark's three-word phrases, so that a copy is noticed as long as an edit
left three of its words in a row anywhere. Phrases that few items have are seeds on their
own. A common one, such as "one of the", would suggest most items wherever it occurs, so it
counts only together with another common one at the same distance as in the item. Where a
seed occurs in a document, the item is aligned with the words around it (Smith-Waterman over words): the score is the
share of the item that the passage repeats, less what was changed. A long item can also
be quoted in part: a passage worth PASSAGE_WORDS unchanged words counts, whatever its share.

The benchmark is taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from latewatch.llm.bytes import Words, mix, slices

PHRASE = 3
#: A phrase that occurs more often than this in a block of items is common.
RARE = 16
#: Words from one common phrase to the next one that may confirm it.
APART = range(PHRASE, 3 * PHRASE)
PASSAGE_WORDS = 13
BLOCK_CHARACTERS = 32_000_000
MISMATCH = 0.5
GAP = 0.5
#: Cells of the alignment tables that are computed together.
CELLS = 1 << 20


class _Items:
    """A block of benchmark items: word hashes and phrases of each."""

    def __init__(self, ids: list, texts: list[str]):
        words = Words(pa.array(texts, pa.string()))
        phrase, whole = words.ngrams(PHRASE)
        self.ids, self.first, self.words = ids, words.first, words.hash
        self.at = np.flatnonzero(whole)
        self.phrase = phrase[self.at]

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All seeds in order, the word at which each begins, and the common phrases in order."""
        # items with equal texts are one here: all of them are to be found
        first = {self.words[a:b].tobytes(): a for a, b in zip(self.first[-2::-1].tolist(), self.first[:0:-1].tolist())}
        once = np.isin(self.first[np.searchsorted(self.first, self.at, side="right") - 1], list(first.values()))
        phrases, many = np.unique(self.phrase[once], return_counts=True)
        common = phrases[many > RARE]
        is_common = np.isin(self.phrase, common)
        pairs, pair_at = _pairs(self.phrase[is_common], self.at[is_common], self.first)
        seeds, at = np.concatenate([self.phrase[~is_common], pairs]), np.concatenate([self.at[~is_common], pair_at])
        order = np.argsort(seeds, kind="stable")
        return seeds[order], at[order], common


def _pairs(phrase: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two phrases and their distance, for phrases APART in one text, and where the first begins.

    `at` rises; `first` is the first word of each text.
    """
    text = np.searchsorted(first, at, side="right")
    hashes, places = [phrase[:0]], [at[:0]]
    for apart in APART:
        other = np.searchsorted(at, at + apart)
        found = np.flatnonzero(other < len(at))
        found = found[(at[other[found]] == at[found] + apart) & (text[other[found]] == text[found])]
        hashes.append(mix(mix(phrase[found] + np.uint64(apart)) + phrase[other[found]]))
        places.append(at[found])
    return np.concatenate(hashes), np.concatenate(places)


class _Lookup:
    """Places of many hashes in a sorted list; a bit table turns most away at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 22, bool)
        self.seen[keys >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in `hashes`, position in the keys) of every match."""
        near = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        low = np.searchsorted(self.keys, hashes[near], "left")
        many = np.searchsorted(self.keys, hashes[near], "right") - low
        offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(near, many), np.repeat(low, many) + offset


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: score, and word after its end.

    Rows are padded, items with 0 and windows with 1. A common word counts 1, another
    one MISMATCH less, a word left out or added GAP less.
    """
    n, width = windows.shape
    row = np.zeros((n, width + 1), np.float32)
    best, end = np.zeros(n, np.float32), np.zeros(n, np.int64)
    slope = np.arange(width + 1, dtype=np.float32) * GAP
    for word in items.T:
        step = np.where(windows == word[:, None], np.float32(1), np.float32(-MISMATCH))
        new = np.maximum(row - GAP, 0)
        np.maximum(new[:, 1:], row[:, :-1] + step, out=new[:, 1:])
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        top = row.argmax(axis=1)
        value = row[np.arange(n), top]
        better = value > best
        best, end = np.where(better, value, best), np.where(better, top, end)
    return best, end


def _padded(values: np.ndarray, start: np.ndarray, end: np.ndarray, pad: int) -> np.ndarray:
    places = start[:, None] + np.arange((end - start).max())
    inside = places < end[:, None]
    return np.where(inside, values[np.minimum(places, len(values) - 1)], np.uint64(pad))


def _copies(
    words: Words, items: _Items, seeds: _Lookup, seed_word: np.ndarray, common: _Lookup, threshold: float
) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item, score, first word, last word + 1) of each copy among the alignments that seeds suggest."""
    phrase, whole = words.ngrams(PHRASE)
    phrase, places = phrase[whole], np.flatnonzero(whole)
    often = common.find(phrase)[0]
    pairs, pair_at = _pairs(phrase[often], places[often], words.first)
    at, seed = seeds.find(np.concatenate([phrase, pairs]))
    at = np.concatenate([places, pair_at])[at]
    if not len(at):
        return
    row = np.searchsorted(words.first, at, side="right") - 1
    item = np.searchsorted(items.first, seed_word[seed], side="right") - 1
    size = items.first[item + 1] - items.first[item]
    slack = size // 4 + 2
    begin = at - (seed_word[seed] - items.first[item])  # where the item would begin, were it unchanged
    # seeds of one copy suggest nearly the same beginning; windows reach further than they differ
    _, one = np.unique(np.column_stack([row, item, begin // slack]), axis=0, return_index=True)
    one = one[np.argsort(size[one], kind="stable")]
    row, item, size, slack, begin = (x[one] for x in (row, item, size, slack, begin))
    start = np.maximum(begin - 2 * slack, words.first[row])
    stop = np.minimum(begin + size + 2 * slack, words.first[row + 1])
    k = 0
    while k < len(row):
        n = k + 1
        while n < len(row) and (n - k) * int(size[n] * 2 + 10) < CELLS and n - k < 4096:
            n += 1
        own, text = slice(k, n), (words.hash, start[k:n], stop[k:n])
        a = _padded(items.words, items.first[item[own]], items.first[item[own] + 1], 0)
        b = _padded(*text, 1)
        score, end = align(a, b)
        share = score / size[own]
        copy = np.flatnonzero((share >= threshold) | (score >= PASSAGE_WORDS))
        if len(copy):
            _, back = align(a[copy, ::-1], b[copy, ::-1])
            own = k + copy
            first = start[own] + b.shape[1] - back - words.first[row[own]]
            last = start[own] + end[copy] - words.first[row[own]]
            yield from zip(row[own].tolist(), item[own].tolist(), share[copy].tolist(), first.tolist(), last.tolist())
        k = n


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[_Items]:
    items = benchmark.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        if rows:
            yield _Items([r[0] for r in rows], [r[1] for r in rows])


def find_copies(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents and benchmark items of which they hold a copy, with its best alignment.

    A copy scores `threshold` at least, or is worth PASSAGE_WORDS unchanged words. Returns
    doc_id, item_id, score (1 for an unchanged copy of the whole item), and the copy's first
    word and last word + 1 in the document. Null and empty texts hold nothing and items of
    fewer than three words are never found, as chance would repeat them everywhere.
    """
    source = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[key].dataType), T.StructField("item_id", benchmark.schema[item].dataType)]
    )
    schema = schema.add("score", "double").add("first_word", "long").add("end_word", "long")
    found = [_find_block(source, items, schema, threshold) for items in _blocks(benchmark, item, item_text)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def _find_block(source: DataFrame, items: _Items, schema: T.StructType, threshold: float) -> DataFrame:
    seed_hashes, seed_word, common_phrases = items.seeds()
    seeds, common = _Lookup(seed_hashes), _Lookup(common_phrases)
    item_type = to_arrow_type(schema["item_id"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for row, i, score, first, end in _copies(Words(batch.column("text")), items, seeds, seed_word, common, threshold):
                if (score, -first, end) > best.get((row, i), (0, 0, 0)):
                    best[row, i] = score, -first, end
            rows, which = [k[0] for k in best], [items.ids[k[1]] for k in best]
            values = list(zip(*best.values())) or [[], [], []]
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(which, item_type),
                    pa.array(values[0], pa.float64()),
                    pa.array([-v for v in values[1]], pa.int64()),
                    pa.array(values[2], pa.int64()),
                ],
                schema.names,
            )

    return source.mapInArrow(search, schema)
