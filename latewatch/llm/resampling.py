"""Draw documents whose words are distributed like those of a target text.

A text's features are its runs of a few words, hashed into buckets. The share of a bucket in
the target against its share in the corpus says how much the feature speaks for the target;
a document's weight is the sum over its features. Adding Gumbel noise to the weights and
taking the highest ones draws documents with chances in proportion to their likelihood
ratio, without replacement.

Counting and weighing each read all texts once. A task joins many texts by a separator, finds
the words of all in one pass of a regular expression, and hashes them in a few numpy passes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewatch.llm.bytes import slices
from latewatch.llm.order import numbered
from latewatch.llm.store import stored

#: A byte that UTF-8 never contains.
_SEPARATOR = b"\xff"
#: Separators, and words: digits, letters and everything beyond ASCII.
_WORDS = re.compile(rb"\xff|[0-9a-z\x80-\xfe]+")
#: Words up to this many bytes are hashed together, longer ones each on its own.
_SHORT = 48


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _continued(crc: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of what `crc` stands for, followed by `size` bytes of `data` from `start` on."""
    state = ~crc
    at = np.flatnonzero((size > 0) & (size <= _SHORT))
    for k in range(_SHORT):
        if not len(at):
            break
        state[at] = _CRC[(state[at] ^ data[start[at] + k]) & np.uint32(255)] ^ (state[at] >> np.uint32(8))
        at = at[size[at] > k + 1]
    out = ~state
    for i in np.flatnonzero(size > _SHORT):
        out[i] = zlib.crc32(data[start[i] : start[i] + size[i]], int(crc[i]))
    return out


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of each feature, and the number of words of each text.

    Features are the runs of 1 to `longest` words of one text, joined by a space.
    """
    joined = _SEPARATOR.join([(t.as_py() or "").encode() for t in texts]).lower()
    found = _WORDS.findall(joined)
    size = np.fromiter(map(len, found), np.int64, len(found))
    data = np.frombuffer(b"".join(found), np.uint8)
    start = np.cumsum(size) - size
    separator = data[start] == _SEPARATOR[0]
    starts, sizes = start[~separator], size[~separator]
    # words that stand before each text's first one; texts without words share a place
    first = np.flatnonzero(separator) - np.arange(separator.sum())
    words = len(starts)
    text_of = np.searchsorted(first, np.arange(words), side="right")
    crc = np.zeros(words, np.uint32)
    space, rows, hashes = np.full(1, 32, np.uint8), [], []
    for n in range(1, longest + 1):
        if n > 1:
            crc = _continued(crc[:-1], space, np.zeros(len(crc) - 1, np.int64), np.ones(len(crc) - 1, np.int64)) if len(crc) else crc
        crc = _continued(crc, data, starts[n - 1 :], sizes[n - 1 :])
        whole = text_of[: len(crc)] == text_of[n - 1 :]
        rows.append(text_of[: len(crc)][whole])
        hashes.append(crc[whole] % np.uint32(buckets))
    return np.concatenate(rows), np.concatenate(hashes).astype(np.int64), np.bincount(text_of, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> dict[int, int]:
    """How many features of all texts fall into each bucket; there are at most `buckets` entries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(hashed_features(batch.column("text"), longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = 10_000) -> np.ndarray:
    """Thousandths, rounded down, of the log ratio of each bucket's shares in the target and the corpus.

    One more feature is counted in every bucket, so that none is without a share.
    """
    of_corpus, of_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets

    def gain(bucket: int) -> int:
        ratio = float((target.get(bucket, 0) + 1) * of_corpus) / float((corpus.get(bucket, 0) + 1) * of_target)
        return math.floor(1000 * math.log(ratio))

    return np.array([gain(b) for b in range(buckets)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of its features' gains) of each document."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[key].dataType)]).add("n_words", "long").add("n_features", "long").add("weight", "long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, bucket, words = hashed_features(batch.column("text"), longest, len(gains))
            n = np.bincount(rows, minlength=batch.num_rows)
            # sums of whole numbers this small are exact as doubles
            weight = np.bincount(rows, gains[bucket], minlength=batch.num_rows).astype(np.int64)
            yield pa.record_batch([batch.column("key"), pa.array(words), pa.array(n), pa.array(weight)], schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(weigh, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words by their likeness to `target`.

    `docs` has doc_id and text, `target` has text; other columns don't matter. Returns doc_id,
    n_words, n_features, weight, score and `rank` (from 1, null if not drawn) of every row. Of
    equal scores the smaller doc_id comes first. A null text has no words. A repeated row is
    drawn on its own, with the same noise; rows without doc_id share theirs. Without a target
    text all buckets are alike but for their share in the corpus. The draw is a function of
    `seed` and the ids, whatever the partitions.
    """
    gains = bucket_gains(bucket_counts(docs, longest=longest, buckets=buckets), bucket_counts(target, longest=longest, buckets=buckets), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = stored(weights(docs, gains, longest=longest).withColumn("score", F.col("weight") + noise), "scored-documents")
    fit = scored.where(F.col("n_words") >= least_words)
    take = fit.count() * percent // 100
    ranked = numbered(fit, [], [F.desc("score"), "doc_id"], "_place")
    rank = F.when(F.col("_place") < take, F.col("_place") + 1)
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).drop("_place").unionByName(rest)
