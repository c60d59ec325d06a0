"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for a packing, and there are no more of them than tokens in a
sequence. Spark counts the pieces of each length; the plan is made on those counts by
minimum bin slack: the largest piece left opens a sequence, subset sums over the
lengths left find the fullest way to complete it, and that combination is used as often
as the counts allow. Spark then numbers the pieces of each length and gives each its
place in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewatch.llm.bytes import slices
from latewatch.llm.store import stored

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
PIECES_PER_NUMBERING_TASK = 200_000


#: A run of white space from which on a text is left to the slower of two equal encoders.
LONG_GAP = 50_000


@cache
def byte_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level tokenizer `byte_bpe_50k` in `folder`, loaded once per process."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@cache
def _steady_tokenizer(folder: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """The ids that `byte_bpe_50k.json` gives a text; the name of its added token counts as that token.

    `tiktoken` finds the same ids several times faster, but its pattern matcher breaks off at
    hundreds of thousands of blanks in a row.
    """
    if len(text) >= LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
        return _steady_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return byte_tokenizer(folder).encode(text, allowed_special="all")


def token_pieces(
    docs: DataFrame, vocabularies: str, key: str = "doc_id", text: str = "text", length: int = 1024, with_ids: bool = True
) -> DataFrame:
    """Each document's token ids and an end mark, in pieces of at most `length` ids.

    A long document is cut so that only its first piece may be shorter than `length`.
    `vocabularies` is the folder of the tokenizer's files. A null or empty text is the end mark alone. `ids` is null unless `with_ids`.
    """
    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField("doc_id", key_type)]).add("piece", "integer").add("start", "long").add("length", "long")
    schema = schema.add("ids_crc32", "long").add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, piece, start, size, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(batch.column("text")):
                tokens = np.array([*token_ids(value.as_py() or "", vocabularies), END_OF_DOCUMENT], "<u4")
                cuts = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(tokens[a:b].tobytes()))
                    ids.append(tokens[a:b].astype(np.int32) if with_ids else None)
            columns = [batch.column("key").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, size, crc)] + [pa.array(ids, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def _fullest(counts: Mapping[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as it is there, whose sum comes closest to `room`."""
    mask, reachable, steps = (1 << (room + 1)) - 1, 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, block = min(counts[size], room // size), 1
        while left:
            take = min(block, left)
            steps.append((reachable, size, take))
            reachable |= (reachable << (size * take)) & mask
            left, block = left - take, block * 2
        if reachable >> room & 1:
            break
    at, chosen = reachable.bit_length() - 1, []
    for before, size, take in reversed(steps):
        if not before >> at & 1:
            chosen += [size] * take
            at -= size * take
    return chosen


def plan(counts: Mapping[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """(piece length, first rank, last rank + 1, first sequence, offset) of each slot of the plan."""
    left = {s: n for s, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    slots, sequence = [], 0
    while left:
        largest = max(left)
        rest = dict(left)
        rest[largest] -= 1
        items = [largest, *_fullest({s: n for s, n in rest.items() if n}, length - largest)]
        times = min(left[s] // items.count(s) for s in set(items))
        offset = 0
        for size in items:
            slots.append((size, used[size], used[size] + times, sequence, offset))
            used[size] += times
            left[size] -= times
            offset += size
        left = {s: n for s, n in left.items() if n}
        sequence += times
    return slots


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Give each piece a `sequence_id` and its `offset` there; offsets leave no gaps.

    `pieces` is read three times, so pass a stored table. Numbering the pieces of one
    length is spread over as many tasks as there are pieces for, by a hash of the key. Each
    task holds its pieces in memory, so leave their ids out.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    parts = 1 + sum(counts.values()) // PIECES_PER_NUMBERING_TASK
    slots = spark.createDataFrame(
        plan(counts, length), "_length long, _from long, _to long, _sequence long, offset long"
    )
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (
        parted.groupBy("length", "_part")
        .count()
        .select(
            F.col("length").alias("_of"),
            F.col("_part").alias("_of_part"),
            (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before"),
        )
    )
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        parted.withColumn("_place", F.row_number().over(order) - 1)
        .join(before, (F.col("length") == F.col("_of")) & (F.col("_part") == F.col("_of_part")))
        .withColumn("_rank", F.col("_before") + F.col("_place"))
    )
    # the plan has a few slots per length, whatever the number of pieces
    slot = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(slots), slot).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, vocabularies: str, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and pack all of them.

    Places are given to pieces without their ids, which are joined to them row by row.
    """
    pieces = token_pieces(docs, vocabularies, length=length, with_ids=with_ids)
    if not with_ids:
        return pack(stored(pieces, "token-pieces"), length)
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    return pack(rows.drop("ids"), length).join(rows.select("_row", "ids"), "_row").select(*pieces.columns, "sequence_id", "offset")
