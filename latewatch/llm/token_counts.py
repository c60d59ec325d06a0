"""How many tokens each section of a document costs.

A document is encoded once, as a whole, as training will see it. The tokens' character
ranges are then joined with those of the sections; a token that crosses a boundary is
given to one section by a stated rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewatch.llm.bytes import slices
from latewatch.llm.packing import byte_tokenizer, token_ids

#: Who gets a token that lies in several sections: the one where it begins, the one where
#: it ends, or the one that holds most of its characters (the first of equals).
RULES = ("first", "last", "most")


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str = "most") -> np.ndarray:
    """Section of each token; section i holds the characters from bounds[i] to bounds[i + 1].

    Empty sections get nothing. A token without characters counts where it stands.
    """
    last_section = len(bounds) - 2
    first = np.clip(np.searchsorted(bounds, starts, side="right") - 1, 0, last_section)
    last = np.clip(np.searchsorted(bounds, np.maximum(ends - 1, starts), side="right") - 1, 0, last_section)
    if rule == "first":
        return first
    if rule == "last":
        return last
    section, most = first.copy(), np.minimum(ends, bounds[first + 1]) - starts
    for token in np.flatnonzero(last > first):
        inside = np.arange(first[token], last[token] + 1)
        held = np.minimum(ends[token], bounds[inside + 1]) - np.maximum(starts[token], bounds[inside])
        section[token] = inside[held.argmax()] if held.max() > most[token] else first[token]
    return section


def count_tokens(
    docs: DataFrame, tokenizers: str, rule: str = "most", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of each line of each document.

    Returns doc_id, section (0 for the first line), start and end (characters, the line
    break included), n_tokens and doc_tokens. A null or empty text is one empty section
    without tokens. Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    schema = T.StructType([T.StructField("doc_id", docs.schema[key].dataType)])
    for name in ("section", "start", "end", "n_tokens", "doc_tokens"):
        schema = schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizers)
        size_of = np.array([len(t) for t in tokenizer.token_byte_values()])
        rank = np.array([tokenizer.encode_single_token(t) for t in tokenizer.token_byte_values()])
        sizes = np.zeros(tokenizer.n_vocab, np.int64)
        sizes[rank] = size_of
        for name in tokenizer.special_tokens_set:
            sizes[tokenizer.encode_single_token(name)] = len(name)
        for batch in slices(batches, "text"):
            rows, parts = [], []
            for i, value in enumerate(batch.column("text")):
                body = value.as_py() or ""
                data = np.frombuffer(body.encode(), np.uint8)
                tokens = np.array(token_ids(body, tokenizers), np.int64)
                characters = np.zeros(len(data) + 1, np.int64)  # that begin before each byte
                np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
                end_byte = np.cumsum(sizes[tokens])
                start_byte = end_byte - sizes[tokens]
                # a token may begin or end inside a character, which it then touches
                inside = (data[start_byte] & 0xC0) == 0x80
                starts, ends = characters[start_byte] - inside, characters[end_byte]
                breaks = characters[np.flatnonzero(data == 10) + 1]
                bounds = np.unique(np.concatenate([[0], breaks, [characters[-1]]]))
                if len(bounds) == 1:
                    bounds = np.zeros(2, np.int64)
                n = np.bincount(attribute(starts, ends, bounds, rule), minlength=len(bounds) - 1)
                rows.append(np.full(len(n), i))
                parts.append((np.arange(len(n)), bounds[:-1], bounds[1:], n, np.full(len(n), len(tokens))))
            values = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
            yield pa.record_batch([batch.column("key").take(pa.array(np.concatenate(rows))), *values], schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(count, schema)
