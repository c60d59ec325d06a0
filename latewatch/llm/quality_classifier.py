"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Spark sums counts, means
and products per class, so a fit covers every labelled row whatever their number. The
class covariances are shrunk towards a multiple of the identity; their Cholesky factors
are computed once and score every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.bytes import SLICE_BYTES, Words, mix, slices

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "symbols",
    "punctuation",
    "capitals",
    "digits",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes_in("#*$%&|<>@^~_=+/\\{}[]`")
_PUNCTUATION = _bytes_in(".,;:!?")
_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_in("0123456789")


def _distinct(group: np.ndarray, value: np.ndarray, groups: int) -> np.ndarray:
    """Number of distinct values of each group."""
    keys = mix(value + mix(group.astype(np.uint64) + np.uint64(1)))
    return np.bincount(group[np.unique(keys, return_index=True)[1]], minlength=groups)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text.

    Shares are smoothed by a few units, so that very short texts stay near the middle.
    """
    words = Words(column, lower=False)
    n, at = len(column), words.at
    count = np.diff(words.first)
    of = np.repeat(np.arange(n), count)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words.data) + 1)
        np.cumsum(table[words.data], out=total[1:])
        return np.log((np.diff(total[at]) + 0.5) / (np.diff(at) + 50.0))

    characters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=characters[1:])
    length = (characters[words.end] - characters[words.start]).astype(float)
    mean = (np.bincount(of, length, n) + 25) / (count + 5)
    spread = np.sqrt((np.bincount(of, (length - mean[of]) ** 2, n) + 30) / (count + 5))
    phrase, whole = words.ngrams(3)
    phrase_of = of[: len(phrase)][whole]
    phrases = np.bincount(phrase_of, minlength=n)
    line = np.cumsum(words.data == 10)[words.start]
    first = np.ones(len(line), bool)
    first[1:] = (np.diff(line) > 0) | (np.diff(of) > 0)
    starts = np.flatnonzero(first)
    if len(starts):
        order = (np.arange(len(line)) - np.repeat(starts, np.diff(np.append(starts, len(line))))).astype(np.uint64)
        lines = np.add.reduceat(mix(words.hash + mix(order)), starts)
    else:
        lines = np.zeros(0, np.uint64)
    line_of = of[starts]
    line_count = np.bincount(line_of, minlength=n)
    repeated = [
        np.log((total - _distinct(group, value, n) + 1.0) / (total + 10.0))
        for group, value, total in ((phrase_of, phrase[whole], phrases), (line_of, lines, line_count))
    ]
    return np.column_stack(
        [
            np.log1p(count),
            np.log(mean),
            np.log(spread),
            share(_SYMBOLS),
            share(_PUNCTUATION),
            share(_CAPITALS),
            share(_DIGITS),
            # texts reuse words more the longer they are, at about the square root of their length
            np.log((_distinct(of, words.hash, n) + 5.0) / (count + 5.0)),
            *repeated,
        ]
    )


def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(b.column(0)) for b in slices(iter([pa.record_batch([texts], ["text"])]), "text", SLICE_BYTES)]
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), flat)


def statistics(text: Column) -> Column:
    """STATISTICS of a text as an array of doubles; null counts as empty."""
    return F.arrow_udf(_statistics, "array<double>")(F.coalesce(text.cast("string"), F.lit("")))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor, and constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, features: str, label: str, shrinkage: float = 0.05) -> Discriminant:
    """Fit on every row of `labelled` whose label is 0 or 1.

    Without rows of both classes there is nothing to tell apart, and every score is 0.5.
    """
    d = len(STATISTICS)
    x = [F.col(features)[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = {
        r[0]: r
        for r in labelled.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int"))
        .agg(F.count(F.lit(1)), *[s.alias(f"s{i}") for i, s in enumerate(sums)])
        .collect()
    }
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    total = sum(r[1] for r in rows.values())
    means, factors, constants = [], [], []
    for c in (0, 1):
        n, mean = rows[c][1], np.array(rows[c][2 : 2 + d]) / rows[c][1]
        second = np.zeros((d, d))
        for (i, j), s in zip(pairs, rows[c][2 + d :]):
            second[i, j] = second[j, i] = s / n
        covariance = second - np.outer(mean, mean)
        target = np.eye(d) * max(np.trace(covariance) / d, 1e-3)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n / total) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score(model: Discriminant, features: Column) -> Column:
    """Probability of class 1 of a row of statistics."""

    def scores(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))))

    return F.arrow_udf(scores, "double")(features)
