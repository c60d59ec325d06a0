"""Text quality from several rules that each vote, with learned weights.

Each rule says good (1), bad (-1) or nothing (0) about a text. How often each rule is
right is unknown, so expectation-maximisation estimates it from how the rules agree
over the whole corpus; a text is kept if it is more likely good than bad given its
votes. Votes take few combinations, so the estimation needs only their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "\\x20\\x09-\\x0D"
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(value: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """1 inside `good`, 0 inside `fair`, else -1."""
    return F.when(value.between(*good), 1).when(value.between(*fair), 0).otherwise(-1)


def rule_votes() -> dict[str, Column]:
    """Votes over the counts of `text_counts`.

    Three rules see symbol junk. Weights are learned from how rules agree, so a fault
    that one rule alone sees would pass for that rule's own mistake.
    """
    return {
        "word_length": _vote(_share("word_chars", "n_words"), (3.5, 7.0), (2.5, 9.0)),
        "symbols": _vote(_share("n_symbols", "n_words"), (0.0, 0.02), (0.0, 0.1)),
        "symbol_words": _vote(_share("n_symbol_words", "n_words"), (0.0, 0.02), (0.0, 0.1)),
        "non_letters": _vote(_share("n_non_letters", "word_chars"), (0.0, 0.06), (0.0, 0.1)),
        "lines": _vote(_share("n_dup_lines", "n_lines"), (0.0, 0.05), (0.0, 0.3)),
        "phrases": _vote(_share("n_repeat_words", "n_words"), (0.0, 0.05), (0.0, 0.2)),
        "capitals": _vote(_share("n_capitals", "word_chars"), (0.0, 0.08), (0.0, 0.25)),
        "sentences": _vote(_share("n_stops", "n_words"), (0.005, 0.25), (0.0, 0.4)),
    }


def text_counts(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns `keep` and the counts that rules look at, row by row.

    A null text counts as empty and has no words. `n_repeat_words` is the number of
    words inside any three-word window that occurs twice or more in the text: windows
    are hashed, the hash and the window's place are packed in one number, and equal
    windows stand side by side once these are sorted.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kept = [F.col(c) for c in keep]
    split = docs.select(
        *kept,
        body.alias("_text"),
        F.expr("filter(split(_t, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')".replace("_t", f"coalesce(cast(`{text}` as string), '')")).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.translate(line, _SPACES, "") != "").alias("_lines"),
    )
    n = F.size("_words")
    place_bits = F.ceil(F.log2(n + 1)).cast("int")
    hashed = split.withColumn("_bits", place_bits).withColumn(
        "_windows",
        F.expr(
            "case when size(_words) < 4 then cast(array() as array<bigint>) else sort_array(transform(sequence(0, size(_words) - 3), "
            "i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i)) end"
        ),
    )
    twice = hashed.withColumn(
        "_twice",
        F.expr(
            "filter(_windows, (w, i) -> shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits) "
            "or shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits))"
        ),
    )
    places = F.expr("transform(_twice, w -> cast(w & (shiftleft(1L, _bits) - 1) as int))")
    covered = F.array_distinct(
        F.concat(places, F.transform(places, lambda p: p + 1), F.transform(places, lambda p: p + 2))
    )

    def count(characters: str) -> Column:
        return F.length("_text") - F.length(F.translate("_text", characters, ""))

    return twice.select(
        *kept,
        n.cast("long").alias("n_words"),
        F.length(F.translate("_text", _SPACES, "")).cast("long").alias("word_chars"),
        count(_SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_twice") == 0, 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        count(".!?").cast("long").alias("n_stops"),
        # a match begins at a word's first symbol and takes the rest of the word
        F.regexp_count("_text", F.lit(f"[{_SYMBOLS}][^{_SPACE}]*")).cast("long").alias("n_symbol_words"),
        F.length(F.regexp_replace("_text", f"[\\p{{L}}\\p{{M}}{_SPACE}]+", "")).cast("long").alias("n_non_letters"),
    )


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good text, and per rule what each vote adds to them.

    `patterns` holds each combination of votes with its number of texts. Rules start
    as right in four cases of five, which settles which side is "good".
    """
    if not patterns:
        return 0.0, []
    rules = range(len(patterns[0][0]))
    good = 0.8
    chance = [[{1: 0.64, 0: 0.2, -1: 0.16}, {1: 0.16, 0: 0.2, -1: 0.64}] for _ in rules]

    def odds(votes: tuple[int, ...]) -> float:
        return math.log(good / (1 - good)) + sum(math.log(chance[r][0][v] / chance[r][1][v]) for r, v in enumerate(votes))

    for _ in range(rounds):
        weights = [(v, n, 1 / (1 + math.exp(-max(-700.0, min(700.0, odds(v)))))) for v, n in patterns]
        total = sum(n for _, n, _ in weights)
        mass = sum(n * p for _, n, p in weights)
        good = min(max(mass / total, 0.02), 0.98)
        for r in rules:
            for side, whole in ((0, mass), (1, total - mass)):
                for vote in (1, 0, -1):
                    part = sum(n * (p if side == 0 else 1 - p) for v, n, p in weights if v[r] == vote)
                    chance[r][side][vote] = (part + 1) / (whole + 3)
    return math.log(good / (1 - good)), [{v: math.log(c[0][v] / c[1][v]) for v in (1, 0, -1)} for c in chance]


def judge(counts: DataFrame) -> DataFrame:
    """Add `base_failed`, `good_probability` and `kept` to the rows of `text_counts`.

    Texts of under 50 words, or mostly made of repeated phrases, fail outright. The
    rules' weights come from the votes of the others; `counts` is read twice, so pass
    a stored table.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    patterns = counts.where(~failed).groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()  # at most 3 ** rules rows
    prior, weights = estimate([(tuple(r)[:-1], r["count"]) for r in patterns])
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == 0, weight[0]).otherwise(weight[-1])
    return (
        counts.withColumn("base_failed", failed)
        .withColumn("good_probability", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
    )
