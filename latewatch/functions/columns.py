"""Column helpers built only from Spark's built-in functions (JVM side, codegen).

Time helpers work from epoch microseconds, so results are in UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the tumbling bucket of `seconds` (aligned to the epoch) holding `ts`."""
    step = F.lit(int(seconds) * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, step))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def iso_week_monday(ts: Column) -> Column:
    """Monday that starts the ISO week (UTC) of a timestamp."""
    d = utc_date(ts)
    # dayofweek: Sunday=1 ... Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from `earlier` to `later`, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null for null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def score_bin(score: Column, bins: int = 10) -> Column:
    """Histogram bin of a score in [0, 1]: floor(bins * score), with `bins` folded into the top bin; null stays null."""
    return F.when(score.isNotNull(), F.least(F.floor(score * F.lit(float(bins))), F.lit(bins - 1)).cast("int"))


def sigmoid(x: Column) -> Column:
    """Logistic function 1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def join_null_safe(left, right, keys, how: str = "inner"):
    """Equi-join on `keys` where null matches null, keeping one copy of each key column."""
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def shortest_number(x: Column) -> Column:
    """Text of a double: the fewest digits that read back as the same value.

    Sizes below 0.0001 or from 1e16 on take an exponent of two digits at least, as in
    1e-05 and 1e+16; others always have a fraction, as in 250.0.
    """
    size, digits = F.abs(x), x.cast("string")
    plain = F.regexp_replace(digits.cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    mantissa = F.regexp_replace(F.regexp_extract(digits, r"^[^E]+", 0), r"\.0$", "")
    power = F.regexp_extract(digits, r"E-?([0-9]+)$", 1)
    sign = F.when(size < 1, "e-").otherwise("e+")
    scientific = F.concat(mantissa, sign, F.lpad(power, F.greatest(F.length(power), F.lit(2)), F.lit("0")))
    return F.when(size == 0, digits).when((size >= 1e16) | (size < 1e-4), scientific).otherwise(plain)
