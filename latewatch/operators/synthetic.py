"""Labelling orders from the delay-risk formula, and clipping to training ranges.

Draws depend only on (seed, key), so a rerun, a repartition or a retried task
gives the same labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import sigmoid
from latewatch.functions.random import hash_normal, hash_uniform


def clip_features(df: DataFrame, bounds: dict[str, tuple[float, float]] = C.TRAINING_BOUNDS) -> DataFrame:
    """Move values below/above a bound onto it; null and NaN stay as they are, no row is dropped.

    (Spark orders NaN above every number, so NaN is passed through explicitly.)
    """
    out = df
    for f, (lo, hi) in bounds.items():
        x = F.col(f)
        out = out.withColumn(
            f, F.when(F.isnan(x), x).when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
        )
    return out


def base_logit(weights: dict[str, float] = C.LOGIT_WEIGHTS) -> Column:
    """Weighted sum of the six features, no intercept."""
    total = None
    for f in C.FIELDS:
        term = F.lit(float(weights[f])) * F.col(f).cast("double")
        total = term if total is None else total + term
    return total


def risk_logit(df: DataFrame, key: str, seed: int = 42, noise_sd: float = C.LOGIT_NOISE_SD) -> DataFrame:
    """Add base_logit and logit = base_logit + Normal(0, noise_sd) drawn from (seed, key)."""
    return df.withColumn("base_logit", base_logit()).withColumn(
        "logit", F.col("base_logit") + hash_normal(F.col(key), seed, "logit-noise", noise_sd)
    )


def delay_probability(df: DataFrame, logit_col: str = "base_logit") -> DataFrame:
    """Add delay_probability = 1 / (1 + exp(-logit))."""
    return df.withColumn("delay_probability", sigmoid(F.col(logit_col)))


def draw_labels(df: DataFrame, prob_col: str, key: str, seed: int = 42) -> DataFrame:
    """Add label: one Bernoulli(p) draw per row from a uniform fixed by (seed, key)."""
    return df.withColumn("label", (hash_uniform(F.col(key), seed, "label") < F.col(prob_col)).cast("int"))


def _beta_order_statistic(key: Column, seed: int, salt: str, k: int, n: int) -> Column:
    """Beta(k, n + 1 - k) draw as the k-th smallest of n hash uniforms."""
    draws = F.array(*[hash_uniform(key, seed, f"{salt}:{i}") for i in range(n)])
    return F.element_at(F.array_sort(draws), k)


def _clipped_normal(key: Column, seed: int, salt: str, mean: float, sd: float, lo: float, hi: float) -> Column:
    x = F.lit(float(mean)) + hash_normal(key, seed, salt, sd)
    return F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))


def synthetic_orders(spark, n: int = 5000, seed: int = 42, noise_sd: float = C.LOGIT_NOISE_SD):
    """A labelled order table of `n` rows with the training distributions, generated in parallel.

    order_qty uniform on [10, 5000); lead_time_days Normal(14, 5) clipped to
    [1, 60]; vendor_reliability_score Beta(5, 2); days_until_due Normal(10, 4)
    clipped to [0.5, 45]; historical_delay_rate Beta(2, 5); inventory_buffer_days
    Normal(5, 2) clipped to [0, 30]; delay_risk Bernoulli(sigmoid(weighted sum +
    Normal(0, noise_sd))). Each value is a function of (seed, row id) only, so
    the table is the same under any partitioning.
    """
    key = F.col("order_id")
    rows = spark.range(n).withColumnRenamed("id", "order_id")
    rows = rows.select(
        "order_id",
        (F.lit(10) + F.floor(hash_uniform(key, seed, "order_qty") * F.lit(4990.0))).cast("bigint").alias("order_qty"),
        _clipped_normal(key, seed, "lead_time_days", 14.0, 5.0, 1.0, 60.0).alias("lead_time_days"),
        _beta_order_statistic(key, seed, "vendor_reliability_score", 5, 6).alias("vendor_reliability_score"),
        _clipped_normal(key, seed, "days_until_due", 10.0, 4.0, 0.5, 45.0).alias("days_until_due"),
        _beta_order_statistic(key, seed, "historical_delay_rate", 2, 6).alias("historical_delay_rate"),
        _clipped_normal(key, seed, "inventory_buffer_days", 5.0, 2.0, 0.0, 30.0).alias("inventory_buffer_days"),
    )
    labelled = risk_logit(rows, "order_id", seed, noise_sd)
    labelled = delay_probability(labelled, "logit")
    return draw_labels(labelled, "delay_probability", "order_id", seed).select(
        "order_id", *C.FIELDS, F.col("label").alias("delay_risk")
    )
