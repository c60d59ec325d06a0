"""Validation of raw request bodies against the order contract.

Every step is a column expression over one row, so the whole path runs in a
single stage with no shuffle and no Python. Bodies are decoded with
`try_parse_json` (which already rejects repeated keys and bare NaN/Infinity
tokens) into a `map<string, variant>`; each value's variant type decides how
the lax coercion rules apply, so `"250"`, `250` and `250.0` are told apart
from `250.5`, `"abc"`, `true` or `null`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import is_finite, shortest_number

# Internal column holding the decoded top-level object.
BODY_MAP = "_body_map"

_INT_TEXT = r"^[+-]?[0-9]+\z"
# unambiguous alternatives, so long digit strings cannot make the matcher backtrack
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHITESPACE = " \t\n\r\u000b\u000c"
_NON_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"
# a string, a number, or what stands between them in JSON text
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def decode_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add `parsed` (one JSON object, no repeated keys, no bare NaN/Infinity)
    and the decoded object in `_body_map` (null when not parsed).

    The body is parsed once per row; the object test looks only at the first
    and last non-blank characters.
    """
    b = F.col(body)
    decoded = df.withColumn("_decoded", F.try_variant_get(F.try_parse_json(b), "$", "map<string,variant>"))
    trimmed = F.trim(b, F.lit(" \t\n\r"))
    looks_object = F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))
    out = decoded.withColumn("parsed", F.col("_decoded").isNotNull() & looks_object)
    return out.withColumn(BODY_MAP, F.when(F.col("parsed"), F.col("_decoded"))).drop("_decoded")


def _with_plain_numbers(json: Column) -> Column:
    """Compact JSON text whose numbers with a fraction or exponent are written in their shortest form."""

    def written(token: Column) -> Column:
        return F.when(token.rlike(r"^-?[0-9]+[.eE]"), shortest_number(token.try_cast("double"))).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(_JSON_TOKEN), F.lit(0)), written), "")


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Add `parsed`, `keys` (sorted by code point) and `raw` (key to compact JSON text).

    Integers keep their digits; other numbers are written as `shortest_number` does, also
    inside nested values.
    """
    out = decode_body(df, body)
    m = F.col(BODY_MAP)
    as_text = F.from_json(F.col(body), "map<string,string>")

    def raw_value(k: Column, x: Column) -> Column:
        return (
            F.when(F.is_variant_null(x), F.lit("null"))
            .when(F.schema_of_variant(x) == "STRING", F.to_json(x))
            .otherwise(_with_plain_numbers(F.element_at(as_text, k)))
        )

    return out.withColumn("keys", F.when(F.col("parsed"), F.array_sort(F.map_keys(m)))).withColumn(
        "raw", F.when(F.col("parsed"), F.transform_values(m, raw_value))
    )


def _field(f: str) -> Column:
    return F.element_at(F.col(BODY_MAP), F.lit(f))


def check_required(df: DataFrame) -> DataFrame:
    """Add `missing`: contract fields whose key is absent (a JSON null is present)."""
    m = F.col(BODY_MAP)
    missing = F.array_compact(
        F.array(*[F.when(~F.map_contains_key(m, F.lit(f)), F.lit(f)) for f in C.FIELDS])
    )
    return df.withColumn("missing", missing).withColumn("n_missing", F.size("missing"))


def _decoded_field(f: str) -> list[Column]:
    """Per-field facts computed once per row: variant type, value as double, value as text."""
    x = _field(f)
    return [
        F.schema_of_variant(x).alias(f"_t_{f}"),
        F.try_variant_get(x, "$", "double").alias(f"_d_{f}"),
        F.try_variant_get(x, "$", "string").alias(f"_s_{f}"),
        x.isNull().alias(f"_absent_{f}"),
        *([F.try_variant_get(x, "$", "bigint").alias(f"_i_{f}")] if f == C.INT_FIELD else []),
    ]


def _coerce_int(f: str) -> tuple[Column, Column]:
    """(value, error) of the integer field under the lax rules."""
    t, as_double, text, absent = F.col(f"_t_{f}"), F.col(f"_d_{f}"), F.col(f"_s_{f}"), F.col(f"_absent_{f}")
    numeric = t.rlike(_NUMERIC_VARIANT)
    whole = is_finite(as_double) & (as_double == F.floor(as_double))
    text_ok = (t == "STRING") & text.rlike(_INT_TEXT)
    num_value = F.col(f"_i_{f}")
    text_value = text.try_cast("bigint")
    value = F.when(numeric & whole, num_value).when(text_ok, text_value)
    error = (
        F.when(absent, F.lit(None))
        .when(numeric & ~whole, F.lit(C.INT_FROM_FLOAT))
        .when(numeric & num_value.isNull(), F.lit(C.INT_PARSING))
        .when(numeric, F.lit(None))
        .when((t == "STRING") & ~text_ok, F.lit(C.INT_PARSING))
        .when(text_ok & text_value.isNull(), F.lit(C.INT_PARSING))
        .when(text_ok, F.lit(None))
        .otherwise(F.lit(C.INT_TYPE))
    )
    return value, error


def _coerce_double(f: str) -> tuple[Column, Column]:
    """(value, error) of a double field under the lax rules."""
    t, num_value, absent = F.col(f"_t_{f}"), F.col(f"_d_{f}"), F.col(f"_absent_{f}")
    numeric = t.rlike(_NUMERIC_VARIANT)
    text = F.trim(F.col(f"_s_{f}"), F.lit(_WHITESPACE))
    is_text = t == "STRING"
    non_finite_text = is_text & text.rlike(_NON_FINITE_TEXT)
    decimal_text = is_text & text.rlike(_DECIMAL_TEXT)
    text_value = text.try_cast("double")
    raw = F.when(numeric, num_value).when(decimal_text, text_value)
    error = (
        F.when(absent, F.lit(None))
        .when(numeric & ~is_finite(num_value), F.lit(C.FINITE_NUMBER))
        .when(numeric, F.lit(None))
        .when(non_finite_text, F.lit(C.FINITE_NUMBER))
        .when(decimal_text & ~is_finite(text_value), F.lit(C.FINITE_NUMBER))
        .when(decimal_text, F.lit(None))
        .when(is_text, F.lit(C.FLOAT_PARSING))
        .otherwise(F.lit(C.FLOAT_TYPE))
    )
    return F.when(error.isNull(), raw), error


def coerce_types(df: DataFrame) -> DataFrame:
    """Add the six coerced values (null when absent or in error) and
    `type_errors` ('field:type', contract order)."""
    decoded = df.select("*", *[c for f in C.FIELDS for c in _decoded_field(f)])
    errs = []
    for f in C.FIELDS:
        value, error = _coerce_int(f) if f == C.INT_FIELD else _coerce_double(f)
        errs.append((f, value, error))
    with_err = decoded.select("*", *[e.alias(f"_err_{f}") for f, _, e in errs], *[v.alias(f"_val_{f}") for f, v, _ in errs])
    out = with_err.select(
        *[c for c in df.columns if c not in C.FIELDS],
        *[F.when(F.col(f"_err_{f}").isNull(), F.col(f"_val_{f}")).cast("bigint" if f == C.INT_FIELD else "double").alias(f) for f in C.FIELDS],
        *[f"_err_{f}" for f in C.FIELDS],
    )
    out = out.drop(*[c for c in out.columns if c.startswith(("_t_", "_d_", "_s_", "_i_", "_absent_", "_val_"))])
    type_errors = F.array_compact(
        F.array(*[F.when(F.col(f"_err_{f}").isNotNull(), F.concat(F.lit(f + ":"), F.col(f"_err_{f}"))) for f in C.FIELDS])
    )
    return out.withColumn("type_errors", type_errors)


def range_error(f: str, value: Column) -> Column:
    """'greater_than_equal' / 'less_than_equal' for a non-null value outside the bounds, else null."""
    err = F.when(value < F.lit(C.LOWER_BOUNDS[f]), F.lit(C.GREATER_THAN_EQUAL))
    if f in C.UPPER_BOUNDS:
        err = err.when(value > F.lit(C.UPPER_BOUNDS[f]), F.lit(C.LESS_THAN_EQUAL))
    return err


def check_ranges(df: DataFrame) -> DataFrame:
    """Add `range_errors` ('field:type', contract order) and `in_range` over coerced values."""
    errs = F.array_compact(
        F.array(*[F.when(range_error(f, F.col(f)).isNotNull(), F.concat(F.lit(f + ":"), range_error(f, F.col(f)))) for f in C.FIELDS])
    )
    return df.withColumn("range_errors", errs).withColumn("in_range", F.size("range_errors") == 0)


def reject_unknown_fields(df: DataFrame) -> DataFrame:
    """Add `extra`: top-level keys that are not exactly a contract field, sorted by code point."""
    keys = F.map_keys(F.col(BODY_MAP))
    extra = F.array_sort(F.filter(keys, lambda k: ~F.array_contains(F.array(*[F.lit(f) for f in C.FIELDS]), k)))
    return df.withColumn("extra", extra).withColumn("n_extra", F.size("extra"))


def validation_errors(df: DataFrame, body: str = "body") -> DataFrame:
    """Full contract check of raw bodies.

    Adds `errors` (array of (type, field), sorted by field then type), `valid`,
    and the six coerced values (null where absent or not convertible).
    A body that is not one JSON object gives only ('json_invalid', null).
    """
    out = coerce_types(decode_body(df, body))
    m = F.col(BODY_MAP)
    per_field = []
    for f in C.FIELDS:
        err = (
            F.when(~F.map_contains_key(m, F.lit(f)), F.lit(C.MISSING))
            .when(F.col(f"_err_{f}").isNotNull(), F.col(f"_err_{f}"))
            .otherwise(range_error(f, F.col(f)))
        )
        per_field.append(F.when(err.isNotNull(), F.struct(F.lit(f).alias("field"), err.alias("type"))))
    contract_names = F.array(*[F.lit(f) for f in C.FIELDS])
    extras = F.transform(
        F.filter(F.map_keys(m), lambda k: ~F.array_contains(contract_names, k)),
        lambda k: F.struct(k.alias("field"), F.lit(C.EXTRA_FORBIDDEN).alias("type")),
    )
    by_field = F.array_sort(F.concat(F.array_compact(F.array(*per_field)), extras))
    errors = F.when(
        F.col("parsed"),
        F.transform(by_field, lambda e: F.struct(e["type"].alias("type"), e["field"].alias("field"))),
    ).otherwise(
        F.array(F.struct(F.lit(C.JSON_INVALID).alias("type"), F.lit(None).cast("string").alias("field")))
    )
    out = out.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return out.drop(*[f"_err_{f}" for f in C.FIELDS])


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a `validation_errors` result; together they are the input."""
    return validated.filter(F.col("valid")), validated.filter(~F.col("valid"))
