"""ERP purchase-order lines: change-extract merge, contract checks, quarantine.

The extract holds one row per change of a line (I, U, D) and exact repeats.
The current state of a line is its latest change; one aggregate keyed by
`po_line_id` computes it with map-side partial aggregation, so no line's
history is ever gathered in one place. Each column is an aggregate of its own:
a report that uses a few columns reads and aggregates only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import is_finite

LINE_COLUMNS = (
    "po_line_id", "po_number", "line_no", "vendor_id", "plant", "created_at", "updated_at",
    *C.FIELDS, "delay_risk",
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change row of each po_line_id (deletes included).

    All columns compare the same `updated_at` in the same order, so they come from
    one row also when changes tie.
    """
    cols = [c for c in changes.columns if c != "po_line_id"]
    return changes.groupBy("po_line_id").agg(*[F.max_by(c, "updated_at").alias(c) for c in cols])


def merge_order_changes(changes: DataFrame) -> DataFrame:
    """Current state of each line: its latest change unless that change is a delete.

    Values are copied unchanged (nulls, out-of-bound values, plant text).
    """
    flagged = changes.select(*LINE_COLUMNS, F.col("change_type").eqNullSafe("D").alias("_deleted"))
    return latest_changes(flagged).filter("NOT _deleted").select(*LINE_COLUMNS)


def merge_into(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a time-ordered increment of changes to a state of latest rows (deletes kept as tombstones).

    Merging piece by piece gives the same latest rows as merging the whole
    extract at once, and merging an increment twice changes nothing.
    """
    return latest_changes(state.unionByName(changes.select(*state.columns)))


def feature_errors(f: str) -> Column:
    """'missing', 'not_finite', 'greater_than_equal' or 'less_than_equal' for one stored feature, else null."""
    x = F.col(f)
    err = F.when(x.isNull(), F.lit(C.MISSING))
    if f != C.INT_FIELD:
        err = err.when(~is_finite(x), F.lit(C.NOT_FINITE))
    err = err.when(x < F.lit(C.LOWER_BOUNDS[f]), F.lit(C.GREATER_THAN_EQUAL))
    if f in C.UPPER_BOUNDS:
        err = err.when(x > F.lit(C.UPPER_BOUNDS[f]), F.lit(C.LESS_THAN_EQUAL))
    return err


def order_errors() -> Column:
    """All feature errors of a row as 'field:type', in feature order."""
    return F.array_compact(
        F.array(*[F.when(feature_errors(f).isNotNull(), F.concat(F.lit(f + ":"), feature_errors(f))) for f in C.FIELDS])
    )


def features_valid() -> Column:
    """True when all six features are non-null, finite and within bounds."""
    cond = None
    for f in C.FIELDS:
        c = feature_errors(f).isNull()
        cond = c if cond is None else cond & c
    return cond


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose six features can be scored."""
    return lines.filter(features_valid())


def checked_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes other than deletes, with their `errors` (empty if there are none)."""
    return changes.filter(~F.col("change_type").eqNullSafe("D")).dropDuplicates().withColumn("errors", order_errors())


def quarantine_orders(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) distinct non-delete change rows.

    The quarantine holds po_line_id, updated_at and the errors; valid rows pass
    on unchanged. Together they are exactly the checked rows.
    """
    tagged = checked_changes(changes)
    valid = tagged.filter(F.size("errors") == 0).drop("errors")
    quarantined = tagged.filter(F.size("errors") > 0).select("po_line_id", "updated_at", "errors")
    return valid, quarantined


def normalise_plant(plant: Column) -> Column:
    """Plant code trimmed of white space and upper-cased (null stays null)."""
    return F.upper(F.trim(plant, F.lit(" \t\n\r\u000b\u000c")))
