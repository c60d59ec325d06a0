"""Declared schemas of the service's tables and readers that apply them.

Reading with a declared schema keeps types stable when files come from
different writers, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_TYPE = T.StructType(
    [
        T.StructField("delay_risk", T.IntegerType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

SCHEMAS: dict[str, str | T.StructType] = {
    "service_log": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("level", T.StringType()),
            T.StructField("logger", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("request_id", T.StringType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("input_schema", T.StringType()),
            T.StructField("prediction", PREDICTION_TYPE),
            T.StructField("latency_ms", T.DoubleType()),
            T.StructField("revision", T.StringType()),
            T.StructField("environment", T.StringType()),
        ]
    ),
    "order_requests": (
        "request_id string, received_at timestamp, ingested_at timestamp, client string, "
        "method string, path string, body string"
    ),
    "purchase_orders": (
        "po_line_id bigint, po_number string, line_no int, vendor_id bigint, plant string, "
        "created_at timestamp, updated_at timestamp, change_type string, order_qty bigint, "
        "lead_time_days double, vendor_reliability_score double, days_until_due double, "
        "historical_delay_rate double, inventory_buffer_days double, delay_risk int"
    ),
    "disputes": (
        "dispute_id bigint, request_id string, po_number string, opened_at timestamp, note string"
    ),
    "score_inputs": (
        "request_id string, artifact_uri string, order_qty bigint, lead_time_days double, "
        "vendor_reliability_score double, days_until_due double, historical_delay_rate double, inventory_buffer_days double"
    ),
    "model_registry": (
        "artifact_uri string, version string, trained_at timestamp, features array<string>, "
        "f1_score double, auc double"
    ),
    "model_trees": (
        "artifact_uri string, tree_id int, node_id int, feature string, threshold double, "
        "left_id int, right_id int, leaf_value double, tree_weight double"
    ),
    "traffic_splits": (
        "revision string, artifact_uri string, version_override string, traffic_percent int, "
        "effective_from timestamp, environment string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (a `<name>.parquet` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def schema_of(name: str) -> T.StructType:
    """Declared schema of a table as a StructType."""
    s = SCHEMAS[name]
    return s if isinstance(s, T.StructType) else T._parse_datatype_string(s)
