"""The order contract: the six model features, their types and bounds.

A purchase-order line is scored from six numeric features. Requests must carry
all six, in any key order, and no other key. Bounds are inclusive.
"""

from __future__ import annotations

# The six contract fields, in contract order (also the default model feature order).
FIELDS = (
    "order_qty",
    "lead_time_days",
    "vendor_reliability_score",
    "days_until_due",
    "historical_delay_rate",
    "inventory_buffer_days",
)

# The one integer field; the other five are doubles.
INT_FIELD = "order_qty"
DOUBLE_FIELDS = tuple(f for f in FIELDS if f != INT_FIELD)

# Inclusive lower bounds of every field and inclusive upper bounds of the two rates.
LOWER_BOUNDS = {
    "order_qty": 1,
    "lead_time_days": 0.0,
    "vendor_reliability_score": 0.0,
    "days_until_due": 0.0,
    "historical_delay_rate": 0.0,
    "inventory_buffer_days": 0.0,
}
UPPER_BOUNDS = {
    "vendor_reliability_score": 1.0,
    "historical_delay_rate": 1.0,
}

# Ranges of the training distribution; clipping moves values onto these.
TRAINING_BOUNDS = {
    "lead_time_days": (1.0, 60.0),
    "days_until_due": (0.5, 45.0),
    "inventory_buffer_days": (0.0, 30.0),
}

# Logit weights used to label synthetic orders (no intercept), and the noise scale.
LOGIT_WEIGHTS = {
    "order_qty": 0.002,
    "lead_time_days": 0.08,
    "vendor_reliability_score": -2.5,
    "days_until_due": -0.12,
    "historical_delay_rate": 2.0,
    "inventory_buffer_days": -0.15,
}
LOGIT_NOISE_SD = 0.5

# Validation error types.
MISSING = "missing"
JSON_INVALID = "json_invalid"
INT_TYPE = "int_type"
INT_PARSING = "int_parsing"
INT_FROM_FLOAT = "int_from_float"
FLOAT_TYPE = "float_type"
FLOAT_PARSING = "float_parsing"
FINITE_NUMBER = "finite_number"
GREATER_THAN_EQUAL = "greater_than_equal"
LESS_THAN_EQUAL = "less_than_equal"
EXTRA_FORBIDDEN = "extra_forbidden"
NOT_FINITE = "not_finite"

# Names the service uses in its log and responses.
PREDICT_SCHEMA = "PredictRequest"
HEALTH_SCHEMA = "health"
PREDICT_PATH = "/predict"
HEALTH_PATH = "/health"
UNKNOWN_VERSION = "unknown"
PROBE_ID = "uptime-probe"
SLA_MS = 1000.0
