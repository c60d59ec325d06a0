"""DataFrame-to-DataFrame operators: validation, scoring, metrics, order merge, log analyses."""
