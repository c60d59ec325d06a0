"""latewatch: delay-risk scoring, validation and audit on Spark."""
