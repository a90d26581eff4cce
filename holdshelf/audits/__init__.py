"""Data quality audits for records that are excluded from the reports or distort their results."""
