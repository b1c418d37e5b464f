"""Data quality checks, the validation suite for the marts, and raw table freshness checks."""
