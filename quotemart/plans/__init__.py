"""Pipeline jobs that orchestrate table reads and writes."""
