"""Data sources and sinks: feeds, input files, output tables and scratch space."""
