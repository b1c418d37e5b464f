"""Structured Streaming jobs over incoming API responses and raw rows.

The jobs use no watermarks, because corrections can arrive months late and must still be applied.
State that grows with the price history is stored in live tables, where each micro-batch writes only
the affected keys. Each job has its own schema, named after its output, and saves it once per
micro-batch. Every job can be safely stopped and restarted at any point.
"""
