"""Window specs and frames shared across the library."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def ticker_window() -> WindowSpec:
    """Partition by ticker and order by date. Partition size is bounded by one bar per date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of ``num_rows`` rows ending at the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame. Keeping the order lets Spark reuse adjacent windows' sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
