"""Skew-resistant, order-dependent operations on per-key histories.

A window partitioned by key sends all of a key's rows to one task, and one over-fetched symbol can
account for a third of a log. These operators split each history into time slices and process the
slices in parallel. Only the slice boundary rows, whose count is bounded by the time range, go to a
single partition. The slice width affects only performance; results are exact for any width.

Unless noted, the input has at most one row per key and timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from quotemart.functions.clock import period_index
from quotemart.functions.rows import any_of
from quotemart.functions.windows import preceding_window, cumulative_window

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 200_000


@dataclass(frozen=True)
class Timeline:
    """Histories identified by ``keys`` and ordered by the timestamp column ``time``."""

    keys: tuple[str, ...]
    time: str
    slice_width: timedelta

    def fitted_to(
        self,
        df: DataFrame,
        keys: Sequence[str] | None = None,
        max_slice_rows: int = ROWS_PER_SLICE,
    ) -> Timeline:
        """Narrow the slices until each has at most ``max_slice_rows`` distinct times per key."""
        keys, timeline = keys or self.keys, self
        while True:
            timestamps_df = timeline.sliced(df.select(*keys, self.time).distinct())
            max_count = (
                timestamps_df.groupBy(*keys, SLICE_COLUMN)
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 0
            )
            if max_count <= max_slice_rows:
                return timeline
            new_width = timeline.slice_width / math.ceil(max_count / max_slice_rows)
            timeline = replace(timeline, slice_width=new_width)

    def sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SLICE_COLUMN, period_index(self.time, self.slice_width))

    def changes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return rows whose ``columns`` differ from the previous row for the same key.

        ``previous`` holds that row's timestamp and columns. A key's first row is not a change.
        """
        current = struct(self.time, *columns)
        previous = col("previous")
        has_changed = any_of(~col(name).eqNullSafe(previous[name]) for name in columns)
        slice_window = self._inside_slice(self.time)
        lagged_df = self.sliced(df).withColumns(
            {
                "previous": lag(current).over(slice_window),
                "_next": lead(self.time).over(slice_window),
            }
        )
        at_edge = previous.isNull() | isnull("_next")
        return (
            _merge_slice_boundaries(lagged_df.where(at_edge | has_changed), at_edge)
            .withColumn("previous", coalesce(previous, lag(current).over(slice_window)))
            .where(previous.isNotNull() & has_changed)
            .select(*df.columns, "previous")
        )

    def versions(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 versions: one per run of a key's consecutive rows with equal columns.

        ``version`` numbers runs from 1. ``valid_from`` and ``last_seen_at`` are a run's first and
        last timestamps, ``valid_to`` is the next run's start, and ``observations`` is the row count.
        """
        run_id = col("_run")
        tracked_values = struct(*columns)
        run_window = self._inside_slice("valid_from")
        version_increment = (
            when(run_id > 1, run_id - lag(run_id, default=1).over(run_window))
            .when(tracked_values.eqNullSafe(lag(tracked_values).over(run_window)), 0)
            .otherwise(1)
        )
        valid_to = coalesce("valid_to", lead("valid_from").over(run_window))
        runs = self._runs_inside_slices(df, columns)
        merged_runs = (
            _merge_slice_boundaries(runs, at_edge=(run_id == 1) | isnull("valid_to"))
            .withColumns({"_begun": version_increment, "valid_to": valid_to})
            .withColumn("version", F.sum("_begun").over(cumulative_window(run_window)))
            .groupBy(*self.keys, SLICE_COLUMN, "version", *columns)
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.max("last_seen_at").alias("last_seen_at"),
                max_by("valid_to", "valid_from").alias("valid_to"),
                F.sum("observations").alias("observations"),
            )
        )
        # Boundary runs now have their final version numbers. Interior runs are numbered from 1,
        # so offset them by the version of the first boundary run that ends in their slice.
        version = col("version")
        is_boundary_run = isnull(SLICE_COLUMN)
        end_slice_window = Window.partitionBy(
            *self.keys, period_index("last_seen_at", self.slice_width)
        )
        offset = when(is_boundary_run, 0).otherwise(
            F.min(when(is_boundary_run, version)).over(end_slice_window)
        )
        return merged_runs.withColumn("version", version + offset).drop(SLICE_COLUMN)

    def as_of(
        self, probes: DataFrame, events: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """As-of join each probe row to its key's latest event at or before the probe's timestamp.

        Probe rows may share a key and timestamp. ``columns`` are null if no event matches.
        """
        event_struct = struct(self.time, *columns).alias("_latest")
        combined_df = self.sliced(
            events.select(*self.keys, self.time, event_struct).unionByName(
                probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
            )
        )
        prior_slices_window = preceding_window(
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        )
        carried_forward_df = (
            combined_df.groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.max("_latest").alias("_latest"), F.max("_is_probe").alias("_probed"))
            .withColumn(
                "_latest", last("_latest", ignorenulls=True).over(prior_slices_window)
            )
            .where(col("_probed") & isnotnull("_latest"))
            .drop("_probed")
        )
        # Nulls sort first: a carried-forward event (null timestamp) starts its slice, and events
        # precede probes with the same timestamp.
        slice_window = cumulative_window(self._inside_slice(self.time, "_is_probe"))
        return (
            combined_df.unionByName(carried_forward_df, allowMissingColumns=True)
            .withColumn("_latest", last("_latest", ignorenulls=True).over(slice_window))
            .where("_is_probe")
            .select(*probes.columns, *(f"_latest.{name}" for name in columns))
        )

    def _runs_inside_slices(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        slice_window = self._inside_slice(self.time)
        tracked_values = struct(*columns)
        return (
            self.sliced(df)
            .withColumn(
                "_changed",
                ~tracked_values.eqNullSafe(lag(tracked_values).over(slice_window)),
            )
            .withColumn(
                "_run", count_if("_changed").over(cumulative_window(slice_window))
            )
            .groupBy(*self.keys, SLICE_COLUMN, "_run", *columns)
            .agg(
                F.min(self.time).alias("valid_from"),
                F.max(self.time).alias("last_seen_at"),
                count("*").alias("observations"),
            )
            .withColumn("valid_to", lead("valid_from").over(self._inside_slice("_run")))
        )

    def _inside_slice(self, *order_by: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*order_by)


def _merge_slice_boundaries(df: DataFrame, at_edge: Column) -> DataFrame:
    """Set the slice ID of boundary rows to null, so they share one window partition per key."""
    return df.withColumn(SLICE_COLUMN, when(~at_edge, col(SLICE_COLUMN)))
