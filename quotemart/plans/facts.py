"""Incremental updates to the stored fact tables."""

from __future__ import annotations

from bisect import bisect_right
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotemart.functions.clock import timestamp_literal
from quotemart.operators.changes import LOOKBACK_DAYS, changed_bars, recomputed_tails
from quotemart.operators.marts import PERFORMANCE_COLUMNS, PRICE_KEY, build_price_fact
from quotemart.operators.metrics import with_metrics
from quotemart.operators.staging import stage_prices
from quotemart.plans.merges import (
    with_new_tails,
    with_recent_sessions,
    write_merged,
    write_upsert,
)
from quotemart.schemas import BAR_KEY, EXTRACTED_AT, LOADED_AT
from quotemart.sources.tables import Partitioning, Schema, Table, PendingWrite

RETRACTED_EXTRACTS = "withdrawn_extracts"
EXTRACT_KEY = ["symbol", EXTRACTED_AT]


def get_fact_table(schema: Schema, name: str, grain: str = "day") -> Table:
    """Return a table partitioned by trade day, month or year and clustered by ticker."""
    return schema.table(
        name, Partitioning.by_date("trade_date", grain, cluster_by=BAR_KEY)
    )


def read_sessions(
    fact: Table, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Read rows in an inclusive date range, pruning partitions at any grain."""
    partition_starts = fact.partitions()
    start_index, end_index = (
        bisect_right(partition_starts, day.isoformat())
        for day in (start_date, end_date)
    )
    df = fact.read(partition_starts[max(start_index - 1, 0) : end_index])
    return df.where(f"trade_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")


def get_latest_stored_session(fact: Table) -> date | None:
    """Return the latest date in the last partition, or None if the table is missing or empty."""
    if not fact.exists():
        return None
    return fact.read(fact.partitions()[-1:]).agg(F.max("trade_date")).first()[0]


def get_merge_cutoff(fact: Table, lookback_days: int = LOOKBACK_DAYS) -> date | None:
    """Return the earliest date the next merge covers, or None if the table is missing or empty."""
    latest_date = get_latest_stored_session(fact)
    return latest_date and latest_date - timedelta(days=lookback_days)


def write_bars(
    fact: Table, bars: DataFrame, cutoff: date | None, run_at: datetime | None = None
) -> PendingWrite:
    """Write a pending upsert of bars on or after ``cutoff``, or a full rebuild if it is None."""
    if cutoff is None:
        return fact.write(build_price_fact(bars, run_at))
    recent_bars = bars.where(col("trade_date") >= cutoff)
    return write_upsert(
        fact, build_price_fact(recent_bars, run_at), [PRICE_KEY], with_recent_sessions
    )


def merge_bars(
    fact: Table, bars: DataFrame, cutoff: date | None, run_at: datetime | None = None
) -> Table:
    """Upsert bars on or after ``cutoff`` into the price fact; without a cutoff, rebuild it."""
    return write_bars(fact, bars, cutoff, run_at).publish()


def merge_price_log(
    fact: Table,
    raw: DataFrame,
    run_at: datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> Table:
    """Merge new and recently restated sessions from the daily log into the price fact.

    The cutoff is the same for all tickers. Applying older corrections or backfilling a new ticker
    requires ``repair_price_fact`` or a full refresh. Retracted extracts are excluded.
    """
    cutoff = None if full_refresh else get_merge_cutoff(fact, lookback_days)
    bars = stage_prices(
        exclude_retracted(raw, fact.schema), since=cutoff, fold_first=True
    )
    return merge_bars(fact, bars, cutoff, run_at)


def repair_price_fact(
    fact: Table, bars: DataFrame, run_at: datetime | None = None
) -> Table:
    """Upsert every bar that is missing from or differs in the price fact, regardless of age."""
    updates = build_price_fact(changed_bars(bars, fact.read()), run_at)
    return write_upsert(fact, updates, [PRICE_KEY]).publish()


def exclude_retracted(raw: DataFrame, marts: Schema) -> DataFrame:
    """Filter the daily log to exclude extracts that ``retract`` has recorded for these marts."""
    retracted_table = marts.table(RETRACTED_EXTRACTS)
    if not retracted_table.exists():
        return raw
    return raw.join(retracted_table.read(), EXTRACT_KEY, "left_anti").select(
        *raw.columns
    )


def retract(
    fact: Table, raw: DataFrame, extracts: DataFrame, run_at: datetime | None = None
) -> Table:
    """Permanently retract whole extracts, keyed by symbol and timestamp, from the price fact.

    Affected bars fall back to the latest remaining valid observation, or are deleted if there is
    none. Retractions are stored in the fact table's schema, so later merges and builds exclude them
    too. The raw log is not modified.
    """
    retracted_table = fact.schema.table(RETRACTED_EXTRACTS)
    new_retractions = extracts.select(*EXTRACT_KEY)
    retracted_table.replace(
        (
            new_retractions.union(retracted_table.read())
            if retracted_table.exists()
            else new_retractions
        ).distinct()
    )

    retracted_keys = retracted_table.read().withColumnRenamed("symbol", "ticker")
    affected_keys = (
        fact.read()
        .join(retracted_keys, retracted_keys.columns, "left_semi")
        .select(*BAR_KEY)
    )
    # A valid date has exactly one string form, so raw rows can be filtered before parsing.
    raw_keys = affected_keys.selectExpr(
        "ticker AS symbol", "string(trade_date) AS trade_date"
    )
    # The symbols are few enough to broadcast, which keeps the rest of the log out of the shuffle.
    candidate_df = raw.join(
        retracted_table.read().select("symbol"), "symbol", "left_semi"
    )
    remaining_df = exclude_retracted(
        candidate_df.join(raw_keys, raw_keys.columns, "left_semi"), fact.schema
    )
    replacement_df = build_price_fact(stage_prices(remaining_df), run_at)

    def replace_retracted_bars(existing_df: DataFrame) -> DataFrame:
        # Join on extracts, which are a hundred times fewer than bars, so Spark can broadcast them.
        aliased_keys = retracted_keys.toDF("_ticker", "_stamp")
        join_condition = (
            f"ticker = _ticker AND {EXTRACTED_AT} = _stamp AND trade_date IS NOT NULL"
        )
        return replacement_df.unionByName(
            existing_df.join(aliased_keys, expr(join_condition), "left_anti")
        )

    return write_merged(fact, affected_keys, replace_retracted_bars).publish()


def refresh_performance(
    mart: Table, new_bars: DataFrame, run_at: datetime | None = None
) -> Table:
    """Incrementally refresh the performance mart by rewriting each ticker's affected trailing rows.

    Only extracts since the last refresh need to be staged; earlier history is read from the mart.
    This mart omits ``_extracted_at`` because every extract updates that timestamp on a hundred
    unchanged bars, which would force all of them to be rewritten.
    """
    recomputed_df = (
        recomputed_tails(new_bars, mart.read())
        if mart.exists()
        else with_metrics(new_bars)
    )
    updates = recomputed_df.select(
        *PERFORMANCE_COLUMNS, timestamp_literal(run_at).alias(LOADED_AT)
    )
    return write_upsert(mart, updates, BAR_KEY, with_new_tails).publish()
