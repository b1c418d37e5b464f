"""Source freshness checks: the age of the latest extract per raw table and per symbol."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from quotemart.functions.clock import timestamp_literal
from quotemart.operators.frames import union_with_tag
from quotemart.quality.checks import ERROR, PASS, WARN, Relations
from quotemart.schemas import EXTRACTED_AT
from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY

AgeLimits = Mapping[str, tuple[timedelta, timedelta]]

# Freshness thresholds for each feed, as (warn_after, error_after).
AGE_LIMITS: AgeLimits = {
    DAILY.table: (timedelta(hours=36), timedelta(hours=72)),
    WEEKLY.table: (timedelta(days=8), timedelta(days=14)),
    OVERVIEW.table: (timedelta(days=35), timedelta(days=60)),
}

_MICROSECOND = timedelta(microseconds=1)


def _age_micros(extracted_at: Column, now: Column) -> Column:
    return unix_micros(now) - unix_micros(extracted_at)


def _freshness_status(
    age_micros: Column, limits: tuple[timedelta, timedelta], if_never: str
) -> Column:
    warn_after, error_after = limits
    return (
        when(age_micros.isNull(), if_never)
        .when(age_micros > error_after // _MICROSECOND, ERROR)
        .when(age_micros > warn_after // _MICROSECOND, WARN)
        .otherwise(PASS)
    )


def table_freshness(
    raw_tables: Relations, now: datetime | None = None, limits: AgeLimits = AGE_LIMITS
) -> DataFrame:
    """Return each raw table's latest extract time, age and status. An empty table is an error."""
    age = _age_micros(F.max(EXTRACTED_AT), timestamp_literal(now))
    summaries = {
        name: df.agg(
            F.max(EXTRACTED_AT).alias("newest_extracted_at"),
            (age / (timedelta(hours=1) / _MICROSECOND)).alias("age_hours"),
            _freshness_status(age, limits[name], if_never=ERROR).alias("status"),
        )
        for name, df in raw_tables.items()
    }
    return union_with_tag(summaries, "table_name")


def symbol_freshness(
    raw_tables: Relations,
    expected_symbols: DataFrame,
    now: datetime | None = None,
    limits: AgeLimits = AGE_LIMITS,
) -> DataFrame:
    """Return the extract count, latest extract time and status per symbol and raw table.

    One recently fetched symbol makes a whole table look fresh, which can hide stale symbols.
    Symbols come from all the tables and from the ``symbol`` column of ``expected_symbols``. The
    status is 'missing' if a symbol has no extracts in a table.
    """
    now_ts = timestamp_literal(now)
    extracts_by_table = {
        name: df.select("symbol", EXTRACTED_AT) for name, df in raw_tables.items()
    }
    extracts = (
        union_with_tag(extracts_by_table, "table_name")
        .unionByName(expected_symbols.select("symbol"), allowMissingColumns=True)
        .distinct()
    )

    def summarize_table(name: str) -> Column:
        extracted_at = when(col("table_name") == name, col(EXTRACTED_AT))
        return struct(
            lit(name).alias("table_name"),
            count(extracted_at).alias("extracts"),
            F.max(extracted_at).alias("newest_extracted_at"),
            _freshness_status(
                _age_micros(F.max(extracted_at), now_ts), limits[name], "missing"
            ).alias("status"),
        )

    return (
        extracts.groupBy("symbol")
        .agg(array(*map(summarize_table, raw_tables)).alias("tables"))
        .select("symbol", inline("tables"))
    )
