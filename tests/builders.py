"""Helpers for building test input rows. All symbols, companies and prices are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemart.operators.staging import stage_companies, stage_prices
from quotemart.schemas import RESPONSES, raw_schema
from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY, Feed

_RESPONSE_IDS = itertools.count(1)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    return date.fromisoformat(text)


def weekdays(count: int, start: str = "2026-01-05") -> list[date]:
    dates = (day(start) + timedelta(days=n) for n in itertools.count())
    return list(itertools.islice((d for d in dates if d.weekday() < 5), count))


DEFAULT_EXTRACTED_AT = utc_datetime("2026-06-01 22:00")


def price_row(
    symbol: str, trade_date, close, stamp: datetime = DEFAULT_EXTRACTED_AT, **fields
) -> dict:
    """Build a raw daily row whose OHLC prices default to ``close``."""
    close_text = None if close is None else str(close)
    return {
        "symbol": symbol,
        "trade_date": str(trade_date),
        "_extracted_at": stamp,
        "_source_series": DAILY.source_series,
        **dict.fromkeys(("open", "high", "low", "close"), close_text),
        "volume": "100",
        **fields,
    }


def price_history(
    symbol: str, closes: Sequence, stamp: datetime = DEFAULT_EXTRACTED_AT
) -> list[dict]:
    return [
        price_row(symbol, d, close, stamp)
        for d, close in zip(weekdays(len(closes)), closes)
    ]


def profile_fields(symbol: str, **fields) -> dict:
    return {
        "Name": f"{symbol} Works",
        "Sector": "ENERGY",
        "Industry": "WIND",
        "Exchange": "MAIN",
        "Currency": "USD",
        "MarketCapitalization": "5000000",
        **fields,
    }


def profile_row(symbol: str, stamp: datetime = DEFAULT_EXTRACTED_AT, **fields) -> dict:
    metadata = {
        "symbol": symbol,
        "_extracted_at": stamp,
        "_source_series": OVERVIEW.source_series,
    }
    return metadata | profile_fields(symbol, **fields)


def response_row(feed: Feed, body, symbol: str = "AAA", **columns) -> dict:
    """Build a raw API response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "response_id": next(_RESPONSE_IDS),
        "run_id": 1,
        "symbol": symbol,
        "function": feed.function,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "_extracted_at": DEFAULT_EXTRACTED_AT,
        **columns,
    }


def price_body(closes: dict, feed: Feed = DAILY, **extra_fields) -> dict:
    def make_bar(close) -> dict:
        prices = dict.fromkeys(("1. open", "2. high", "3. low", "4. close"), str(close))
        return {**prices, "5. volume": "100", **extra_fields}

    return {
        "Meta Data": {},
        feed.required_key: {str(d): make_bar(c) for d, c in closes.items()},
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_raw_prices_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, DAILY.schema)


def make_raw_profiles_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, OVERVIEW.schema)


def make_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, RESPONSES)


def make_bars_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_prices(make_raw_prices_df(spark, rows))


def make_companies_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_companies(make_raw_profiles_df(spark, rows))


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_inputs(folder: Path, daily=(), weekly=(), profiles=(), responses=()) -> str:
    """Write the four input tables to ``folder`` as Parquet and return its path."""
    for feed, rows in ((DAILY, daily), (WEEKLY, weekly), (OVERVIEW, profiles)):
        rows = list(rows)
        columns = dict.fromkeys(itertools.chain(feed.schema.names, *rows))
        write_rows(folder / f"{feed.table}.parquet", rows, raw_schema(*columns))
    write_rows(folder / "api_responses.parquet", responses, RESPONSES)
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as sorted tuples, with nulls last and timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def by_date(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ticker and trade date."""
    return [row[-1] for row in to_sorted_tuples(df, "ticker", "trade_date", column)]


def make_series_df(spark: SparkSession, returns: dict[str, np.ndarray]) -> DataFrame:
    """Build a DataFrame of return series from one vector per ticker. NaN marks a missing return."""
    rows = (
        {
            "ticker": ticker,
            "days": np.flatnonzero(~np.isnan(values)),
            "returns": values[~np.isnan(values)],
        }
        for ticker, values in returns.items()
    )
    schema = StructType.fromDDL("ticker string, days array<int>, returns array<double>")
    return make_df(spark, rows, schema)
