"""The quote API's three feeds and the raw tables they are loaded into."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from quotemart.schemas import (
    EXTRACTED_AT,
    RAW_BAR_VALUES,
    RAW_PROFILE,
    SOURCE_SERIES,
    raw_schema,
)


@dataclass(frozen=True)
class Feed:
    """An API endpoint. A response has data only if its body contains ``required_key``."""

    name: str
    function: str
    required_key: str
    table: str
    has_bars: bool

    @property
    def source_series(self) -> str:
        """The value of ``_source_series`` in this feed's raw rows."""
        return self.required_key if self.has_bars else self.function

    @property
    def leading_columns(self) -> tuple[str, ...]:
        """The key and metadata columns populated by the loader, which precede the API fields."""
        key_columns = ("symbol", "trade_date") if self.has_bars else ("symbol",)
        return (*key_columns, EXTRACTED_AT, SOURCE_SERIES)

    @property
    def schema(self) -> StructType:
        """The read schema of the raw table. The stored table may have additional columns."""
        fields = RAW_BAR_VALUES if self.has_bars else (*RAW_PROFILE, "Description")
        return raw_schema(*self.leading_columns, *fields)


# Each feed's API endpoint name, payload key and target raw table.
DAILY = Feed(
    "daily", "TIME_SERIES_DAILY", "Time Series (Daily)", "raw_daily_prices", True
)
WEEKLY = Feed(
    "weekly", "TIME_SERIES_WEEKLY", "Weekly Time Series", "raw_weekly_prices", True
)
OVERVIEW = Feed("overview", "OVERVIEW", "Name", "raw_company_overview", False)

FEEDS = (DAILY, WEEKLY, OVERVIEW)


def select_feeds(*names: str) -> tuple[Feed, ...]:
    """Return the feeds with the given names; 'all' selects every feed."""
    choices = [*(feed.name for feed in FEEDS), "all"]
    if not names or not set(names) <= set(choices):
        raise ValueError(
            f"select one or more feeds out of {choices}, not {list(names)}"
        )
    return tuple(feed for feed in FEEDS if feed.name in names or "all" in names)
